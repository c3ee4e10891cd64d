"""Reference SQL (DuckDB dialect) stating what the search-page jobs return."""

from __future__ import annotations

FLATTEN_PAGE_POSTS = """
SELECT page_id, run_id, page_no, item_no::INTEGER AS item_no, d.id AS post_id, d.author_id AS author_id,
       d.created_at AS created_at, d.text AS text
FROM (SELECT page_id, run_id, page_no, generate_subscripts(data, 1) AS item_no, unnest(data) AS d
      FROM search_pages WHERE data IS NOT NULL)"""

USABLE_PAGES = """
SELECT page_id, run_id, symbol, period_id, page_no, meta.result_count AS result_count,
       meta.next_token AS next_token
FROM search_pages WHERE meta.result_count > 0"""


def _kept(ok_only: bool) -> str:
    status = "AND http_status = 200" if ok_only else ""
    return f"""
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at, page_id) AS _rn
    FROM search_pages WHERE meta.result_count > 0 {status}
  ) WHERE _rn = 1
),
before AS (
  SELECT *, meta.result_count AS result_count,
         coalesce(sum(meta.result_count) OVER (PARTITION BY run_id ORDER BY page_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS posts_before
  FROM firsts
),
kept AS (SELECT * FROM before WHERE posts_before < 500)"""


CAP_PAGES_PER_RUN = f"WITH {_kept(False)}\nSELECT run_id, page_no, page_id, result_count, posts_before FROM kept"

RUNNING_POST_TOTAL = f"""WITH {_kept(False)}
SELECT symbol, period_id, run_id, page_no, result_count,
       sum(result_count) OVER (PARTITION BY symbol ORDER BY period_id, run_id, page_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM kept"""

_PARSE = r"""try_strptime(CASE
    WHEN regexp_full_match(trim(c), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
      THEN substr(trim(c), 1, 19) || '.000000' || substr(trim(c), 20)
    WHEN regexp_full_match(trim(c), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
      THEN substr(trim(c), 1, 10) || ' ' || substr(trim(c), 12, 8) || '.'
           || rpad(regexp_extract(trim(c), '\.(\d+)Z$', 1), 6, '0') || '+00:00'
  END, '%Y-%m-%d %H:%M:%S.%f%z')"""

COLLECT_SEARCH_RESULTS = f"""WITH {_kept(True)},
flat AS (SELECT run_id, page_no, symbol, period_id, generate_subscripts(data, 1) AS item_no, unnest(data) AS d
         FROM kept WHERE data IS NOT NULL)
SELECT run_id, page_no, item_no::INTEGER AS item_no, symbol, period_id, d.id AS post_id, d.author_id AS author_id,
       {_PARSE.replace('c)', 'd.created_at)')} AS created_at, d.text AS text
FROM flat"""

INGEST_COUNTS = f"""WITH collected AS ({COLLECT_SEARCH_RESULTS})
SELECT CASE grouping(symbol, period_id, run_id, page_no) WHEN 0 THEN 'page' WHEN 3 THEN 'period'
            WHEN 7 THEN 'symbol' ELSE 'all' END AS level,
       symbol, period_id, run_id, page_no, count(*)::BIGINT AS n_posts
FROM collected
GROUP BY GROUPING SETS ((symbol, period_id, run_id, page_no), (symbol, period_id), (symbol), ())"""
