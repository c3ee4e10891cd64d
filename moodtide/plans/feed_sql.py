"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

from __future__ import annotations

from moodtide.plans.posts_sql import LEXICON_CTE, SCORE_FROM_CTX, SCORE_SELECT

RESCORE_FEED_TOKENS = f"""WITH {LEXICON_CTE},
src AS (SELECT feed_id, score::DOUBLE AS score,
               list_filter(string_split(coalesce(token, ''), ' '), lambda t: length(t) > 0) AS tokens
        FROM score_feed),
ctx AS ({SCORE_SELECT}),
scored AS ({SCORE_FROM_CTX})
SELECT feed_id, score, polarity, subjectivity, polarity - score AS gap FROM scored"""

SUM_SCORE_BY_TIME = "SELECT created_time, sum(score::DOUBLE) AS sum_score FROM score_feed GROUP BY created_time"

SORTED_TIME_SUMS = f"""
SELECT row_number() OVER (ORDER BY created_time)::BIGINT AS position, created_time, sum_score
FROM ({SUM_SCORE_BY_TIME})"""

FEED_DAILY_SCORES = """
SELECT symbol, CAST(timezone('UTC', created_time) AS DATE) AS day, sum(score::DOUBLE) AS sentiment_score,
       count(score)::BIGINT AS n_scores, count(*)::BIGINT AS n_rows
FROM score_feed GROUP BY ALL"""

# Delivered files by line: good ones have four fields, a post time and an empty or plain score.
DELIVERED_LINES_CTE = r"""
cut AS (SELECT file_id, file_name, regexp_replace(unnest(string_split(content, chr(10))), '\r\z', '') AS line FROM score_files),
fields AS (SELECT *, string_split(line, ',') AS f FROM cut WHERE line NOT IN ('', 'CreatedTime,Token,Score,Symbol')),
timed AS (SELECT *, trim(f[1]) AS t FROM fields),
read AS (
  SELECT file_id, file_name, f[3] AS score, try_strptime(CASE
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN t
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN replace(substr(t, 1, 19), 'T', ' ') || '+00:00'
  END, '%Y-%m-%d %H:%M:%S%z') AS created_time, len(f) = 4 AND regexp_full_match(f[3], '(-?[0-9]+([.][0-9]+)?)?') AS formed
  FROM timed),
delivered AS (SELECT *, coalesce(formed AND created_time IS NOT NULL, FALSE) AS good FROM read)"""

SCORE_DELIVERY_REPORT = f"""WITH {DELIVERED_LINES_CTE}
SELECT s.file_id, s.file_name, count_if(d.good)::BIGINT AS n_good, count_if(NOT d.good)::BIGINT AS n_broken,
       EXISTS (SELECT 1 FROM score_files l WHERE l.file_name = s.file_name AND l.file_id > s.file_id) AS replaced
FROM score_files s LEFT JOIN delivered d ON s.file_id = d.file_id GROUP BY s.file_id, s.file_name"""

CORRECTED_SCORE_SUMS = f"""WITH {DELIVERED_LINES_CTE}
SELECT created_time, sum(try_cast(score AS DOUBLE)) AS sum_score, count(*)::BIGINT AS n_lines
FROM delivered WHERE good AND file_id IN (SELECT max(file_id) FROM score_files GROUP BY file_name)
GROUP BY created_time"""
