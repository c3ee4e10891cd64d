"""Reference SQL (DuckDB dialect) stating what the post jobs return.

Each constant is a complete query over the tables registered as views under their own names
(``raw_posts``, ``stop_words``, ...).  The tests run them in DuckDB and compare with the Spark
jobs.  They are written independently of the Spark code: plain SQL with list lambdas.
"""

from __future__ import annotations

# White space, the name pattern and the punctuation class, in RE2 syntax.
_WS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
_NAME = r"[A-Za-z][A-Za-z0-9_-]+"
_PUNCT = r"""[!"$%&''()*+,\-./:;<=>?@\[\]^_`{|}~•]+"""

PARSED_LINES_CTE = rf"""
trimmed AS (
  SELECT *, regexp_replace(created_at, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS _ct FROM raw_posts
),
canon AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(_ct, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}[+-]\d{{2}}:\d{{2}}')
        THEN substr(_ct, 1, 19) || '.000000' || substr(_ct, 20)
      WHEN regexp_full_match(_ct, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z')
        THEN substr(_ct, 1, 10) || ' ' || substr(_ct, 12, 8) || '.'
             || rpad(coalesce(nullif(regexp_extract(_ct, '\.(\d+)Z$', 1), ''), ''), 6, '0') || '+00:00'
    END AS _canon
  FROM trimmed
),
parsed AS (
  SELECT * EXCLUDE (_ct, _canon), try_strptime(_canon, '%Y-%m-%d %H:%M:%S.%f%z') AS created_at_ts FROM canon
),
checked AS (
  SELECT *,
    CASE
      WHEN coalesce(author_id = 'author id' AND created_at = 'created_at' AND tweet = 'tweet', false) THEN 'header'
      WHEN symbol IS NULL THEN 'no_symbol'
      WHEN tweet IS NULL THEN 'no_text'
      WHEN created_at_ts IS NULL THEN 'bad_time'
    END AS reason
  FROM parsed
),
valid AS (
  SELECT * EXCLUDE (created_at, created_at_ts, reason), created_at_ts AS created_at
  FROM checked WHERE reason IS NULL
)"""

VALIDATE_RAW_POSTS = f"WITH {PARSED_LINES_CTE}\nSELECT line_id, source_file, reason FROM checked WHERE reason IS NOT NULL"

PARSE_POST_TIMES = f"WITH {PARSED_LINES_CTE}\nSELECT line_id, created_at AS created_at_text, created_at_ts AS created_at FROM parsed"


def _strip_noise(col: str) -> str:
    s = f"regexp_replace({col}, 'RT[{_WS}]@{_NAME}', '', 'g')"
    s = f"regexp_replace({s}, '@{_NAME}', '', 'g')"
    s = f"regexp_replace({s}, 'http[^{_WS}]+', '', 'g')"
    s = f"regexp_replace({s}, 'bit[^\\n]ly/[^{_WS}]+', '', 'g')"
    s = f"replace({s}, '[link]', '')"
    s = f"regexp_replace({s}, 'pic[^\\n]twitter[^{_WS}]+', '', 'g')"
    s = f"regexp_replace({s}, '#{_NAME}', '', 'g')"
    s = f"replace(replace({s}, 'VIDEO:', ''), 'AUDIO:', '')"
    return s


def _normalize(col: str) -> str:
    s = f"regexp_replace(lower({col}), '{_PUNCT}', ' ', 'g')"
    s = f"regexp_replace({s}, '[{_WS}]+', ' ', 'g')"
    return f"regexp_replace({s}, '[0-9]+', '', 'g')"


def _tokens(col: str) -> str:
    return (f"list_filter(regexp_extract_all({col}, '[\\p{{L}}\\p{{Nl}}\\p{{No}}]+'), "
            "lambda t: length(t) BETWEEN 2 AND 15)")


STRIP_POST_NOISE = f"SELECT line_id, {_strip_noise('tweet')} AS stripped FROM raw_posts WHERE tweet IS NOT NULL"

STRIP_LINKS_CHAR_TRIM = f"""
SELECT line_id,
  regexp_replace(
    trim(regexp_replace(regexp_replace(tweet, 'http[^{_WS}]+', '', 'g'), 'bit[^\\n]ly/[^{_WS}]+', '', 'g'), '[link]'),
    'pic[^\\n]twitter[^{_WS}]+', '', 'g') AS stripped
FROM raw_posts WHERE tweet IS NOT NULL"""

NORMALIZE_POST_TEXT = f"SELECT line_id, {_normalize(_strip_noise('tweet'))} AS normalized FROM raw_posts WHERE tweet IS NOT NULL"

TOKENIZE_POSTS = (f"SELECT line_id, {_tokens(_normalize(_strip_noise('tweet')))} AS tokens "
                  "FROM raw_posts WHERE tweet IS NOT NULL")

WORD_LISTS_CTE = """
stop AS (SELECT coalesce(list(word), []::VARCHAR[]) AS stop_list FROM stop_words),
lem AS (SELECT coalesce(list(form ORDER BY form), []::VARCHAR[]) AS forms,
               coalesce(list(lemma ORDER BY form), []::VARCHAR[]) AS lemmas FROM verb_lemmas)"""

_NO_STOP = "list_filter(tok, lambda t: NOT list_contains(stop_list, t))"
_LEMMATIZED = ("list_transform(nostop, lambda t: CASE WHEN list_position(forms, t) IS NULL THEN t "
               "ELSE lemmas[list_position(forms, t)] END)")

REMOVE_STOP_WORDS = f"""
WITH {WORD_LISTS_CTE},
tk AS ({TOKENIZE_POSTS.replace(' AS tokens', ' AS tok')})
SELECT line_id, {_NO_STOP} AS tokens FROM tk, stop"""

LEMMATIZE_TOKENS = f"""
WITH {WORD_LISTS_CTE},
tk AS ({TOKENIZE_POSTS.replace(' AS tokens', ' AS tok')}),
ns AS (SELECT line_id, {_NO_STOP} AS nostop FROM tk, stop)
SELECT line_id, {_LEMMATIZED} AS tokens FROM ns, lem"""

def clean_chain(source: str) -> str:
    """CTEs ``firsts`` .. ``clean``: first line per (symbol, tweet) of ``source``, cleaned to tokens."""
    return f"""
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, tweet ORDER BY line_id) AS _rn FROM {source}
  ) WHERE _rn = 1
),
tk AS (SELECT *, {_tokens(_normalize(_strip_noise('tweet')))} AS tok FROM firsts),
ns AS (SELECT *, {_NO_STOP} AS nostop FROM tk, stop),
clean AS (SELECT line_id, post_id, symbol, author_id, lang, created_at, {_LEMMATIZED} AS tokens FROM ns, lem)"""


CLEAN_POSTS_CTE = f"""{PARSED_LINES_CTE},
{WORD_LISTS_CTE},
{clean_chain("valid")}"""

CLEAN_RAW_POSTS = f"WITH {CLEAN_POSTS_CTE}\nSELECT * FROM clean"

CLEAN_TOKEN_TEXT = f"WITH {CLEAN_POSTS_CTE}\nSELECT line_id, created_at, array_to_string(tokens, ' ') AS tokens_text FROM clean"

# Lexicon scoring over a relation ``src`` with a ``tokens`` list column.
LEXICON_CTE = """
lex AS (SELECT list(word ORDER BY word) AS w, list(polarity ORDER BY word) AS p,
               list(subjectivity ORDER BY word) AS s, list(intensity ORDER BY word) AS k,
               list(is_modifier ORDER BY word) AS m FROM sentiment_lexicon)"""

SCORE_SELECT = """
  SELECT src.*,
    list_transform(tokens, lambda t, i: {
      'idx': list_position(w, t),
      'prev_idx': CASE WHEN i > 1 THEN list_position(w, tokens[i - 1]) END,
      'next_idx': CASE WHEN i < len(tokens) THEN list_position(w, tokens[i + 1]) END,
      'neg1': CASE WHEN i > 1 THEN tokens[i - 1] IN ('no', 'not', 'never') ELSE false END,
      'neg2': CASE WHEN i > 2 THEN tokens[i - 2] IN ('no', 'not', 'never') ELSE false END
    }) AS _ctx
  FROM src, lex"""

SCORE_FROM_CTX = """
  SELECT * EXCLUDE (_ctx, _items),
    CASE WHEN len(_items) = 0 THEN 0.0 ELSE list_sum(list_transform(_items, lambda a: a.pol)) / len(_items) END AS polarity,
    CASE WHEN len(_items) = 0 THEN 0.0 ELSE list_sum(list_transform(_items, lambda a: a.subj)) / len(_items) END AS subjectivity
  FROM (
    SELECT *, list_filter(list_transform(_ctx, lambda c: {
        'assessed': c.idx IS NOT NULL AND NOT (m[c.idx] AND c.next_idx IS NOT NULL),
        'pol': greatest(-1.0, least(1.0,
                 p[c.idx] * (CASE WHEN coalesce(m[c.prev_idx], false) THEN k[c.prev_idx] ELSE 1.0 END) ** (CASE WHEN c.neg1 OR (coalesce(m[c.prev_idx], false) AND c.neg2) THEN -1 ELSE 1 END)
                 * (CASE WHEN c.neg1 OR (coalesce(m[c.prev_idx], false) AND c.neg2) THEN -0.5 ELSE 1.0 END))),
        'subj': greatest(0.0, least(1.0,
                 s[c.idx] * (CASE WHEN coalesce(m[c.prev_idx], false) THEN k[c.prev_idx] ELSE 1.0 END) ** (CASE WHEN c.neg1 OR (coalesce(m[c.prev_idx], false) AND c.neg2) THEN -1 ELSE 1 END)))
      }), lambda a: a.assessed) AS _items
    FROM ctx, lex
  )"""

SCORED_CTE = f"""{CLEAN_POSTS_CTE},
{LEXICON_CTE},
src AS (SELECT * FROM clean),
ctx AS ({SCORE_SELECT}),
scored AS ({SCORE_FROM_CTX})"""

SCORE_CLEAN_POSTS = f"WITH {SCORED_CTE}\nSELECT line_id, symbol, created_at, tokens, polarity, subjectivity FROM scored"

DAILY_POST_SENTIMENT = f"""WITH {SCORED_CTE}
SELECT symbol, CAST(timezone('UTC', created_at) AS DATE) AS day, sum(polarity) AS sentiment_score,
       count(*)::BIGINT AS n_posts
FROM scored GROUP BY ALL"""

DAILY_MEAN_SENTIMENT = f"""WITH {SCORED_CTE}
SELECT symbol, CAST(timezone('UTC', created_at) AS DATE) AS day, avg(polarity) AS mean_polarity,
       avg(subjectivity) AS mean_subjectivity, count(*)::BIGINT AS n_posts
FROM scored GROUP BY ALL"""

FIRST_SCORED_POSTS = f"""WITH {SCORED_CTE}
SELECT CAST(row_number() OVER (ORDER BY created_at, line_id) AS INTEGER) AS position,
       line_id, symbol, created_at, polarity
FROM scored ORDER BY created_at, line_id LIMIT 5"""

FIRST_POST_PER_TEXT = f"""WITH {PARSED_LINES_CTE}
SELECT min(line_id) AS line_id, symbol, tweet, count(*)::BIGINT AS n_copies FROM valid GROUP BY symbol, tweet"""

SEARCH_POSTS_KEYWORD = """
SELECT r.line_id, r.symbol, r.tweet
FROM raw_posts r JOIN tickers t ON r.symbol = t.symbol
WHERE r.lang = 'en'
  AND regexp_matches(r.tweet, '(?i)(^|[^\\p{L}\\p{Nd}_])' || t.keyword || '($|[^\\p{L}\\p{Nd}_])')"""

POSTS_IN_TIME_RANGE = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, symbol, created_at_ts AS created_at FROM parsed
WHERE created_at_ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND created_at_ts < TIMESTAMPTZ '2023-04-01 00:00:00+00'"""

ASSIGN_PERIODS = f"""WITH {PARSED_LINES_CTE}
SELECT v.line_id, p.period_id, v.symbol, v.created_at
FROM valid v JOIN search_periods p ON v.created_at >= p.start_time AND v.created_at < p.end_time"""

NULL_COLUMN_REPORT = """
SELECT column_name, null_count::BIGINT AS null_count, null_count = 0 AS kept FROM (
  UNPIVOT (SELECT count(*) - count(line_id) AS line_id, count(*) - count(post_id) AS post_id,
                  count(*) - count(symbol) AS symbol, count(*) - count(author_id) AS author_id,
                  count(*) - count(created_at) AS created_at, count(*) - count(tweet) AS tweet,
                  count(*) - count(lang) AS lang, count(*) - count(source_file) AS source_file,
                  count(*) - count(ingested_at) AS ingested_at FROM raw_posts)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

UPSERT_POSTS_BY_ID = f"""WITH {PARSED_LINES_CTE},
withid AS (SELECT * FROM valid WHERE post_id IS NOT NULL)
SELECT f.post_id, f.line_id, f.symbol, f.author_id, f.created_at, f.tweet, f.lang, a.n_lines, a.last_ingested_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY line_id) AS rn FROM withid) WHERE rn = 1) f
JOIN (SELECT post_id, count(*)::BIGINT AS n_lines, max(ingested_at) AS last_ingested_at FROM withid GROUP BY post_id) a
  USING (post_id)"""
