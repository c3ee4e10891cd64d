"""Token lookups in word tables (stop words, verb lemmas, the sentiment lexicon).

A word table is an input DataFrame.  Two exact ways to look tokens up in it:

* **inline** -- when a bounded ``limit(n + 1)`` read proves the table holds at most
  :data:`INLINE_MAX_ENTRIES` rows, it becomes a map literal inside the expression.  Lookups then
  run in the same task as the scan: no join, no shuffle, usable in a streaming query.
* **join** -- otherwise the token arrays are exploded with their positions, joined to the table
  (Spark broadcasts it only when its measured size is under the broadcast threshold, and falls back
  to a shuffle join beyond it), regrouped per row key and realigned with the tokens.

Both give an array aligned with the token array: the table's entry for each token, or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_MAX_ENTRIES = 256


def bounded_rows(df: DataFrame, limit: int) -> list | None:
    """The rows of ``df`` when it has at most ``limit`` of them, else None (reads at most limit+1)."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts no further than limit + 1."""
    return df.limit(limit + 1).count() <= limit


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a bounded count proves it small; unchanged otherwise."""
    return F.broadcast(df) if at_most(df, max_rows) else df


def inline_map(rows: Sequence, key: str, fields: Sequence[str]) -> Column:
    """A map literal ``key -> struct(fields)`` built from collected rows of a small word table."""
    if not rows:
        return F.create_map().cast(f"map<string,struct<{','.join(f + ':string' for f in fields)}>>")
    parts: list[Column] = []
    for row in rows:
        parts.append(F.lit(row[key]))
        parts.append(F.struct(*[F.lit(row[f]).alias(f) for f in fields]))
    return F.create_map(*parts)


def entries_inline(tokens: Column, table_map: Column) -> Column:
    """Per token, the map's entry or null."""
    return F.transform(tokens, lambda t: F.try_element_at(table_map, t))


def one_per_key(table: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key`` and ``fields``, the least entry for each non-null key, so that repeated words do no harm."""
    least = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*fields)).alias("_least"))
    return least.select(key, *[F.col(f"_least.{f}").alias(f) for f in fields])


def with_entries(df: DataFrame, row_key: str, tokens_col: str, table: DataFrame, key: str,
                 fields: Sequence[str], out_col: str,
                 inline_limit: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Add ``out_col``: for each token of ``tokens_col``, the table row's ``fields`` or null.

    ``row_key`` must identify rows of ``df``; it is used only by the join path.
    """
    small = one_per_key(table, key, fields)
    rows = bounded_rows(small, inline_limit)
    if rows is not None:
        return df.withColumn(out_col, entries_inline(F.col(tokens_col), inline_map(rows, key, fields)))
    return _with_entries_join(df, row_key, tokens_col, small, key, fields, out_col)


def _with_entries_join(df: DataFrame, row_key: str, tokens_col: str, table: DataFrame, key: str,
                       fields: Sequence[str], out_col: str) -> DataFrame:
    tokens = df.select(row_key, F.posexplode(tokens_col).alias("_pos", "_tok"))
    entries = table.select(F.col(key).alias("_tok"), F.struct(*fields).alias("_entry"))
    aligned = (tokens.join(entries, "_tok", "left").groupBy(row_key)
               .agg(F.sort_array(F.collect_list(F.struct("_pos", "_entry"))).alias("_found"))
               .select(row_key, F.col("_found._entry").alias(out_col)))
    return df.join(aligned, row_key, "left").withColumn(
        out_col, F.when(F.size(tokens_col) == 0, F.array()).otherwise(F.col(out_col)))


def drop_listed(df: DataFrame, row_key: str, tokens_col: str, words: DataFrame, word_col: str = "word",
                inline_limit: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Remove every token found in ``words``; order and repeats of the rest are kept."""
    rows = bounded_rows(words.select(word_col), inline_limit)
    if rows is not None:
        listed = F.array(*[F.lit(r[word_col]) for r in rows]) if rows else F.array().cast("array<string>")
        return df.withColumn(tokens_col, F.filter(tokens_col, lambda t: ~F.array_contains(listed, t)))
    marked = with_entries(df, row_key, tokens_col, words.withColumn("_listed", F.lit(True)), word_col,
                          ["_listed"], "_marks", inline_limit=-1)
    # Both arrays are arguments here, so they are evaluated once for a row and not for every token.
    pairs = F.zip_with(tokens_col, "_marks", lambda t, m: F.struct(t.alias("t"), m.alias("m")))
    kept = F.transform(F.filter(pairs, lambda z: z["m"].isNull()), lambda z: z["t"])
    return marked.withColumn(tokens_col, kept).drop("_marks")


def replace_mapped(df: DataFrame, row_key: str, tokens_col: str, mapping: DataFrame, from_col: str,
                   to_col: str, inline_limit: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Replace each token found in ``mapping[from_col]`` by ``to_col``; others pass through."""
    rows = bounded_rows(one_per_key(mapping, from_col, [to_col]), inline_limit)
    if rows is not None:
        entries = inline_map(rows, from_col, [to_col])
        return df.withColumn(tokens_col, F.transform(tokens_col, lambda t: F.coalesce(F.try_element_at(entries, t)[to_col], t)))
    mapped = with_entries(df, row_key, tokens_col, mapping, from_col, [to_col], "_mapped", inline_limit=-1)
    replaced = F.zip_with(tokens_col, "_mapped", lambda t, m: F.coalesce(m[to_col], t))
    return mapped.withColumn(tokens_col, replaced).drop("_mapped")
