"""Lexicon sentiment of token arrays: polarity in -1..1 and subjectivity in 0..1.

The rule, applied left to right over a post's tokens:

1. A token found in the lexicon is an assessment, except a modifier (``is_modifier``) whose next
   token is also in the lexicon: the modifier then only strengthens that word.
2. An assessment's multiplier is the intensity of the token directly before it when that token is
   a modifier, else 1.
3. 'no', 'not' or 'never' directly before the word, or before its modifier, negates it: the
   multiplier becomes its reciprocal and polarity is multiplied by -0.5.
4. Polarity is clamped to -1..1 and subjectivity to 0..1; a post scores the mean over its
   assessments, or 0.0 for both when it has none.

Lexicon entries are attached to the tokens by :mod:`moodtide.functions.lookup` (a map literal for
a small lexicon, a join for a large one); the rule itself is one array expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.lookup import INLINE_MAX_ENTRIES, with_entries

# Words that negate the following assessment.
NEGATIONS = ("no", "not", "never")

LEXICON_FIELDS = ("polarity", "subjectivity", "intensity", "is_modifier")


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.least(c, F.lit(hi)), F.lit(lo))


def assessments(tokens: Column, entries: Column) -> Column:
    """Per token: struct(assessed, polarity, subjectivity) from the aligned lexicon entries."""
    def one(tok: Column, i: Column) -> Column:
        entry = F.get(entries, i)
        prev_entry = F.get(entries, i - 1)
        is_modifier = F.coalesce(entry["is_modifier"], F.lit(False))
        assessed = entry.isNotNull() & ~(is_modifier & F.get(entries, i + 1).isNotNull())
        after_modifier = F.coalesce(prev_entry["is_modifier"], F.lit(False))
        multiplier = F.when(after_modifier, prev_entry["intensity"]).otherwise(F.lit(1.0))
        negated = (F.coalesce(F.get(tokens, i - 1).isin(*NEGATIONS), F.lit(False))
                   | (after_modifier & F.coalesce(F.get(tokens, i - 2).isin(*NEGATIONS), F.lit(False))))
        factor = F.when(negated, F.try_divide(F.lit(1.0), multiplier)).otherwise(multiplier)
        polarity = entry["polarity"] * factor * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
        subjectivity = entry["subjectivity"] * factor
        return F.struct(assessed.alias("assessed"),
                        _clamp(polarity, -1.0, 1.0).alias("polarity"),
                        _clamp(subjectivity, 0.0, 1.0).alias("subjectivity"))
    return F.transform(tokens, one)


def score_expression(tokens: Column, entries: Column) -> Column:
    """struct(polarity, subjectivity): the mean over assessments, 0.0 when there are none."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("polarity"), F.lit(0.0).alias("subjectivity"))

    def add(total: Column, a: Column) -> Column:
        added = F.struct((total["n"] + 1).alias("n"), (total["polarity"] + a["polarity"]).alias("polarity"),
                         (total["subjectivity"] + a["subjectivity"]).alias("subjectivity"))
        return F.when(a["assessed"], added).otherwise(total)

    def mean(total: Column) -> Column:
        n = F.greatest(total["n"], F.lit(1))
        return F.struct((total["polarity"] / n).alias("polarity"), (total["subjectivity"] / n).alias("subjectivity"))

    return F.aggregate(assessments(tokens, entries), none, add, mean)


def score_tokens(df: DataFrame, lexicon: DataFrame, tokens_col: str = "tokens", row_key: str = "line_id",
                 inline_limit: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Add ``polarity`` and ``subjectivity`` columns scored from ``tokens_col``.

    Both scores come from one pass over the tokens: the lexicon is attached once and both means are
    read from the same assessments.
    """
    with_lex = with_entries(df, row_key, tokens_col, lexicon, "word", LEXICON_FIELDS, "_lex", inline_limit)
    scores = score_expression(F.col(tokens_col), F.col("_lex"))
    return (with_lex.withColumn("_scores", scores)
            .withColumn("polarity", F.col("_scores.polarity"))
            .withColumn("subjectivity", F.col("_scores.subjectivity"))
            .drop("_lex", "_scores"))
