"""Each operator with its production settings over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads the whole table it is meant for and returns one
row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import (fill_in_middle, language_id, latent_leaks, line_quality, main_text, near_duplicates, packing,
                          periodic_runs, personal_data, secret_ledger, shared_lines)
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table


def id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """crc32 of the id's text modulo ``divisor``: a split that doesn't depend on row order."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def kind_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_text(spans: str, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the spans of the given kinds, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain kinds, all spans."""
    base = personal_data.KINDS[:4]
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[kind_count("spans", k) for k in base],
                        F.sha2(span_text("spans", base), 256).alias("base_sha256"),
                        span_text("spans", personal_data.KINDS).alias("spans"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document by its own text and its host's common lines."""
    return line_quality.score_quality(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, each distinct text scanned once."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_ledger.findings_by_row(docs, secret_ledger.scan_unseen(docs))
    base = ("assign", "access", "hex")
    kinds = tuple(rule.kind for rule in secret_ledger.RULES)
    return found.select("doc_id", *[kind_count("spans", k) for k in base],
                        F.sha2(span_text("spans", base), 256).alias("base_sha256"), span_text("spans", kinds).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every saved web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or paraphrased."""
    return latent_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of what stays."""
    found = periodic_runs.find_periodic_runs(docs)
    # Greatest length first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(listed, "").alias("listed"), "collapsed_text")
    length, period = F.col("longest.length"), -F.col("longest.short")
    return found.select("doc_id", "n_runs", (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period"),
                        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
                        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def shared_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents keep, and a digest of the remaining text."""
    found = shared_lines.drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
