"""Secrets in versioned texts, scanned once per distinct content and rule version.

Each text is addressed by its SHA-256.  A ledger keeps, for every blob, the rule versions that have
scanned it and the spans they found.  ``scan_unseen`` looks only at pairs that the ledger lacks, and
``findings_by_row`` joins the ledger back to every row that holds a blob.  All steps are built-in
expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.staging import free_name


class Rule(NamedTuple):
    """``pattern`` proposes matches; those shorter than ``min_length`` in ``group`` are dropped."""

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A private key reaches to its END line.  Without one it takes the header fields and base64 lines that follow,
# also when line ends are escaped or lines quoted, and a short last line.
BETWEEN = r"""(?:[\s"'>,#*+]|\\[nrt])*+"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:"
               r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,24}PRIVATE KEY-----|"
               rf"(?:{BETWEEN}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
               rf"(?:(?:{BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)++(?:{BETWEEN}[A-Za-z0-9+/]++=*+(?=[\x20\t\r\x22']*+(?:\n|\\|\z)))?+)?+)")

RULES = (
    Rule("assign", 1, ASSIGNMENT, 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1),
    Rule("service_token", 1, r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9A-Za-z-]{20,})", 0, 1),
)

def blob_id(text_col: str = "text") -> Column:
    """Content address of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def proposals(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in order, each with the length of the gap before it."""
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)) if rule.group else values
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(whole, F.slice(gaps, 1, F.size(whole)),
                       lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")))
    return F.zip_with(steps, values, lambda step, value: F.struct(
        F.lit(rank).alias("rule"), step["gap"].alias("gap"), step["length"].alias("length"),
        (F.length(value) >= rule.min_length).alias("holds")))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """New ledger rows: one per blob with rules that ``ledger`` doesn't hold for it yet.

    ``scanned`` lists those (kind, version) pairs and ``spans`` what they found, in code points with
    exclusive ends.  Blobs without secrets get a row too, so they aren't scanned again.  Only one
    row of each content has its text scanned, however many copies there are.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("blob", blob_id("text"))
    pairs = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]
    due = texts.groupBy("blob").agg(F.min("row").alias("row")).withColumn("due", F.array(*pairs))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        left = F.when(F.col("seen").isNull(), F.col("due")).otherwise(F.array_except("due", "seen"))
        due = due.join(seen, "blob", "left").select("blob", "row", left.alias("due")).where(F.size("due") > 0)
    # Joined by row and blob, so that the many rows of one popular blob spread over all tasks.
    scans = F.flatten(F.array(*[F.when(F.array_contains("due", pair), proposals(F.col("text"), rule, k)).otherwise(F.array())
                                for k, (rule, pair) in enumerate(zip(rules, pairs))]))
    steps = (texts.join(due, ["row", "blob"]).select("blob", "due", F.posexplode_outer(scans).alias("no", "step"))
             .select("blob", "due", "no", "step.*")
             .dropDuplicates(["blob", "no"]))  # rows repeated whole give the same steps
    so_far = Window.partitionBy("blob", "rule").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    placed = steps.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    kind = F.element_at(F.array(*pairs), F.col("rule") + 1)
    span = F.struct((F.col("end") - F.col("length")).alias("start"), F.col("rule").alias("rank"),
                    kind["kind"].alias("kind"), kind["version"].alias("version"), F.col("end"))
    return placed.groupBy("blob").agg(F.first("due").alias("scanned"),
                                      F.sort_array(F.collect_list(F.when(F.col("holds"), span))).alias("spans"))


def findings_by_row(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row's id with its ``spans`` by start, then in the rules' order.

    Findings of rule versions that are no longer current are left out.
    """
    current = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
    by_blob = (ledger.where(F.size("spans") > 0).groupBy("blob")
               .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
               .withColumn("spans", F.filter("spans", lambda s: F.array_contains(
                   current, F.concat_ws(":", s["kind"], s["version"].cast("string"))))))
    rows = docs.select(F.col(id_col), blob_id(text_col).alias("blob"))
    return rows.join(by_blob, "blob", "left").select(id_col, F.coalesce("spans", F.array()).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of every blob that the ledger flags replaced by ``mask``.

    Assignments keep their name and lose their value.  Rows of clean blobs are returned as they are,
    null and empty texts among them.
    """
    blob, found = free_name(docs, "blob"), free_name(docs, "flagged")
    flagged = ledger.where(F.size("spans") > 0).select(F.col("blob").alias(found)).distinct()
    # Keys go first: the other rules would take pieces out of them.
    masked = F.regexp_replace(text_col, PRIVATE_KEY, F.lit(mask))
    masked = F.regexp_replace(masked, r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}""",
                              F.lit("$1" + mask))
    for rule in RULES[1:]:
        if rule.kind != "private_key":
            masked = F.regexp_replace(masked, rule.pattern, F.lit(mask))
    joined = docs.withColumn(blob, blob_id(text_col)).join(flagged, F.col(blob) == F.col(found), "left")
    text = F.when(F.col(found).isNotNull(), masked).otherwise(F.col(text_col))
    return joined.withColumn(text_col, text).select(*docs.columns)
