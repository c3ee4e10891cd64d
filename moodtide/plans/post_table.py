"""The table of posts by id, brought up to date by loads that rewrite only the parts they change.

Posts are dealt into buckets by a hash of their id.  A load writes new versions of the buckets for which it has
new lines, each with its posts and the numbers of all lines merged into them, into a folder of its own.  A last
small write to ``versions`` makes them count, all at once.  A load that stops before that leaves the table as it
was and can be run again; files of other buckets are never touched.

Choose the number of buckets with the first load so that one holds a few hundred megabytes in the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators import posts as P
from moodtide.plans.posts import POST_FIELDS, combine_posts
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table, stored

BUCKETS = 64
VERSIONS = "load long, buckets int, bucket int, folder string"
POSTS = ("post_id string, line_id long, symbol string, author_id string, created_at timestamp, tweet string, lang string, "
         "n_lines long, last_ingested_at timestamp, bucket int")
MERGED = "line_id long, bucket int"

# Lines written before this instant make up the first of the two loads of the incremental merge.
FIRST_LOAD_END = "2023-01-01 00:00:00"


def newest_versions(spark: SparkSession, table_dir: str) -> list:
    """One row per bucket that has posts: its newest version.  Their number is bounded by that of the buckets."""
    versions = spark.read.schema(VERSIONS).parquet(f"{table_dir}/versions")
    return versions.groupBy("bucket").agg(F.max(F.struct("load", "buckets", "folder")).alias("v")).select("bucket", "v.*").collect()


def read_part(spark: SparkSession, table_dir: str, name: str, schema: str, versions: list) -> DataFrame:
    paths = [f"{table_dir}/{v.folder}/{name}/bucket={v.bucket}" for v in versions]
    if not paths:
        return spark.createDataFrame([], schema)
    # The folders' names hold the bucket; those of different loads have no common base to read it from.
    bucket = F.regexp_extract(F.col("_metadata.file_path"), r"/bucket=(\d+)/[^/]*$", 1).cast("int")
    return spark.read.schema(schema.rpartition(", bucket")[0]).parquet(*paths).withColumn("bucket", bucket)


def read_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per post id."""
    return read_part(spark, table_dir, "posts", POSTS, newest_versions(spark, table_dir)).drop("bucket")


def merge_lines(lines: DataFrame, table_dir: str, buckets: int = BUCKETS) -> list[int]:
    """Merge archive lines into the table and return the buckets that changed; lines merged before are skipped.

    Lines that are unusable or have no post id are left out.  ``buckets`` counts for the first load only.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{table_dir}/versions")
    versions = newest_versions(spark, table_dir)
    load = max((v.load for v in versions), default=0) + 1
    buckets = versions[0].buckets if versions else buckets
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int").alias("bucket")
    usable = stored(P.valid_posts(lines).where("post_id IS NOT NULL").select("post_id", *POST_FIELDS, "ingested_at", bucket), "usable-lines")

    def of(name: str, schema: str, touched: set[int]) -> DataFrame:
        return read_part(spark, table_dir, name, schema, [v for v in versions if v.bucket in touched])

    incoming = {r.bucket for r in usable.select("bucket").distinct().collect()}
    merged = of("merged_lines", MERGED, incoming)
    new = stored(usable.join(merged, ["bucket", "line_id"], "left_anti"), "new-lines")
    changed = {r.bucket for r in new.select("bucket").distinct().collect()}
    if not changed:
        return []
    posts = combine_posts(of("posts", POSTS, changed), new).withColumn("bucket", bucket)
    numbers = of("merged_lines", MERGED, changed).unionByName(new.select("line_id", "bucket"))
    folder = f"load-{load}-{uuid.uuid4().hex[:12]}"
    for name, rows in (("posts", posts), ("merged_lines", numbers)):
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{table_dir}/{folder}/{name}")
    finished = [(load, buckets, b, folder) for b in sorted(changed)]
    spark.createDataFrame(finished, VERSIONS).coalesce(1).write.mode("append").parquet(f"{table_dir}/versions")
    return sorted(changed)


def merge_posts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table after two overlapping loads: the older lines, then all of them."""
    raw, out = read_table(spark, tables_dir, "raw_posts"), scratch_dir(spark, "post-table")
    merge_lines(raw.where(F.col("ingested_at") < F.lit(FIRST_LOAD_END).cast("timestamp")), out)
    merge_lines(raw, out)
    return read_posts(spark, out)
