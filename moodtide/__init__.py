"""moodtide: sentiment of social posts turned into daily signals and price models, on Spark.

Layers:

* ``sources``   -- readers and writers: Parquet tables, CSV archives, JSON search pages.
* ``functions`` -- ``Column -> Column`` building blocks (text cleaning, time parsing, lookups).
* ``operators`` -- ``DataFrame -> DataFrame`` steps (validation, de-duplication, scoring,
  paging, series, models).
* ``plans``     -- whole jobs over a folder of tables, each a function ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the feed and post jobs.
"""

__all__ = ["session"]
