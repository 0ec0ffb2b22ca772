"""tagloom: hashtag analytics over archives of captured social-media posts, on Apache Spark.

The package turns raw JSON capture lines into a typed, de-duplicated tweet table, counts and
ranks hashtags, builds each user's hashtag set and finds the groups of users sharing the same
three popular hashtags.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and partitions the work.

Layout:
    functions/   column expressions (case folding, labels, JSON list rendering, strict field access)
    sources/     readers and writers: parquet stage tables, raw lines, reports, key/value files
    operators/   table operators grouped by subject (ingest, hashtags, users, triplets, ...)
    plans/       end-to-end jobs (path to path) and named queries over a folder of tables
    streaming/   Structured Streaming versions of the cleaning and counting jobs
"""

__version__ = "0.1.0"
