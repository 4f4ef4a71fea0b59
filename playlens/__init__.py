"""playlens: listening-log analytics and skip modelling on Apache Spark.

The library turns a music and podcast play log plus its track and episode catalogs
into skip-rate reports, categorical association statistics, per-play features
(local time, sessions, repeats, catalog attributes, category codes) and a tuned
boosted-tree skip classifier. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:
    sources/    reading and writing play logs, catalogs and predictions
    functions/  column expressions (labels, local time, platform parsing, statistics)
    operators/  DataFrame -> DataFrame building blocks (sessions, encodings, rates, ...)
    plans/      jobs that read a data folder and return a result DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.3.0"
