"""riverbed: batch and streaming data pipelines on Spark SQL and Structured Streaming.

The package turns topic logs, relational tables, wide-column cells, document
indexes and text files into one another, and runs the enrichment, windowed
counting, search and bucket-aggregation jobs built on them.

Layout:
  sources/    readers: parquet tables, topic logs, delimited files, cells, JDBC
  sinks/      writers: files, topics, cell tables, document indexes, bulk delivery
  functions/  column expressions: JSON, hashing, tokens, time parsing
  operators/  DataFrame-to-DataFrame building blocks: joins, aggregates, search
  plans/      whole jobs, each a function of (spark, data_dir, ...) -> DataFrame
  streaming/  the same jobs as Structured Streaming queries with checkpoints
"""

__version__ = "0.1.0"
