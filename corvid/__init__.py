"""corvid: batch and streaming analytics on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions:

- ``corvid.functions``: column expressions (tokenizers, unit conversion, id parsing, rounding).
- ``corvid.operators``: reusable relational operators (ranking, lookups, null-safe joins, set
  operations, de-duplication, validation, graph algorithms, similarity, sketches, UDF helpers).
- ``corvid.sources``: readers and writers for text, CSV, JSON, Parquet, catalog tables, JDBC
  and URI-addressed data.
- ``corvid.plans``: the analyses themselves, each a transform of input DataFrames.
- ``corvid.jobs``: the same analyses bound to a data folder, one function ``(spark, data_dir)``
  per analysis.
- ``corvid.streaming``: Structured Streaming versions of the running aggregates and upserts.
"""

__version__ = "0.1.0"
