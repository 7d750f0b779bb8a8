"""lakeworks: DataFrame jobs for a raw-files-to-lake analytics stack on Spark.

Sub-packages:

- ``sources``   readers and writers (CSV, Parquet, JSON Lines, whole text, zipped CSV, WAV, JDBC, file listings)
- ``functions`` column expressions (SAS day numbers, date text, regex cuts, text clean-up, maths)
- ``operators`` DataFrame → DataFrame building blocks (relational, aggregates, ordered scans, tables,
                checks, features, models, metrics, Bayesian estimates, signal features, HTML clean-up)
- ``plans``     the named jobs over the lake's raw tables, each a function of (spark, data root)
- ``streaming`` change capture, log replay and file-incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
