"""larder: recipe-catalog analytics and image/text training-set jobs on Apache Spark.

Every operator is a plain function from DataFrames (and Columns) to a DataFrame.
Jobs in :mod:`larder.plans` compose them, read their inputs from a folder of
Parquet tables and write their reports; :mod:`larder.streaming` holds the
Structured Streaming versions of the catalog and monitoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
