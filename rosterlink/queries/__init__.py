"""Predefined jobs over a directory of Parquet tables. Each job takes `(spark, data_dir)`.

Jobs that persist data write to a new directory under `spark.checkpoint.dir` and return the result
read back from it, so the input tables are never modified.
"""
