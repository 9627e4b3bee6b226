"""Predefined jobs that run on a directory of tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write data also take an `output` directory,
which defaults to a new directory under `spark.checkpoint.dir`. These functions only wire together tables, models
and paths. The processing logic is in the packages they call, which accept any DataFrame.
"""
