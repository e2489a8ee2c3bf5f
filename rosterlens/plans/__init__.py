"""Job entry points. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a job with the same ``output_dir`` overwrites or incrementally
updates its previous output.

Each job module ``x`` has a companion ``x_sql`` with unoptimized reference queries in plain DuckDB
SQL. The tests check each job's results against its reference query.
"""
