"""Predefined jobs: each takes ``(spark, data_dir)``, composes operators and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference implementations in
DuckDB SQL, which the tests compare the job results against.
"""
