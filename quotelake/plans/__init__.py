"""Built-in queries. Each takes ``(spark, tables)`` and returns a DataFrame.

``tables`` is a directory containing the source tables as ``NAME.parquet``, or a data lake root. Queries
that persist data write to ``output`` (by default a new directory under ``spark.checkpoint.dir``) and
return the data read back from it. Each module has a companion ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as an independent reference implementation.
"""
