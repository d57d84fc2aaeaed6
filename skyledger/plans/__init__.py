"""Jobs and reports, with one package per domain.

In each package, the topic modules operate on caller-supplied DataFrames and paths. `queries`
binds them to the input tables as functions of `(spark, data_dir)`, and `sql/` contains independent
DuckDB SQL reference implementations for the tests.
"""
