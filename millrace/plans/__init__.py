"""Reports and jobs, with one package per domain.

Within a package, reports are DataFrame transformations, and jobs take paths and table names.
``queries`` binds them to a dataset directory as functions of ``(spark, data_dir)``, and
``expected_sql`` provides independent DuckDB reference queries for the tests.
"""
