"""Named queries over a folder of Parquet tables.

Every public function in the subpackages takes ``(spark, folder)`` and returns a DataFrame. Queries
that can be expressed in SQL have a DuckDB statement alongside them, which tests use as a reference.
"""
