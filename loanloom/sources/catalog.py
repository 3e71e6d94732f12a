"""Helpers for managing databases in the session catalog."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def validate_database_name(database: str) -> str:
    """Return the name if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(f"A database name takes letters, digits and '_': {database!r}")
    return database


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create a database if missing, at ``location`` or in the warehouse, and return its path."""
    location_clause = f"LOCATION {to_sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_database_name(database)} {location_clause}"
    )
    return unquote(spark.catalog.getDatabase(database).locationUri)


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
