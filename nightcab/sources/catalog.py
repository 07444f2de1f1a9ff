"""SQL catalog registration and table statistics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def register_external(spark: SparkSession, table: str, path: str, fmt: str = "parquet",
                      schema_ddl: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Expose files as a SQL table without copying them."""
    cols = f"({schema_ddl})" if schema_ddl else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {cols} USING {fmt}{opts} LOCATION '{path}'")
    return spark.table(table)


def compute_stats(spark: SparkSession, table: str) -> tuple[int | None, int | None]:
    """Gather and store table statistics; return (rows, bytes) as the catalog reports them."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").collect()
    if not rows:
        return None, None
    text = rows[0]["data_type"]
    size = re.search(r"(\d+) bytes", text)
    count = re.search(r"(\d+) rows", text)
    return (int(count.group(1)) if count else None, int(size.group(1)) if size else None)
