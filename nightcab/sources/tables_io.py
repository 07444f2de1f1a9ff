"""Commit-logged table writes for file tables.

Plain file tables have no transactions, so every unit of work (a version of
a keyed table, one ingested file, one streaming micro-batch) is written to a
fresh folder of its own and then published by an atomic marker file that
names that folder.  Readers only follow markers.  A crash before the marker
leaves nothing visible; a retry writes a new folder and never touches
another attempt's files; a unit whose marker exists is not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nightcab.session import small_tasks
from nightcab.sources import fs

COMMITS = "_commits"


def is_committed(spark: SparkSession, root: str, unit: str) -> bool:
    return fs.exists(spark, f"{root}/{COMMITS}/{unit}")


def write_unit(spark: SparkSession, root: str, unit: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as unit ``unit`` of the table at ``root`` unless already committed."""
    if is_committed(spark, root, unit):
        return False
    folder = f"data/{unit}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{folder}")
    fs.write_text(spark, f"{root}/{COMMITS}/{unit}", folder)
    return True


def write_units(spark: SparkSession, root: str, units: list[str], df: DataFrame, position: str) -> None:
    """Write several units in one pass over ``df``, then publish each.

    The column ``position`` holds each row's place in ``units``; every unit has rows.
    """
    folder = f"data/{uuid.uuid4().hex}"
    with small_tasks(spark):
        df.write.mode("errorifexists").partitionBy(position).parquet(f"{root}/{folder}")
    for i, unit in enumerate(units):
        if not is_committed(spark, root, unit):
            fs.write_text(spark, f"{root}/{COMMITS}/{unit}", f"{folder}/{position}={i}")


def committed_units(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, f"{root}/{COMMITS}") if not n.endswith(".tmp")]


def committed_paths(spark: SparkSession, root: str, units: list[str] | None = None) -> list[str]:
    units = committed_units(spark, root) if units is None else units
    return [f"{root}/{fs.read_text(spark, f'{root}/{COMMITS}/{u}').strip()}" for u in units]


def read_units(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every committed unit."""
    paths = committed_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# Versioned keyed tables: unit names are zero-padded version numbers.

def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(u) for u in committed_units(spark, root) if u.isdigit())


def version_name(v: int) -> str:
    return f"{v:010d}"


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed_paths(spark, root, [version_name(versions[-1])])[0])


def upsert_by_key(spark: SparkSession, root: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rows into a keyed table: matched keys are replaced, new keys inserted.

    Rows of ``updates`` that share a key are collapsed first.  Merging the
    same rows again leaves the table unchanged.
    """
    current = read_latest(spark, root, updates.schema)
    fresh = updates.dropDuplicates(keys)
    merged = current.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
    versions = committed_versions(spark, root)
    write_unit(spark, root, version_name((versions[-1] + 1) if versions else 1), merged)
    return read_latest(spark, root, updates.schema)
