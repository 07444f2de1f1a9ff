"""Reading, keying and storing tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.session import setting, work_dir

#: Tables of at most this many narrow rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Has Spark remove an execution's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of computing the rows again.  For the same reason the
    shuffle files go at once; an operator of many steps would fill the disks with them.
    """
    path = work_dir(df.sparkSession, name)
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Marks a stored table of a few narrow columns for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def renamed(docs: DataFrame, clashes: Callable[[str], bool], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator`` applied to ``docs`` whose clashing columns have other names meanwhile."""
    free = "kept"
    while any(c.startswith(free) for c in docs.columns):
        free += "_"
    names = {c: f"{free}{i}" for i, c in enumerate(docs.columns) if clashes(c)}
    return operator(docs.withColumnsRenamed(names)).withColumnsRenamed({new: old for old, new in names.items()})


def with_own_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators with helper columns named with a first underscore: columns of the caller that are named so stay as they are."""
    @wraps(operator)
    def run(docs: DataFrame, *others, **options) -> DataFrame:
        return renamed(docs, lambda name: name.startswith("_"), lambda some: operator(some, *others, **options))

    return run
