"""Finds documents of equal text by naming their blocks with integers.

Texts are compared without white space.  Each is cut into blocks of a fixed
size; equal blocks, brought side by side by sorting, get the same number.  The
numbers of neighbouring blocks then form pairs, which are numbered likewise, and
so on until one number is left for each document.  Numbers are given by
comparing contents, not by hashing, so two documents share the last number and
the block count only if their texts are equal.

A block that many documents share leaves each input batch once, with the list of
its places there, so that no task gathers all copies of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import tables

BLOCK_BYTES = 8192
_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_PLACE = "row long, at int, blocks int, doc_id long, n_chars long, text_sha256 string"


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Every distinct block of each input batch with its places; a place's ``row`` numbers the input rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            number: dict[bytes, int] = {}
            which, places = [], {name: [] for name in ("row", "at", "blocks", "doc_id", "n_chars", "text_sha256")}
            texts = batch.column("text").fill_null("")
            for doc_id, n_chars, text in zip(batch.column("doc_id").to_pylist(), pc.utf8_length(texts).to_pylist(), texts.cast(pa.binary())):
                bare = text.as_py().translate(None, _SPACE)
                count = max(1, -(-len(bare) // size))
                digest = hashlib.sha256(bare).hexdigest()
                for at in range(count):
                    which.append(number.setdefault(bare[at * size : (at + 1) * size], len(number)))
                    for name, value in zip(places, (row, at, count, doc_id, n_chars, digest)):
                        places[name].append(value)
                row += 1
            order = np.argsort(which, kind="stable")
            kinds = {"row": pa.int64(), "at": pa.int32(), "blocks": pa.int32(), "doc_id": pa.int64(), "n_chars": pa.int64(), "text_sha256": pa.string()}
            fields = [pa.array(places[name], kind).take(pa.array(order)) for name, kind in kinds.items()]
            ends = np.cumsum(np.bincount(which, minlength=len(number)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(fields, list(kinds)))
            yield pa.RecordBatch.from_arrays([pa.array(list(number), pa.binary()), lists], ["block", "places"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, f"block binary, places array<struct<{_PLACE.replace(' ', ':').replace(',:', ',')}>>")


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``name``: one number for all rows of equal ``keys``, by sorting them; the binary ``block`` is left out."""
    kept = [f for f in rows.schema.fields if f.name != "block"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for key in keys:
                column = batch.column(key)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            first = tuple(batch.column(key)[0].as_py() for key in keys)
            new[0] = first != last
            last = tuple(batch.column(key)[-1].as_py() for key in keys)
            names = name + np.cumsum(new)
            name = int(names[-1])
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(names)], [f.name for f in kept] + ["name"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(number, f"{schema}, name long")


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: row, blocks, doc_id, n_chars, text_sha256 and name.

    Rows have equal texts exactly if ``blocks`` and ``name`` are equal.
    """
    places = _numbered(_blocks(docs, block_bytes), ["block"]).select(F.inline("places"), "name")
    places = tables.stored(places, "text_blocks")
    done = places.filter("at = 0")
    open_names = places.filter("blocks > 1").select("row", "at", "name")
    levels = (places.agg(F.max("blocks")).first()[0] or 1) - 1
    if not levels:
        return done.drop("at")
    for _ in range(levels.bit_length()):
        side = F.col("at") % 2
        pairs = open_names.groupBy("row", F.expr("at div 2").cast("int").alias("at")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = tables.stored(pairs, "text_pairs")
        names = tables.stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "text_pair_names")
        open_names = pairs.join(names, ["left", "right"]).select("row", "at", "name")
    last = open_names.withColumnRenamed("name", "last").drop("at")
    return done.join(last, "row", "left").withColumn("name", F.coalesce("last", "name")).drop("last", "at")


def find_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups documents of equal text; one row per input row.

    Of each group the row with the longest original text stays, then the one
    with the smallest doc_id (null last).  Returns doc_id, keep_id (of the row
    that stays), group_size, kept and text_sha256 (of the text without white
    space).  A null text counts as empty.  Repeated rows are copies of each
    other, of which one is kept; extra columns are ignored.
    """
    named = tables.stored(text_names(docs, block_bytes), "text_names")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = named.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("blocks", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return find_duplicates(tables.read(spark, folder, "documents"))
