"""Mines hard negatives: rows of another label that lie close to an anchor, but not as close as its positives.

Scores are exact integer inner products.  A block of rows meets a block of
anchors at a time, and several rows are scored by one multiplication: their
components are shifted to be non-negative and written side by side into the
fields of one wide integer, which every anchor component multiplies once.  The
fields are wide enough that no sum runs over, so each row's score is read back
exactly.  The wide integers have up to 53 bits, which doubles hold exactly, so
that matrix products can work on them; components too large for that use
integers without a limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcab.llm import tables

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A hard negative scores between these percentages of the positive.
LOWEST, HIGHEST = 30, 90

_BLOCK_ROWS = 2048
_ANCHOR_ROWS = 256
_EXACT = 2.0**53
_LONG = 2**63 - 1
_NONE = -(2**63)
_BLOCK = "ids array<long>, labels array<int>, width int, parts array<double>"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows``, both whole numbers in doubles; beyond a long they stay at its limit."""
    least, lowest = anchors.min(initial=0), rows.min(initial=0)
    largest = (anchors - least).sum(1).max(initial=0) * (rows - lowest).max(initial=0)
    if max(largest, abs(least), abs(lowest)) >= _EXACT:
        whole = np.vectorize(int, otypes=[object])
        anchors, rows, least, lowest = whole(anchors), whole(rows), int(least), int(lowest)
        largest = (anchors - least).sum(1).max() * (rows - lowest).max()
        bits = largest.bit_length()
        fields = 8
    else:
        bits = max(1, int(largest).bit_length())
        fields = 53 // bits
    padded = np.concatenate([rows - lowest, np.zeros((-len(rows) % fields, rows.shape[1]), rows.dtype)])
    wide = sum(padded[at::fields] * 2 ** (bits * at) for at in range(fields))
    products = (anchors - least) @ wide.T
    if products.dtype != object:
        products = products.astype(np.int64)
    scores = np.empty((len(anchors), len(padded)), products.dtype)
    for at in range(fields):
        scores[:, at::fields] = (products >> (bits * at)) & (2**bits - 1)
    shift = lowest * anchors.sum(1)[:, None] + least * rows.sum(1)[None, :] - least * lowest * rows.shape[1]
    if products.dtype == object:
        return np.clip(scores[:, : len(rows)] + shift, -_LONG, _LONG).astype(np.int64)
    return scores[:, : len(rows)] + shift.astype(np.int64)


class _Best:
    """The best ``n`` rows of each slot so far: higher scores first, ties by smaller id."""

    def __init__(self, slots: int, n: int):
        self.scores, self.ids = np.full((slots, n), _NONE), np.zeros((slots, n), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        n = self.scores.shape[1]
        allowed &= scores >= self.scores[:, -1:]
        full = np.flatnonzero(allowed.sum(1) > n)
        if len(full):
            some = np.where(allowed[full], scores[full], _NONE)
            allowed[full] &= some >= np.partition(some, -n, axis=1)[:, -n, None]
        slot, at = np.nonzero(allowed)
        if not len(slot):
            return
        changed, slot = np.unique(slot, return_inverse=True)
        slot = np.concatenate([slot, np.repeat(np.arange(len(changed)), n)])
        found = np.concatenate([scores[allowed], self.scores[changed].ravel()])
        found_ids = np.concatenate([ids[at], self.ids[changed].ravel()])
        order = np.lexsort((found_ids, ~found, slot))  # ~x orders like -x, without running over
        first = np.searchsorted(slot[order], np.arange(len(changed)))
        order = order[first[:, None] + np.arange(n)]
        self.scores[changed], self.ids[changed] = found[order], found_ids[order]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix, rounded down; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(column.flatten().to_numpy())
    return out


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Packs rows of vec_id, label and vector into blocks, each one row; other columns become arrays of theirs."""
    others = rows.columns[3:]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                matrix = _matrix(part.column("vector"))
                columns = [part.column("vec_id"), part.column("label"), None, pa.array(matrix.ravel()), *(part.column(name) for name in others)]
                values = [pa.array([matrix.shape[1]], pa.int32()) if c is None else pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
                yield pa.RecordBatch.from_arrays(values, ["ids", "labels", "width", "parts", *others])

    schema = ", ".join([_BLOCK, *(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema.fields[3:])])
    return rows.mapInArrow(pack, schema)


class _Block:
    def __init__(self, row: dict[str, pa.Array], at: int, prefix: str = ""):
        def values(name: str) -> pa.Array:
            return row[prefix + name][at].values

        self.ids, self.labels = values("ids").to_numpy(), values("labels").to_numpy()
        self.matrix = values("parts").to_numpy().reshape(len(self.ids), row[prefix + "width"][at].as_py())
        self.values = values


def _widened(one: np.ndarray, width: int) -> np.ndarray:
    return np.pad(one, ((0, 0), (0, width - one.shape[1])))


def _best(rows: DataFrame, anchors: DataFrame, schema: str, search: Callable) -> DataFrame:
    """Lets every block of anchors meet every block of rows; a task keeps only the best rows of each anchor.

    ``search(anchors)`` starts the search of one anchor block: it returns a
    function that takes in a block of rows with their scores, and one that gives the result.
    """
    renamed = anchors.select(*(F.col(name).alias(f"anchor_{name}") for name in anchors.columns))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for at in range(batch.num_rows):
                some, anchor = _Block(columns, at), _Block(columns, at, "anchor_")
                width = max(some.matrix.shape[1], anchor.matrix.shape[1])
                first = int(anchor.ids[0])
                if first not in searches:
                    searches[first] = search(anchor)
                searches[first][0](some, packed_scores(_widened(anchor.matrix, width), _widened(some.matrix, width)))
        for _, result in searches.values():
            yield result()

    # The stated anchors meet all rows in blocks; Spark broadcasts the anchors only below its own size limit.
    return rows.crossJoin(renamed).mapInArrow(meet, schema)


def _result(names: list[str], best: _Best, *columns: np.ndarray) -> pa.RecordBatch:
    slot, at = np.nonzero(best.scores != _NONE)
    return pa.RecordBatch.from_arrays([*(pa.array(c[slot]) for c in columns), pa.array(best.ids[slot, at]), pa.array(best.scores[slot, at])], names)


def _ranked(found: DataFrame, keys: list[str], other: str, score: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchors`` says which rows are
    anchors.  Components count as ``floor(scale * x)``.  An anchor's positives are
    its best ``positives`` other rows of the same label, and its hard negatives
    the best ``negatives`` rows of other labels that score between ``lowest`` and
    ``highest`` percent of the positive; ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null or
    not finite, take no part.  Of rows that share a vec_id, the one with the
    smallest label and vector counts.  Shorter vectors count as if they ended in
    zeros.  Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), scaled.alias("vector"), anchors.alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = tables.stored(rows, "vectors")
    blocks = tables.stored(_blocks(rows.drop("is_anchor"), _BLOCK_ROWS), "vector_blocks")
    chosen = rows.filter("is_anchor").drop("is_anchor").repartition("vec_id")
    asking = tables.stored(_blocks(chosen, _ANCHOR_ROWS), "anchor_blocks")

    def near(anchor: _Block):
        best = _Best(len(anchor.ids), positives)

        def add(some: _Block, scores: np.ndarray) -> None:
            best.add(scores, some.ids, (anchor.labels[:, None] == some.labels) & (anchor.ids[:, None] != some.ids))

        return add, lambda: _result(["vec_id", "positive_id", "positive_score"], best, anchor.ids)

    found = _best(blocks, asking, "vec_id long, positive_id long, positive_score long", near)
    found = _ranked(found, ["vec_id"], "positive_id", "positive_score", positives)
    found = found.groupBy("vec_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asking = tables.stored(_blocks(chosen.join(found, "vec_id"), _ANCHOR_ROWS), "anchor_blocks")

    def between(anchor: _Block):
        lists = anchor.values("positive_ids")
        slot = np.repeat(np.arange(len(anchor.ids)), lists.value_lengths().to_numpy())
        ids, bars = lists.flatten().to_numpy(), anchor.values("positive_scores").flatten().to_numpy()
        low = np.array([-(-lowest * int(bar) // 100) for bar in bars], np.int64)[:, None]
        high = np.array([highest * int(bar) // 100 for bar in bars], np.int64)[:, None]
        best = _Best(len(slot), negatives)

        def add(some: _Block, scores: np.ndarray) -> None:
            scores = scores[slot]
            best.add(scores, some.ids, (anchor.labels[slot, None] != some.labels) & (scores >= low) & (scores <= high))

        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return add, lambda: _result(names, best, anchor.ids[slot], ids, bars)

    found = _best(blocks, asking, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", between)
    found = _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
