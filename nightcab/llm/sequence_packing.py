"""Packs tokenized documents into as few fixed-length training sequences as possible.

Documents of equal length are interchangeable, so the packing is worked out on
the number of pieces of each length, which the sequence length bounds however
many documents there are.  First, sets of one or two pieces that are at least as
good as any other choice for their largest piece are fixed for good (dominance
reduction after Martello and Toth); best fit, longest first, packs what is left.
Every piece then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightcab.llm import tables
from nightcab.llm.byte_bpe import RANKS_FILE, Encoder, share_file
from nightcab.llm.text_arrays import ragged, slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def library_merge(path: str):
    """Encodes pieces of text with the ``tiktoken`` library, as ``Encoder`` expects."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    by_line = tiktoken.Encoding("lines", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    line_end = ranks[b"\n"]

    def merge(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # One call for all pieces, a line for each; those with line ends of their own go one by one.
        ends = np.append(0, np.cumsum(data == 0x0A))
        plain = ends[starts + lengths] == ends[starts]
        a, n = starts[plain], lengths[plain] + 1
        lines = data[np.minimum(ragged(n, a), len(data) - 1)]
        lines[np.cumsum(n) - 1] = 0x0A
        ids = by_line.encode_to_numpy(lines.tobytes().decode(), disallowed_special=()).astype(np.int64)
        breaks = np.flatnonzero(ids == line_end)
        counts = np.zeros(len(starts), np.int64)
        counts[plain] = np.diff(breaks, prepend=-1) - 1
        rest = [whole.encode_ordinary(data[starts[i] : starts[i] + lengths[i]].tobytes().decode()) for i in np.flatnonzero(~plain)]
        counts[~plain] = [len(x) for x in rest]
        found = np.zeros(counts.sum(), np.int64)
        first = np.cumsum(counts) - counts
        found[ragged(counts[plain], first[plain])] = ids[ids != line_end]
        for at, own in zip(first[~plain], rest):
            found[at : at + len(own)] = own
        return found, counts

    return merge


def tokenized_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and an end mark, cut where they exceed a sequence.

    Besides the columns of ``PIECES``, ``part`` and ``place`` number the pieces
    of one length: ``place`` counts within the task ``part``.
    """
    name = share_file(docs.sparkSession, ranks_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(library_merge(SparkFiles.get(name)))
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for some in slices(batch, "text"):
                ids, first = encoder.encode(some.column("text"))
                ids = np.insert(ids, first[1:], END_OF_DOCUMENT).astype("<u4")
                first = first + np.arange(len(first))
                totals = np.diff(first)
                n_pieces = -(-totals // capacity)
                piece = ragged(n_pieces, np.zeros(len(totals), np.int64))
                head = np.repeat((totals - 1) % capacity + 1, n_pieces)
                length = np.where(piece == 0, head, capacity)
                start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
                begin = np.repeat(first[:-1], n_pieces) + start
                order = np.argsort(length, kind="stable")
                place = np.empty(len(length), np.int64)
                place[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
                place += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column("doc_id").take(pa.array(np.repeat(np.arange(len(totals)), n_pieces))),
                    "piece": piece.astype(np.int32), "start": start, "length": length,
                    "ids_crc32": np.array([zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length)], np.int64),
                    "part": np.full(len(length), part, np.int32), "place": place,
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, f"{PIECES}, part int, place long")


def pack_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Contents of all sequences as (number of equal sequences, lengths in each).

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    left = dict(sorted((n, c) for n, c in counts.items() if c))
    lengths = list(left)
    packed = []

    def take(times: int, chosen: list[int]) -> None:
        packed.append((times, chosen))
        for n in chosen:
            left[n] -= times
        for n in set(chosen):
            if not left[n]:
                lengths.remove(n)

    # Dominance: fix a piece alone if nothing fits beside it, and with the longest partner if
    # that fills the sequence or if no two pieces fit, since no other choice can do better.
    for n in reversed(list(left)):
        while left[n]:
            room = capacity - n
            own = left[n] == 1 and bisect.bisect_right(lengths, room) and lengths[bisect.bisect_right(lengths, room) - 1] == n
            fitting = [x for x in lengths[max(0, bisect.bisect_right(lengths, room) - 2) : bisect.bisect_right(lengths, room)] if not (own and x == n)]
            if not fitting:
                take(left[n], [n])
                continue
            partner = fitting[-1]
            others = [x for x in lengths[:3] for _ in range(min(2, left[x] - (x == n)))]
            if partner != room and sum(others[:2]) <= room and len(others) > 1:
                break
            take(left[n] // 2 if partner == n else min(left[n], left[partner]), [n, partner])

    # Best fit on what is left; sequences of equal contents stay together.
    open_by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    rooms: list[int] = []
    for n in reversed(lengths):
        todo = left[n]
        while todo:
            at = bisect.bisect_left(rooms, n)
            room = rooms[at] if at < len(rooms) else capacity
            fit = min(room // n, todo)
            if at < len(rooms):
                times, inside = open_by_room[room].pop()
                used = min(times, todo // fit)
                if times > used:
                    open_by_room[room].append((times - used, inside))
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                used, inside = todo // fit, []
            todo -= used * fit
            rest = room - fit * n
            if not open_by_room[rest]:
                bisect.insort(rooms, rest)
            open_by_room[rest].append((used, inside + [n] * fit))
    return packed + [group for groups in open_by_room.values() for group in groups]


def place_table(packed: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """For each length and range of piece numbers: a sorted key, the first sequence, and the offset in it."""
    rows, sequence, taken = [], 0, defaultdict(int)
    for times, inside in packed:
        offset = 0
        for n in inside:
            rows.append((n << 44 | taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return tuple(table.T.copy())


def pack(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places every document's tokens: the columns of ``PIECES``, sequence_id and offset.

    A null text counts as empty and leaves its end mark alone.  Repeated rows
    are packed as often as they occur, rows with a null id too; extra columns
    are ignored; an empty table gives an empty result.
    """
    pieces = tables.stored(tokenized_pieces(docs, ranks_path, capacity), "packing_pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = tables.stored(by_part.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "packing_counts")
    counts = {n: c for n, c in by_part.groupBy("length").agg(F.sum("pieces")).collect()}
    keys, sequences, offsets = place_table(pack_counts(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("length").to_numpy() << 44 | batch.column("number").to_numpy()
            at = np.searchsorted(keys, wanted, "right") - 1
            columns = [*batch.columns[:5], pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(tables.small(by_part.drop("pieces")), ["part", "length"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number"))
    return numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack(tables.read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
