"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A text is first split into pieces, and each piece is merged on its own.  Every
leaf of a piece's tree holds the rank of the pair that starts at that byte (or
a number above all ranks), joined with the position, so that the root names the
leftmost pair of lowest rank.  One merge changes the pairs of two neighbours at
most, which updates two or three leaves and the nodes above them.

The trees of many pieces are rows of one matrix and take their merges together;
a piece that a batch repeats is merged once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import tables
from nightcab.llm.text_arrays import flat_bytes, mix, ragged, run_hashes, runs, slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE, OTHER = range(4)
#: What may follow an apostrophe as one piece: 's, 't, 'm, 'd, 're, 've, 'll.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


def pieces(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of back-to-back texts, given as code points.

    A piece is a run of letters, of numbers or of other characters, with a
    space before it if there is one; an apostrophe with a short ending; or
    white space, of which the last character before a word stands apart.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _classes()[points]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    new = border[:-1].copy()
    new[1:] |= kind[1:] != kind[:-1]
    last = np.ones(n, bool)  # of its run
    last[:-1] = new[1:]
    # The last white space before a word is split off; a plain space joins the word.
    ahead = (kind == SPACE) & last & ~border[1:]
    joins = np.flatnonzero(ahead & (points == 0x20))
    new[ahead] = True
    new[joins + 1] = False
    # An apostrophe that begins a piece takes an ending from the letters after it.
    marks = np.flatnonzero((points == 0x27) & new & last & ~border[1:])
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    closed = np.concatenate([border, np.ones(3, bool)])
    for ending in _ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, letter in enumerate(ending):
            fits &= (padded[marks + 1 + k] == ord(letter)) & ~closed[marks + 1 + k]
        found = marks[fits]
        new[found + 1] = False
        after = found + 1 + len(ending)
        after = after[after < n]
        # Letters left over begin a piece of their own.
        new[after] |= kind[after] == LETTER
        marks = marks[~fits]
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], n)


class Vocabulary:
    """Token bytes by rank, and the rank that each mergeable pair of tokens makes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                       if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.made = (np.array(x, np.int64) for x in zip(*pairs))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, or -1; a negative neighbour makes none."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.made[at], -1)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces ``data[start:start + length]`` back to back, and the count of each piece."""
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        counts, found = np.zeros(len(starts), np.int64), []
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, len(chosen) * width // 1_000_000 + 1):
                ids = self._merge_equal(data, starts[some], lengths[some], int(width))
                live = ids >= 0
                counts[some] = live.sum(1)
                found.append((some, ids[live]))
        ids = np.zeros(counts.sum(), np.int64)
        first = np.cumsum(counts) - counts
        for some, own in found:
            ids[ragged(counts[some], first[some])] = own
        return ids, counts

    def _merge_equal(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Ids at the byte where each token starts, -1 elsewhere; one row and one tree for each piece."""
        n, places = len(starts), np.arange(width)
        within = places < lengths[:, None]
        ids = np.full((n, width), -1, np.int64)
        ids[within] = self.of_byte[data[(starts[:, None] + places)[within]]]
        ranks = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        none = self.size * width  # above every leaf's value
        kind = np.int32 if none < 2**31 else np.int64
        tree = np.full((n, 2 * width), none, kind)
        tree[:, width:-1] = np.where(ranks >= 0, ranks * width + places[:-1], none)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        # Each place's neighbouring live places; a place past the end stands for none.
        after = np.broadcast_to((places + 1).astype(kind), (n, width)).copy()
        before = np.broadcast_to((places - 1).astype(kind), (n, width)).copy()
        tree, flat, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()

        row = np.flatnonzero(tree[1 :: 2 * width] < none)
        while len(row):
            least = tree[row * 2 * width + 1]
            base, left = row * width, least % width
            right = after[base + left]
            beyond = after[base + right]
            previous = before[base + left]
            made = least // width
            flat[base + left] = made
            flat[base + right] = -1
            after[base + left] = beyond
            inner, outer = beyond < width, previous >= 0
            before[(base + beyond)[inner]] = left[inner]
            following = np.where(inner, flat[base + np.minimum(beyond, width - 1)], -1)
            leading = np.where(outer, flat[base + np.maximum(previous, 0)], -1)
            up = self.merged(np.concatenate([made, leading]), np.concatenate([following, made]))
            place = np.concatenate([left, np.maximum(previous, 0)])
            value = np.where(up >= 0, up * width + place, none)
            root = 2 * width * row
            live = np.concatenate([np.ones(len(row), bool), outer])
            tree[root + width + right] = none
            tree[(np.concatenate([root, root]) + width + place)[live]] = value[live]
            root = np.concatenate([root, root, root[outer]])
            node = np.concatenate([left, right, previous[outer]]) + width
            while node[0] > 1:
                node >>= 1
                at = root + node
                twins = root + 2 * node
                tree[at] = np.minimum(tree[twins], tree[twins + 1])
            row = row[tree[row * 2 * width + 1] < none]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self.data[ragged(self.lengths[ids], self.starts[ids])].tobytes()


class Encoder:
    """Encodes columns of text and remembers the ids of the pieces it has met.

    ``merge(data, starts, lengths)`` gives the ids of pieces, and how many each
    has.  A piece is known by its 64-bit hash; among the ``most`` pieces that are
    kept at a time, a mistaken one is less likely than 1 in ten million.
    """

    def __init__(self, merge: Callable, most: int = 1_000_000):
        self.merge, self.most = merge, most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        ids, counts = self.merge(data, starts, lengths)
        at = np.searchsorted(self.keys, keys)
        self.slots = np.insert(self.slots, at, len(self.counts) + np.arange(len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts back to back, and each text's first id (one more entry ends the last)."""
        data, byte_offsets = flat_bytes(column)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        byte_of = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        offsets = np.searchsorted(byte_of, byte_offsets)
        starts, ends = pieces(points, offsets)
        keys, sample, which = np.unique(run_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends),
                                        return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        begin = byte_of[starts[sample[new]]]
        self._learn(keys[new], data, begin, byte_of[ends[sample[new]]] - begin)
        slot = self.slots[np.searchsorted(self.keys, keys)][which]
        counts = self.counts[slot]
        totals = np.append(0, np.cumsum(counts))
        return self.ids[ragged(counts, self.first[slot])], totals[np.searchsorted(starts, offsets)]


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def share_file(spark: SparkSession, path: str) -> str:
    """Sends a vocabulary file to all executors; returns the name that finds it there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes and decodes every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` is of the decimal ids joined by single spaces and
    ``decoded_sha256`` of the decoded bytes, both in lower-case hex.  A null
    text counts as empty and has no tokens.  Repeated rows and null ids stay,
    and extra columns are ignored.
    """
    name = share_file(docs.sparkSession, ranks_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(SparkFiles.get(name))
        encoder = Encoder(vocab.merge)
        numbers = [b"%d " % i for i in range(vocab.size)]
        digits = np.frombuffer(b"".join(numbers), np.uint8)
        widths = np.array([len(x) for x in numbers])
        places = np.cumsum(widths) - widths
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part.column("text"))
                rows = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
                written = (digits[ragged(widths[x], places[x])][:-1] for x in rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array(np.diff(first)),
                    "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in written],
                    "decoded_sha256": [hashlib.sha256(vocab.decode(x)).hexdigest() for x in rows],
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(tables.read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
