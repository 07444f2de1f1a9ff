"""Links documents whose sets of five-word shingles are at least 75 % alike.

Equal sets are joined first.  Similar documents are then partitioned into groups:
each is compared with one leader at a time, chosen among documents that share its
lowest shingle hashes.  What is left to find are links between groups.  A matrix
of tokens and groups leads each document to the groups that it may resemble.  The
union of a group's tokens, kept as a bitmap, bounds how much the document can share
with any member, and only groups that reach the bound are opened and compared
document by document.

Many documents can hold the same passage, and then many pairs have to be compared.
They are compared in blocks of documents that met at the same token, so that a set
of shingles travels once for each block and not once for each pair.

Tokens are the lowest shingle hashes of a document (all of a short one).  Two sets
of similarity 0.75 share three quarters of them on average, so the chance that
the bounds below hide a link is less than one in a billion.  Passages that many
documents share are looked up last, so they bring hardly any documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightcab.llm import tables
from nightcab.llm.links import components, leader_links
from nightcab.llm.text_arrays import mix, ragged, run_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
TOKENS = 64
#: So many of a document's tokens, the rarest first, lead to all similar ones; a quarter and one more do if no similar document has more shingles than tokens.
FIRST_TOKENS = 40
#: The least share of their tokens that similar documents have in common.
LEAST_SHARE = 0.4
LEADER_TOKENS = 8
LEADER_ROUNDS = 2
#: 64-bit words of a bitmap of tokens.
BITMAP_WORDS = 8
#: Shingles of a block of documents that are compared together; a document counts as LEAST_WEIGHT shingles or more.
BLOCK_SHINGLES = 1_000_000
LEAST_WEIGHT = 1_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of every text; a text of fewer words has one for all of them, an empty text none."""
    words, first = word_hashes(column, lower=True)
    sets = []
    starts = np.arange(max(0, len(words) - SHINGLE_WORDS + 1))
    hashes = run_hashes(words, starts, starts + SHINGLE_WORDS).view(np.int64)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(run_hashes(words, np.array([a]), np.array([b])).view(np.int64) if b > a else np.zeros(0, np.int64))
    return sets


def _set_key(hashes: np.ndarray) -> int:
    return int(mix(np.append(hashes.view(np.uint64), np.uint64(len(hashes)))).sum(dtype=np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _with_sets(docs: DataFrame, most: int | None) -> DataFrame:
    """doc_id, text_key, set_key, n_shingles and the ``most`` lowest hashes (all if None)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                    "set_key": pa.array([_set_key(s) for s in sets], pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "hashes": _lists([s[:most] for s in sets]),
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, set_key long, n_shingles long, hashes array<long>")


def _alike(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The rows (a, b) of ``pairs`` whose sets are similar enough."""
    keys, lists = sets["set_key"].to_numpy(), pa.concat_arrays(sets["hashes"].chunks)
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    vocabulary, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(keys)
    a, b = (order[np.searchsorted(keys, pairs[side].to_numpy(), sorter=order)] for side in "ab")
    by_a = np.argsort(a, kind="stable")
    a, b = a[by_a], b[by_a]
    shared = np.zeros(len(a), np.int64)
    held = np.zeros(len(vocabulary), np.int64)
    borders = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
    for low, high in zip(borders[:-1], borders[1:]):
        own = codes[starts[a[low]] : starts[a[low]] + sizes[a[low]]]
        others = b[low:high]
        held[own] = 1
        shared[low:high] = np.add.reduceat(held[codes[ragged(sizes[others], starts[others])]], np.cumsum(sizes[others]) - sizes[others])
        held[own] = 0
    alike = 100 * shared >= SIMILAR_PERCENT * (sizes[a] + sizes[b] - shared)
    return pa.table({"a": keys[a[alike]], "b": keys[b[alike]]})


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys that are similar enough, by their full sets; those with one ``bucket`` are compared together."""
    pairs = tables.stored(pairs.select("bucket", "a", "b"), "shingle_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    texts = sets.join(wanted, "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key"))
    texts = tables.small(tables.stored(texts.select("text_key"), "shingle_texts"))
    chosen = docs.withColumn("text_key", F.xxhash64("text")).join(texts, "text_key", "left_semi").dropDuplicates(["text_key"])
    full = tables.stored(_with_sets(chosen, None).select("set_key", "n_shingles", "hashes"), "shingle_sets")
    # Large buckets are split into parts, and every two parts that hold a pair make a block.
    members = pairs.select("bucket", F.explode(F.array("a", "b")).alias("set_key")).distinct().join(full.select("set_key", "n_shingles"), "set_key")
    parts = members.groupBy("bucket").agg(F.ceil(F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT))) / BLOCK_SHINGLES).alias("n_parts"))
    one, two = (F.pmod(F.xxhash64(side), "n_parts") for side in "ab")
    blocks = pairs.join(parts, "bucket").select(F.xxhash64("bucket", F.least(one, two), F.greatest(one, two)).alias("block"), "a", "b")
    blocks = tables.stored(blocks, "shingle_blocks")
    held = blocks.select(F.col("block").alias("of_block"), F.explode(F.array("a", "b")).alias("set_key")).distinct().join(full.select("set_key", "hashes"), "set_key")
    alike = blocks.groupBy("block").cogroup(held.groupBy("of_block")).applyInArrow(_alike, "a long, b long")
    return tables.stored(alike, "shingle_links")


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the group that the links put each into."""
    groups = components(links).select(F.col("node").alias("set_key"), F.col("component").alias("new"))
    return nodes.drop("group").join(groups, "set_key", "left").withColumn("group", F.coalesce("new", "set_key")).drop("new")


def _bitmap(name: str) -> list[Column]:
    """Aggregates that set one bit for each value of ``token``."""
    bit = F.expr("shiftleft(1L, cast(shiftright(token, 8) & 63 AS int))")
    return [F.bit_or(F.when(F.pmod("token", F.lit(BITMAP_WORDS)) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"{name}_{i}") for i in range(BITMAP_WORDS)]


def open_groups(nodes: DataFrame) -> DataFrame:
    """Pairs of documents in different groups that the token-group matrix can't rule out."""
    held = nodes.select(F.explode("hashes").alias("token"), "set_key", "group")
    shared = held.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("token")
    held = tables.stored(held.join(tables.small(tables.stored(shared, "shared_tokens")), "token"), "held_tokens")
    matrix = tables.stored(held.select("token", "group").distinct(), "token_groups")
    # With the rarest tokens first, similar documents share one of their first few. Tokens of one group come before all others.
    rarity = matrix.groupBy("token").agg(F.count("*").alias("n_groups"))
    place = F.row_number().over(Window.partitionBy("set_key").orderBy("n_groups", "token"))
    ranked = held.join(rarity, "token").withColumns({"place": place, "n_held": F.count("*").over(Window.partitionBy("set_key"))})
    size = F.least("n_shingles", F.lit(TOKENS))
    # The quarter is enough only if all shingles of every similar document are tokens.
    first = F.when(100 * F.col("n_shingles") <= SIMILAR_PERCENT * TOKENS, F.floor(F.col("n_shingles") / 4) + 1).otherwise(FIRST_TOKENS)
    asked = ranked.join(nodes.select("set_key", "n_shingles"), "set_key").filter(F.col("place") + size - F.col("n_held") <= first)
    asked = tables.stored(asked.select("token", "set_key", "group", "n_held", size.alias("size")), "asked_tokens")
    documents = held.groupBy("set_key").agg(*_bitmap("own"))
    unions = held.groupBy(F.col("group").alias("other")).agg(*_bitmap("union"))
    groups = asked.select("token", F.col("group").alias("other")).distinct().join(unions, "other")
    # Tokens whose bit is set in the union, and those that share a bit with another token, may be in the group.
    words = [(F.col(f"own_{i}"), F.col(f"union_{i}")) for i in range(BITMAP_WORDS)]
    reach = F.col("n_held") - sum(F.bit_count(own) - F.bit_count(own.bitwiseAND(union)) for own, union in words)
    met = asked.join(documents, "set_key").join(groups, "token").filter((F.col("group") != F.col("other")) & (reach >= LEAST_SHARE * F.col("size")))
    opened = tables.stored(met.groupBy("set_key", "other").agg(F.min("token").alias("bucket")), "opened_groups")
    members = nodes.select(F.col("group").alias("other"), F.col("set_key").alias("member"), F.col("n_shingles").alias("n_theirs"))
    near = 100 * F.least("n_shingles", "n_theirs") >= SIMILAR_PERCENT * F.greatest("n_shingles", "n_theirs")
    pairs = opened.join(nodes.select("set_key", "n_shingles"), "set_key").join(members, "other").filter(near)
    return pairs.groupBy(F.least("set_key", "member").alias("a"), F.greatest("set_key", "member").alias("b")).agg(F.min("bucket").alias("bucket"))


def link_similar(docs: DataFrame) -> DataFrame:
    """Adds n_shingles and component_id to every row's doc_id.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the row's own included.  Texts without words, and null, are linked with
    nothing.  Repeated rows have equal sets and share their component; rows with
    a null id take part, and have a null component if no other id is reached.
    """
    sets = tables.stored(_with_sets(docs, TOKENS), "shingle_tokens")
    nodes = sets.filter("n_shingles > 0").select("set_key", "n_shingles", "hashes").dropDuplicates(["set_key"])
    nodes = tables.stored(nodes.withColumn("group", F.col("set_key")), "shingle_nodes")
    links = None
    for salt in range(LEADER_ROUNDS):
        buckets = nodes.select(F.explode(F.slice("hashes", 1, LEADER_TOKENS)).alias("bucket"), F.col("set_key").alias("node"), "group")
        # Similar documents share most of these hashes; those that share a passage only are left to the matrix.
        met = leader_links(buckets, salt).join(nodes.select(F.col("set_key").alias("node"), "n_shingles"), "node")
        pairs = met.filter(2 * F.col("n") >= F.least("n_shingles", F.lit(LEADER_TOKENS))).select(F.col("node").alias("a"), F.col("leader").alias("b"), F.col("leader").alias("bucket"))
        found = verified(pairs, docs, sets)
        links = links.union(found) if links else found
        nodes = _grouped(nodes, links)
    nodes = tables.stored(nodes, "shingle_groups")
    links = links.union(verified(open_groups(nodes), docs, sets))
    nodes = tables.stored(_grouped(nodes, links).select("set_key", "group"), "shingle_components")
    labelled = sets.select("doc_id", "n_shingles", "set_key").join(nodes, "set_key", "left")
    smallest = labelled.groupBy("group").agg(F.min("doc_id").alias("component_id")).filter("group IS NOT NULL")
    return labelled.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_similar(tables.read(spark, folder, "documents"))
