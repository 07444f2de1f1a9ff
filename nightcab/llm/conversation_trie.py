"""The prefix trie of conversations: how many share each beginning, and what storing shared turns once would save.

Conversations are cut into blocks of a few turns.  They are grouped by their
successive block digests first, so that many equal beginnings become one row
each.  Single turns are looked at only then: where one block follows another
without an alternative, its turns are passed by everyone in the group; where
several blocks follow, siblings diverge, and the turns that they still share are
found by comparing the beginnings of those blocks.

A node is known by its depth and the digest of its path, which combines the
digests of all turns so far, each mixed with its position, by exclusive or (128
bits).  Paths can thus be combined from parts: a long conversation is handled a
span at a time and never gathered in one task.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcab.llm import tables

BLOCK_TURNS = 4
_SPAN = 4096
_IDS = 65_536
_WORD = r"[^\x20\x09-\x0D]++"
_NODE = ["depth", "a", "b"]


def _running(rows: DataFrame, order: list, span: Column, names: list[str], total: Callable, combine: Callable) -> DataFrame:
    """Replaces the named columns by their running totals in the row's conversation, its own value included.

    Rows of one ``span`` are added up by one task; the totals of earlier spans
    are added to them, so a long conversation spreads over many tasks.
    """
    rows = rows.withColumn("span", span)
    spans = rows.groupBy("conv_id", "span").agg(*(total(name).alias(f"earlier_{name}") for name in names))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "span", *(total(f"earlier_{name}").over(earlier).alias(f"earlier_{name}") for name in names))
    spans = spans.filter(F.col(f"earlier_{names[0]}").isNotNull())
    here = Window.partitionBy("conv_id", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {name: combine(total(name).over(here), F.coalesce(F.col(f"earlier_{name}"), F.lit(0))) for name in names}
    rows = rows.join(spans, ["conv_id", "span"], "left").withColumns(added)
    return rows.drop("span", *(f"earlier_{name}" for name in names))


def _paths(turns: DataFrame) -> DataFrame:
    """Every conversation's blocks: conv_id, block, the node before it, and depth, a, b and words after each of its turns."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    narrow = turns.select("conv_id", F.col("turn").cast("long"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words"), F.lit(1).cast("long").alias("depth"))
    narrow = tables.stored(narrow, "turn_digests")
    lowest = F.lit(-(2**63))  # turns without a number come first
    turns = _running(narrow, [F.asc_nulls_first("turn"), "digest"], F.coalesce(F.expr(f"turn div {_SPAN}"), lowest), ["depth"], F.sum, operator.add)
    turns = turns.withColumns({"a": F.xxhash64("digest", "depth"), "b": F.xxhash64("depth", "digest")})
    blocks = turns.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.array_sort(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("turns"))
    blocks = tables.stored(blocks.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), "turn_blocks")
    blocks = _running(blocks, ["block"], F.expr(f"block div {_SPAN}"), ["a", "b"], F.bit_xor, Column.bitwiseXOR)
    before = {name: F.col(name).bitwiseXOR(F.col(f"own_{name}")) for name in ("a", "b")}

    def path(name: str, at: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, at + 1), before[name], lambda done, turn: done.bitwiseXOR(turn[name])).alias(name)

    turns = F.transform("turns", lambda turn, at: F.struct(turn["depth"].alias("depth"), path("a", at), path("b", at), turn["words"].alias("words")))
    return tables.stored(blocks.select("conv_id", "block", before["a"].alias("before_a"), before["b"].alias("before_b"), turns.alias("turns")), "turn_paths")


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node below the root: depth, a, b, its parent's a and b, words of its last turn, n_convs and conv_id."""
    end, parent = F.element_at("turns", -1), ["block", "before_a", "before_b"]
    kinds = paths.groupBy(*parent, end["depth"].alias("depth"), end["a"].alias("a"), end["b"].alias("b")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")).drop(*_NODE)
    kinds = tables.stored(kinds, "turn_block_groups")
    diverging = tables.stored(kinds.groupBy(*parent).count().filter("count > 1").drop("count"), "diverging_blocks")

    def opened(some: DataFrame) -> DataFrame:
        before = F.transform("turns", lambda turn, at: F.struct(
            turn["depth"].alias("depth"), turn["a"].alias("a"), turn["b"].alias("b"),
            F.coalesce(F.get("turns", at - 1)["a"], F.col("before_a")).alias("parent_a"),
            F.coalesce(F.get("turns", at - 1)["b"], F.col("before_b")).alias("parent_b"), turn["words"].alias("words")))
        return some.select(F.inline(before), "n_convs", "conv_id")

    alone = opened(kinds.join(diverging, parent, "left_anti"))
    shared = opened(kinds.join(diverging, parent, "left_semi")).groupBy(*_NODE).agg(
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.first("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return alone.unionByName(shared)


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids that end at each node, comma-joined.

    Ids come in lists of a bounded number range, and each node's lists pass
    through one running hash, so no list grows with the number of conversations.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = ends.groupBy(*_NODE, F.expr(f"conv_id div {_IDS}").alias("range")).agg(F.min("conv_id").alias("first"), ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(name).to_pylist() for name in [*_NODE, "ids"])):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(ids.encode())
            yield from _rows(done)
        if node:
            yield from _rows([(*node, state.hexdigest())])

    lists = lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").select(*_NODE, "ids")
    return lists.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def _rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*_NODE, "ends_sha256"])


def _subtree_totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens summed over the subtree of every node.

    The nodes whose smallest member is one conversation lie on its path, from
    some depth down to its end.  So that conversation adds, to every node that it
    passes, what its own nodes from there on hold.
    """
    members = paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", F.inline("turns")).drop("words")
    values = nodes.select("conv_id", "depth", "n_leaves", "saved_tokens")
    held = members.join(values, ["conv_id", "depth"], "left").na.fill(0, ["n_leaves", "saved_tokens"])
    held = _running(tables.stored(held, "turn_values"), [F.desc("depth")], F.expr(f"-(depth div {_SPAN})"), ["n_leaves", "saved_tokens"], F.sum, operator.add)
    return held.groupBy(*_NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (the root, depth 0) included.

    ``turns`` has conv_id, turn, role and text.  Turns follow by ``turn``, null
    first; those of equal number in a fixed order of their contents.  A null role
    or text is empty, and repeated rows are turns of their own.  Rows without a
    conv_id take no part, and other columns are ignored.  ``conversations`` may
    name conv_ids that have no turns; they belong to the root.

    Returns conv_id (the smallest of those that begin so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (of its subtree), saved_tokens (words that its
    subtree would store less often if each node's last turn were stored once) and
    ends_sha256 (of the conv_ids that end there).  Without conversations there are no rows.
    """
    turns = turns.filter("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))
    paths = _paths(turns)
    nodes = tables.stored(_nodes(paths), "trie_nodes")

    last = F.max(F.element_at("turns", -1)).alias("last")
    ends = paths.groupBy("conv_id").agg(last).select("conv_id", *(F.col(f"last.{name}").alias(name) for name in _NODE))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL").distinct()
        ends = ends.join(every, "conv_id", "full").na.fill(0, _NODE)
    ends = tables.stored(ends, "conversation_ends")

    none = F.lit(None).cast("long")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")  # one row
    root = root.select(*(F.lit(0).cast("long").alias(name) for name in _NODE), none.alias("parent_a"), none.alias("parent_b"), F.lit(0).alias("words"), "n_convs", "conv_id")
    nodes = nodes.unionByName(root)
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").na.fill(0, ["n_children"])
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    nodes = tables.stored(nodes, "trie_nodes")

    below = tables.stored(_subtree_totals(paths, nodes.filter("depth > 0")), "trie_totals")
    whole = nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))  # one row
    below = below.unionByName(whole.select(*(F.lit(0).cast("long").alias(name) for name in _NODE), "n_leaves", "saved_tokens"))
    parents = nodes.filter("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(below, _NODE).join(_ends_hashes(ends), _NODE, "left")
    found = found.join(parents, ["depth", "parent_a", "parent_b"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
