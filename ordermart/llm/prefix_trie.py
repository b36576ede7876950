"""A trie of conversation prefixes, built by the recursion of van Emde Boas.

Conversations that begin with the same turns share nodes, so a prefix has to be
processed once for all of them. The trie shows where that pays.

It is built by halves, not turn by turn. All sequences are cut at half the greatest
depth. Each distinct first half is named by a hash and becomes the root of the lower
trie that hangs there. Upper trie and lower tries are cut again in the same way, all of
them in one pass, until single turns are left: 400 turns take nine passes. Equal halves
merge in every pass, so a prefix that millions of conversations share is one row.

Totals of subtrees travel upwards by doubling blocks: when every node knows the total of
its own block of depths, the tries below a cut are summed up and added to the nodes of
the block above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

ROOT = "named_struct('a', 0L, 'b', 0L)"
#: The name of a node: its parent's name and its turn, hashed twice with different beginnings.
CHILD = "named_struct('a', xxhash64({0}.a, {1}.a), 'b', xxhash64(1, {0}.b, {1}.b))"
IDS_IN_A_BLOCK = 4096


@dataclass
class PrefixTrie:
    """``nodes``: ``node, parent`` (names), ``depth, first_id, parent_first_id, n_convs, n_children, n_leaves,
    saved_tokens``. ``ends``: for each conversation the ``node`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _name_after(turns: str, root: str) -> Column:
    return F.expr(f"aggregate({turns}, {root}, (r, x) -> {CHILD.format('r', 'x')})")


def _sequences(turns: DataFrame, conversations: DataFrame | None, id_column: str, order_column: str) -> DataFrame:
    """One row per conversation: ``id`` and its ``turns`` in order, as hashes with word counts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(F.col(id_column).alias("id"), F.struct(
        F.col(order_column).alias("at"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        known = conversations.select(F.col(id_column).alias("id"), F.lit(None).cast(hashed.schema["turn"].dataType).alias("turn"))
        hashed = hashed.unionByName(known)
    gathered = hashed.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.withColumn("turns", F.expr("transform(turns, t -> named_struct('a', t.a, 'b', t.b, 'words', t.words))"))


def _merged(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("root", "above", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("first_id").alias("first_id"))


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", order_column: str = "turn",
) -> PrefixTrie:
    """Build the trie of all prefixes of the conversations in ``turns``.

    ``turns`` has ``role`` and ``text`` beside the two named columns; a null role or text
    is an empty one. Turns are ordered by ``order_column``, nulls first, ties by content,
    and a repeated row is a turn of its own. ``conversations`` may list ids that have no
    turns; they end at the root. Rows without an id are left out. An empty table has no
    nodes. Each node counts the conversations through it, its children, the leaves of its
    subtree (itself, if it is one), and ``saved_tokens``: the words that need not be read
    again in its subtree if each node is processed once. The hashes of one conversation's
    turns, 24 bytes each, have to fit in a row.
    """
    sequences = stored(_sequences(turns, conversations, id_column, order_column), "conversations")
    ends = sequences.select("id", _name_after("turns", ROOT).alias("node"))
    longest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    blocks = [1 << i for i in range(max(longest - 1, 0).bit_length())]

    pieces = sequences.where("size(turns) > 0").select(
        F.expr(ROOT).alias("root"), F.lit(0).alias("above"), "turns", F.lit(1).cast("long").alias("n_convs"), F.col("id").alias("first_id"))
    cuts = {}
    for block in reversed(blocks):
        whole = stored(_merged(pieces), f"pieces-{2 * block}")
        head = f"slice(turns, 1, {block})"
        cuts[block] = whole.where(f"size(turns) > {block}").select("root", "above", F.expr(head).alias("turns")).distinct()
        halves = whole.withColumn("half", F.explode(F.when(F.size("turns") > block, F.array(
            F.struct("root", "above", F.expr(head).alias("turns")),
            F.struct(_name_after(head, "root").alias("root"), (F.col("above") + block).alias("above"),
                     F.expr(f"slice(turns, {block + 1}, size(turns))").alias("turns")),
        )).otherwise(F.array(F.struct("root", "above", "turns")))))
        pieces = halves.select("half.*", "n_convs", "first_id")

    single = _merged(pieces).withColumn("turn", F.col("turns")[0])
    nodes = stored(single.select(
        F.expr(CHILD.format("root", "turn")).alias("node"), F.col("root").alias("parent"), (F.col("above") + 1).alias("depth"),
        "first_id", "n_convs", ((F.col("n_convs") - 1) * F.col("turn.words")).alias("saved_tokens")), "nodes")
    everything = sequences.agg(F.count(F.lit(1)).alias("n_convs"), F.min("id").alias("first_id")).where("n_convs > 0")
    root = everything.select(F.expr(ROOT).alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
                             F.lit(0).alias("depth"), "first_id", "n_convs", F.lit(0).cast("long").alias("saved_tokens"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(nodes.unionByName(root).join(children, "node", "left").fillna(0, ["n_children"])
                     .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "counted-nodes")
    totals = _subtree_totals(counted, cuts)
    parents = counted.select(F.col("node").alias("parent"), F.col("first_id").alias("parent_first_id"))
    named = counted.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "parent", "left")
    return PrefixTrie(named.select("node", "parent", "depth", "first_id", "parent_first_id", "n_convs", "n_children",
                                   "n_leaves", "saved_tokens"), ends)


def _subtree_totals(nodes: DataFrame, cuts: dict[int, DataFrame]) -> DataFrame:
    """``node, n_leaves, saved_tokens`` summed over each node's subtree.

    ``cuts[b]`` holds the paths of ``b`` turns at whose ends lower tries hang.
    """
    known = nodes.select("node", "parent", "depth", "n_leaves", "saved_tokens")
    for block in sorted(cuts):
        below = known.where(F.pmod(F.col("depth") - 1, F.lit(2 * block)) == block).groupBy(F.col("parent").alias("cut")).agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        path = F.expr("aggregate(turns, array(root), (names, x) -> concat(names, array("
                      f"{CHILD.format('element_at(names, -1)', 'x')})))")
        paths = cuts[block].select("above", path.alias("path")).withColumn("cut", F.element_at("path", -1))
        above = paths.join(below, "cut").select("n_leaves", "saved_tokens", "above", "path", F.explode(
            F.sequence(F.lit(1), F.size("path") - 1)).alias("i"))
        added = above.select(F.col("path")[F.col("i")].alias("node"), F.col("path")[F.col("i") - 1].alias("parent"),
                             (F.col("above") + F.col("i")).alias("depth"), "n_leaves", "saved_tokens")
        known = known.unionByName(stored(added.groupBy("node", "parent", "depth").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), f"totals-{2 * block}"))
    # the root stands above all blocks
    root = known.where("depth = 1").select(F.col("parent").alias("node"), "n_leaves", "saved_tokens")
    return known.select("node", "n_leaves", "saved_tokens").unionByName(root).groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their integer ids in ascending order,
    joined by commas: ``node, ends_sha256``.

    Ids are joined in blocks first. The blocks of a node stream through its hash in
    order, so a node of any size takes no more memory than one block.
    """
    blocks = ends.groupBy("node", F.floor(F.col("id") / IDS_IN_A_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.select(F.col("node.a").alias("a"), F.col("node.b").alias("b"), "block", "ids").repartition(
        "a", "b").sortWithinPartitions("a", "b", "block")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != current:
                    if state:
                        done.append((*current, state.hexdigest()))
                    current, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(*current, state.hexdigest())])

    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], names=["a", "b", "ends_sha256"])
