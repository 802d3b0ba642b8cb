"""The tree of common beginnings of conversations, with totals for every node.

Conversations that start with the same turns share the nodes of those turns, so a model server
or a trainer needs to process each node only once. A node is known by the turns that lead to
it: every turn is hashed together with its place, and the hashes up to the node are combined by
exclusive or (two 64-bit values, which keeps chance collisions out of reach). Such a combination
can be taken in chunks, so a conversation of any length is spread over tasks, and removing the
last turn from it gives the parent.

Totals over subtrees are rolled up in bands of ``BAND`` depths. Inside a band every node adds its
amounts to all its ancestors there. What then stands at the first node of each band is rolled up
over these nodes alone, which form a tree ``BAND`` times lower, in the same way. The completed
totals are passed on to the ancestors in the band above. A node thus meets at most ``BAND``
ancestors at a time, and the number of rounds grows with the logarithm of the depth only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ids import assign_ids
from tidewater.session import checkpoint_root

#: Depths in one band.
BAND = 8
#: Turns of one conversation, and ids that end at one node, that are handled together.
CHUNK = 1 << 16
_NODE = "struct<a:bigint,b:bigint>"
_AMOUNTS = ("n_leaves", "saved_bytes")


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` with positions from 1 in the order of ``turn``.

    A NULL ``turn`` comes first; turns with one number stand in the order of role and text. NULL
    roles and texts become empty, and rows without a ``conv_id`` are left out.
    """
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    counted = assign_ids(clean, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]).checkpoint()
    first = counted.groupBy("conv_id").agg(F.min("seq").alias("first")).checkpoint()
    return counted.join(first, "conv_id").select("conv_id", (F.col("seq") - F.col("first") + 1).alias("position"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, n_bytes)``: every conversation's way from the root."""
    own = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(half) for seed, half in ((1, "x"), (2, "y"))]
    rows = number_turns(turns).select("conv_id", F.col("position").alias("depth"), *own,
                                      F.octet_length("text").cast("long").alias("n_bytes"),
                                      F.floor(F.col("position") / CHUNK).alias("chunk"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conv_id", "chunk", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "xy"]).checkpoint()
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.bit_xor(c).over(so_far).alias(f"{c}_all") for c in "xy"]).join(chunks, ["conv_id", "chunk"])
    at = [F.col(f"{c}_all").bitwiseXOR(F.col(f"{c}_before")) for c in "xy"]
    node = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    root = node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    tops = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return tops.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast(_NODE).alias("parent"),
                       F.lit(0).cast("long").alias("n_bytes")).unionByName(
        rows.select("conv_id", "depth", node(*at).alias("node"),
                    node(at[0].bitwiseXOR(F.col("x")), at[1].bitwiseXOR(F.col("y"))).alias("parent"), "n_bytes"))


def _subtree_totals(amounts: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sums of ``amounts`` over the subtree of each node; ``paths`` holds ``(conv_id, depth, node)``."""
    depth, sums = F.col("depth"), [F.sum(c).alias(c) for c in _AMOUNTS]
    # The first node of a band also ends the band above, where its totals are passed on.
    last = F.when((depth > 0) & (depth % BAND == 0), F.floor(depth / BAND) - 1)
    placed = paths.select("conv_id", "depth", "node", F.explode(F.array_compact(F.array(F.floor(depth / BAND), last))).alias("band"))
    above = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    chains = (placed.withColumn("chain", F.collect_list("node").over(above))
              .groupBy("node", (F.floor(depth / BAND) > F.col("band")).alias("passes"))
              .agg(F.any_value("chain").alias("chain"), F.any_value("depth").alias("depth")).checkpoint())

    def added(values: DataFrame, passes: bool) -> DataFrame:
        met = chains.where(F.col("passes") == passes).join(values, "node")
        chain = F.slice("chain", 1, F.size("chain") - 1) if passes else F.col("chain")
        return met.select(F.explode(chain).alias("node"), *_AMOUNTS).groupBy("node").agg(*sums)

    inside = added(amounts, passes=False)
    if deepest < BAND:
        return inside
    inside = inside.checkpoint()
    heads = chains.where(~F.col("passes") & (depth % BAND == 0)).select("node")
    whole = _subtree_totals(inside.join(heads, "node"), paths.where(depth % BAND == 0).withColumn(
        "depth", F.floor(depth / BAND)), deepest // BAND)
    return inside.unionByName(added(whole, passes=True)).groupBy("node").agg(*sums)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_node, running = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node != open_node:
                if open_node is not None:
                    nodes.append(open_node)
                    hashes.append(running.hexdigest())
                open_node, running = node, hashlib.sha256(ids.encode())
            else:
                running.update(f",{ids}".encode())
        yield pa.record_batch([pa.array(nodes, pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                               pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if open_node is not None:
        yield pa.record_batch([pa.array([open_node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ascending, comma-joined ids in ``(node, conv_id)``.

    Ids are joined chunk by chunk and hashed as they stream past, so no node's list is ever held.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    chunks = ends.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids.alias("ids"))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(_hash_ends, f"node {_NODE}, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all common beginnings in ``(conv_id, turn, role, text)``, and where conversations end.

    Nodes: ``node`` and ``parent`` (keys), ``depth``, ``conv_id`` and ``parent_conv_id`` (smallest
    conversation through the node and its parent), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes of the subtree, the node included) and ``saved_bytes`` (text that need not be
    processed again below and at the node). Ends: ``(conv_id, node)``. ``conversations`` names all
    ids, so that those without turns end at the root; without it they are taken from ``turns``.
    Exact repeats of a turn are further turns. An empty table has no nodes.
    """
    checkpoint_root(turns.sparkSession)
    paths = _paths(turns, turns if conversations is None else conversations).checkpoint()
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("depth").alias("depth"),
        F.min("parent").alias("parent"), F.max("n_bytes").alias("n_bytes")).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    amounts = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(amounts, paths.select("conv_id", "depth", "node"), deepest)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", *_AMOUNTS),
        paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))


def summarise(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of ``prefix_tree``, with a digest of the conversations that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    return nodes.join(ends_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
