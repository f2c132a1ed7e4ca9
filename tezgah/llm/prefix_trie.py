"""A trie of conversations: how many share each beginning, and what that saves.

A node is a distinct sequence of first turns; its parent has one turn less.
Sums over whole subtrees come from a centroid decomposition of the parent
edges. In each round every large component loses its centroid: the lowest node
that still holds more than half of the component. What lies below the centroid
is summed once and added to the nodes on its path to the component's top. The
nodes below and the rest above then go on as components of their own, each at
most half as large. So a conversation of a million turns costs some twenty
rounds, not a million. Components that fit a task are summed there, from the
bottom up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import stored

# Nodes that a component may have to be summed in one task.
SMALL = 1000
# Turns of a path that one row of a join stands for.
_STRETCH = 1024
# Conversation ids that are written as one piece of text.
_IDS = 100_000
_STEPS = "path bigint, conv_id bigint, depth bigint, node binary, parent binary, bytes bigint, below bigint"
_LOT = 50_000
ROOT = hashlib.blake2b(digest_size=16).digest()


def _walk(batches):
    """A row for each conversation and node that it passes, from the root on."""
    names = [f.split()[0] for f in _STEPS.split(", ")]
    types = [{"bigint": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in _STEPS.split(", ")]
    rows = []

    def out():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for path, conv_id, turns in zip(batch["path"], batch["conv_id"], batch["turns"], strict=True):
            path, conv_id = path.as_py(), conv_id.as_py()
            left = len(turns) if turns.is_valid else 0
            node = ROOT
            rows.append((path, conv_id, 0, node, None, 0, left))
            for depth in range(1, left + 1):
                turn = turns[depth - 1].as_py() or {}
                role, text = ((turn.get(k) or "").encode() for k in ("role", "text"))
                parent, node = node, hashlib.blake2b(b"%b%d:%b%b" % (node, len(role), role, text), digest_size=16).digest()
                rows.append((path, conv_id, depth, node, parent, len(text), left - depth))
                if len(rows) >= _LOT:
                    yield out()
                    rows.clear()
    if rows:
        yield out()


def _join_ids(batches):
    """Runs of ids that end at one node as pieces of text; the rows are sorted."""
    node, first, ids = None, None, []
    for batch in batches:
        for n, i in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if n != node or len(ids) >= _IDS:
                if ids:
                    yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "first": [first], "ids": [",".join(ids)]})
                node, first, ids = n, i, []
            ids.append(str(i))
    if ids:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "first": [first], "ids": [",".join(ids)]})


def _hash_ids(batches):
    """SHA-256 over the pieces of each node, one piece at a time."""
    node, digest, done = None, None, []

    def out():
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        for n, ids in zip(batch["node"].to_pylist(), batch["ids"], strict=True):
            if n == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256()
            digest.update(ids.as_py().encode())
        if done:
            yield out()
            done.clear()
    if node is not None:
        done.append((node, digest.hexdigest()))
        yield out()


def _end_hashes(steps: DataFrame) -> DataFrame:
    """Digest of the ids of all conversations that end at a node. Many ids of one node are written by many tasks."""
    ends = steps.filter("below = 0 AND conv_id IS NOT NULL").select("node", "conv_id")
    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_join_ids, "node binary, first bigint, ids string"))
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_ids, "node binary, ends_sha256 string")


SUMS = ["leaves", "saved"]
_TOTALS = "node binary, n_leaves bigint, saved_tokens bigint"


def _sum_up(batches):
    """Subtree sums of components that each lie in one task, lowest nodes first."""
    waiting: dict[bytes, list[int]] = {}
    for batch in batches:
        out = []
        columns = (batch[c].to_pylist() for c in ("component", "node", "parent", "leaves", "saved", "more_leaves", "more_saved"))
        for component, node, parent, leaves, saved, more_leaves, more_saved in zip(*columns, strict=True):
            below = waiting.pop(node, (0, 0))
            leaves, saved = leaves + below[0], saved + below[1]
            out.append((node, leaves + more_leaves, saved + more_saved))
            if node != component:
                total = waiting.setdefault(parent, [0, 0])
                total[0] += leaves
                total[1] += saved
        if out:
            node, leaves, saved = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(leaves), pa.array(saved)], ["node", "n_leaves", "saved_tokens"])


def _split(rows: DataFrame, large: DataFrame, steps: DataFrame) -> DataFrame:
    """Take the centroid out of each `large` component, and book what lies below it on the path above."""
    rows = rows.join(large, "component")
    heavy = rows.filter(F.col("weight") * 2 > F.col("size")).groupBy("component").agg(
        F.min(F.struct("weight", "node", "depth", "path")).alias("c"), F.first("top").alias("top"))
    centroids = stored(heavy.select("component", "top", F.col("c.weight").alias("c_weight"), F.col("c.node").alias("c_node"),
                                    F.col("c.depth").alias("c_depth"), F.col("c.path").alias("c_path")), "trie_centroids")

    # A node below the centroid is found by the step that its conversation takes just after the centroid.
    next_step = steps.select(F.col("path").alias("s_path"), F.col("depth").alias("s_depth"), F.col("parent").alias("s_parent"), F.col("node").alias("child"))
    rows = rows.drop("size", "top").join(centroids.select("component", "c_node", "c_depth"), "component")
    placed = stored(rows.join(next_step, (F.col("path") == F.col("s_path")) & (F.col("c_depth") + 1 == F.col("s_depth"))
                              & (F.col("c_node") == F.col("s_parent")) & (F.col("depth") > F.col("c_depth")), "left")
                    .drop("s_path", "s_depth", "s_parent"), "trie_placed")

    totals = (placed.filter("child IS NOT NULL OR node = c_node").groupBy("component")
              .agg(*[F.sum(c).alias(c) for c in SUMS], *[F.sum(F.when(F.col("child").isNotNull(), F.col(c)).otherwise(0)).alias(f"under_{c}") for c in SUMS]))
    cut = centroids.join(totals, "component")
    stretch = F.explode(F.sequence(F.floor(F.col("top") / _STRETCH), F.floor((F.col("c_depth") - 1) / _STRETCH)))
    above = (cut.filter("c_depth > top").select("top", "c_depth", "c_weight", *SUMS, F.col("c_path").alias("path"), stretch.alias("stretch"))
             .join(steps.select("path", "depth", "node", F.floor(F.col("depth") / _STRETCH).alias("stretch")), ["path", "stretch"])
             .filter("depth >= top AND depth < c_depth").select("node", "c_weight", *SUMS))
    own = cut.select(F.col("c_node").alias("node"), "c_weight", *[F.col(f"under_{c}").alias(c) for c in SUMS])
    booked = above.union(own).select("node", "c_weight", *[F.col(c).alias(f"cut_{c}") for c in SUMS])
    return placed.join(booked, "node", "left").select(
        F.when(F.col("node") == F.col("c_node"), F.col("node")).otherwise(F.coalesce("child", "component")).alias("component"),
        "node", "parent", "depth", "path", (F.col("weight") - F.coalesce("c_weight", F.lit(0))).alias("weight"), *SUMS,
        *[(F.col(f"more_{c}") + F.coalesce(f"cut_{c}", F.lit(0))).alias(f"more_{c}") for c in SUMS])


def subtree_sums(nodes: DataFrame, steps: DataFrame, small: int = SMALL) -> DataFrame:
    """`node` with `n_leaves` and `saved_tokens`, the sums of `leaves` and `saved` over its subtree.

    `nodes` has node, parent, depth, path (of any conversation through the
    node), weight (the steps that conversations take from the node on, itself
    included), component (the top of its tree) and the two values; `steps` has
    path, depth, node and parent.
    """
    # A component is named by its top. `more` is what rounds have cut off below a node.
    rows = nodes.select("component", "node", "parent", "depth", "path", "weight", *SUMS,
                        *[F.lit(0).cast("long").alias(f"more_{c}") for c in SUMS])
    done = None
    while True:
        large = stored(rows.groupBy("component").agg(F.count("*").alias("n"), F.max("weight").alias("size"), F.min("depth").alias("top"))
                       .filter(F.col("n") > small).drop("n"), "trie_components")
        last = large.isEmpty()
        fit = rows if last else rows.join(large, "component", "left_anti")
        done = fit if done is None else done.union(fit)
        if last:
            break
        rows = stored(_split(rows, large, steps), "trie_rows")
    return done.repartition("component").sortWithinPartitions("component", F.desc("depth")).mapInArrow(_sum_up, _TOTALS)


def prefix_trie(conversations: DataFrame, small: int = SMALL) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    `conversations` has one row for each, with conv_id and `turns`, an ordered
    array of (role, text). A null role, text or turn counts as empty, and null
    turns as none. Rows that share a conv_id are conversations of their own;
    null ids count as conversations but are never named. An empty table has no rows.

    Columns: conv_id (smallest of the conversations that begin so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (ends of the trie in the
    subtree), saved_tokens (bytes of last texts that need not be read again,
    over the subtree) and ends_sha256 (digest of the ids, in order, of the
    conversations that end here).
    """
    numbered = conversations.select(F.monotonically_increasing_id().alias("path"), F.col("conv_id").cast("long").alias("conv_id"), "turns")
    steps = stored(numbered.mapInArrow(_walk, _STEPS), "trie_steps")
    nodes = stored(steps.groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.min("path").alias("path"), F.count("*").alias("n_convs"),
        F.sum(F.col("below") + 1).alias("weight"), F.count_if(F.col("below") > 0).alias("go_on")).withColumn("component", F.lit(bytearray(ROOT))), "trie_nodes")
    valued = nodes.withColumns({"leaves": (F.col("go_on") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    sums = subtree_sums(valued, steps, small)
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(children, "node", "left").join(_end_hashes(steps), "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
