"""The trie of shared conversation openings, and what sharing them saves.

Training or serving can compute an opening once that many conversations begin with.  Each
distinct sequence of first turns is a node of the trie.  Subtree totals come from the Euler
tour technique, which needs no pass for each level, so a conversation of a million turns
costs no more rounds than a short one:

1. Every node gets an arc into its subtree and one out of it.  Linked in the order of a walk
   around the trie, the arcs form one list.
2. The list is ranked across the cluster.
3. A node's total is the difference of the running sums at its two arcs.

A turn's node is known by two sums of hashes over the turns up to it.  They are computed in
ranges of the order of all turns, so a conversation that holds most rows is no burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.list_ranking import rank_list, running_sums
from delayscope.llm.staging import settled
from delayscope.operators.ordered import range_buckets

_KEY = ["depth", "p", "q"]
_HOT = 1000  # a node with more than this fraction of all nodes as children is joined by broadcast


def _openings(turns: DataFrame) -> DataFrame:
    """Each turn's depth, the keys of the opening that it ends and of the one before it, and its length."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(text("role"), text("text")).alias("one"),
        F.xxhash64(text("text"), text("role"), F.lit(1)).alias("two"), F.length(text("text")).cast("long").alias("chars"))
    order = ["turn", "one", "two"]
    numbered = running_sums(range_buckets(hashed, ["conv_id", *order]), "conv_id", order, depth=F.lit(1).cast("long"))
    part = lambda *c: F.xxhash64("depth", *c).cast("decimal(20,0)")
    placed = numbered.withColumn("add_p", part("one", "two")).withColumn("add_q", part("two", "one"))
    summed = running_sums(placed, "conv_id", order, sum_p=F.col("add_p"), sum_q=F.col("add_q"))
    short = lambda c: F.pmod(c, F.lit(1 << 62).cast("decimal(20,0)")).cast("long")
    return summed.select(
        "conv_id", "depth", short(F.col("sum_p")).alias("p"), short(F.col("sum_q")).alias("q"),
        short(F.col("sum_p") - F.col("add_p")).alias("parent_p"), short(F.col("sum_q") - F.col("add_q")).alias("parent_q"),
        "chars")


def _joined_ids(ends: DataFrame) -> DataFrame:
    """Digest of the comma-joined ids of the conversations that end at each node, in ascending order.

    A digest must see its bytes in order.  So ranges of ids are joined to text first, wherever they
    lie; the task that hashes a node only reads those pieces, one at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.table(batch).group_by(_KEY, use_threads=False).aggregate([("conv_id", "min"), ("conv_id", "list")])
            ids = pc.binary_join(pc.cast(runs["conv_id_list"], pa.list_(pa.string())), ",")
            yield from pa.table([*(runs[k] for k in _KEY), runs["conv_id_min"], ids],
                                [*_KEY, "conv_id", "ids"]).combine_chunks().to_batches()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, hashlib.sha256(), []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            done.clear()
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                [*_KEY, "ends_sha256"])

        for batch in batches:
            for *key, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield finished()
        if node:
            done.append((*node, state.hexdigest()))
            yield finished()

    sort = [*_KEY, "conv_id"]
    texts = (ends.select(*sort).repartitionByRange(*sort).sortWithinPartitions(*sort)
             .mapInArrow(pieces, "depth long, p long, q long, conv_id long, ids string"))
    return (texts.repartition(*_KEY).sortWithinPartitions(*sort)
            .mapInArrow(digests, "depth long, p long, q long, ends_sha256 string"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """All nodes but the root with ``parent`` and ``parent_conv_id``.

    Few nodes can have a large share of all nodes as children; those are broadcast.
    """
    most = nodes.count() // _HOT
    up = ["depth", "parent_p", "parent_q"]
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("p").alias("parent_p"), F.col("q").alias("parent_q"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.where(F.col("n_children") > most).drop("n_children"))
    rest = parents.where(F.col("n_children") <= most).drop("n_children")
    below = nodes.where("depth > 0")
    return below.join(hot, up).unionByName(below.join(hot, up, "left_anti").join(rest, up))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The arcs of a walk around the trie, each with the one before it: 2 * node into a subtree, one more out of it."""
    rows = range_buckets(children.select("parent", "node"), ["parent", "node"])
    last = rows.groupBy("_bucket").agg(F.max(F.struct("parent", "node")).alias("left"))
    carried = last.select("_bucket", F.lag("left").over(Window.orderBy("_bucket")).alias("carried"))
    left = F.coalesce(F.lag(F.struct("parent", "node")).over(Window.partitionBy("_bucket").orderBy("parent", "node")),
                      F.col("carried"))
    into = (rows.join(F.broadcast(carried), "_bucket").withColumn("left", left)
            .select((F.col("node") * 2).alias("item"),
                    F.when(F.col("left.parent") == F.col("parent"), F.col("left.node") * 2 + 1)
                    .otherwise(F.col("parent") * 2).alias("before")))
    youngest = children.groupBy(F.col("parent").alias("node")).agg(F.max("node").alias("child"))
    out = nodes.join(youngest, "node", "left").select(
        (F.col("node") * 2 + 1).alias("item"), F.coalesce(F.col("child") * 2 + 1, F.col("node") * 2).alias("before"))
    root = nodes.where("depth = 0").select((F.col("node") * 2).alias("item"), F.lit(None).cast("long").alias("before"))
    return into.unionByName(out).unionByName(root)


def _subtree_sums(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` from running sums at the places of a node's two arcs."""
    # As many buckets as places in a bucket: neither a bucket nor the table of buckets gets large.
    width = int((2 * nodes.count()) ** 0.5) + 1
    arcs = places.select(F.expr("item div 2").alias("node"), (F.col("item") % 2 == 0).alias("inward"), "place")
    weight = lambda c: F.when(F.col("inward"), c).otherwise(0).cast("long")
    rows = arcs.join(nodes.select("node", "n_children", "saving"), "node").select(
        "node", "inward", "place", F.lit(0).alias("tour"), F.expr(f"place div {width}").alias("_bucket"),
        weight((F.col("n_children") == 0).cast("long")).alias("leaf"), weight(F.col("saving")).alias("saving"))
    sums = running_sums(rows, "tour", ["place"], leaves=F.col("leaf"), saved=F.col("saving"))
    # The sum on the way out, less the sum before the way in.
    within = lambda total, own: F.sum(F.when(F.col("inward"), F.col(own) - F.col(total)).otherwise(F.col(total)))
    return sums.groupBy("node").agg(within("leaves", "leaf").alias("n_leaves"), within("saved", "saving").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names further
    ``conv_id`` that may have no turns.  Turns are taken in the order of ``turn``, null first, then in
    an order of their contents that all conversations share; a null role or text is empty.
    Turns are equal if role and text are.  Rows without ``conv_id`` and other columns are not read.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` how many do,
    ``n_children`` how many different turns follow, ``n_leaves`` the openings below (or
    here) that nothing follows, ``saved_tokens`` the characters that the subtree holds
    once instead of in each conversation, ``ends_sha256`` the digest of the ids of those that end
    here.  Without conversations there are no rows.
    """
    openings = settled(_openings(turns), "openings")
    last = openings.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        last = last.unionByName(ids.join(last, "conv_id", "left_anti").select(
            "conv_id", *[F.lit(0).cast("long").alias(k) for k in _KEY]))
    last = settled(last, "ends")

    zero = F.lit(0).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(k) for k in (*_KEY, "parent_p", "parent_q")], "conv_id", "n_convs", zero.alias("saving"))
    found = openings.groupBy(*_KEY).agg(
        *[F.min(c).alias(c) for c in ("parent_p", "parent_q", "conv_id", "chars")], F.count("*").alias("n_convs"))
    found = found.withColumn("saving", (F.col("n_convs") - 1) * F.col("chars")).drop("chars").unionByName(root)
    found = settled(found.withColumn("node", F.monotonically_increasing_id()), "nodes")
    followed = found.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_p").alias("p"), F.col("parent_q").alias("q")).agg(
        F.count("*").alias("n_children"))
    nodes = settled(found.join(followed, _KEY, "left").fillna(0, ["n_children"]), "nodes")
    children = settled(_with_parents(nodes).select("node", "parent", "parent_conv_id"), "children")

    sums = _subtree_sums(nodes, rank_list(_tour(nodes, children)))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(children, "node", "left").join(sums, "node").join(_joined_ids(last), _KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
