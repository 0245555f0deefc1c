"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The documents by n-grams incidence matrix is multiplied with its transpose, but
only where the product can reach the threshold:

1. Equal sets collapse to one class.
2. A first block of columns (each set's lowest hashes, twice as many as a
   partner may lack) shows which rows have enough n-grams in common
   with any other row.  Most documents end here.
3. The remaining rows are read whole.  N-grams that no other row has count
   against a row's allowance, and its rarest shared n-grams, as many as the
   allowance leaves plus one, are the keys under which any partner must meet it.
4. Each row is compared with one well-connected row of its keys; what that links
   becomes a component.  Then pairs from different components are
   compared, if their sizes and shared counts still allow the threshold.

No step drops a pair that reaches the threshold, and pairs inside a component
need no comparison, so a large group of near copies costs about its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.components import connected_components
from delayscope.llm.pieces import text_slices
from delayscope.llm.shingles import long_lists, set_digest, shingle_sets
from delayscope.llm.staging import settled


def _sets(docs: DataFrame, width: int, percent: int, whole: bool) -> DataFrame:
    """Per document its set size, the digest of its set and its n-grams: all, or the lowest hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 18):
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            sets = shingle_sets(texts, width)
            sizes = [len(s) for s in sets]
            lack = [n * (100 - percent) // 100 for n in sizes]
            kept = sets if whole else [s[: 2 * m + 1] for s, m in zip(sets, lack)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(sizes, pa.int32()),
                 pa.array([set_digest(s) for s in sets], pa.int64()), long_lists(kept)],
                ["id", "size", "digest", "grams"])

    return docs.select("text", "id").mapInArrow(hashed, "id long, size int, digest long, grams array<long>")


def _shared(rows: DataFrame) -> DataFrame:
    """``id`` and ``gram`` for each n-gram that another class has too, and in how many ``rows`` it is."""
    entries = rows.select("id", "digest", F.explode("grams").alias("gram"))
    common = (entries.groupBy("gram")
              .agg(F.min("digest").alias("one"), F.max("digest").alias("other"), F.count("*").alias("rows"))
              .where("one < other").select("gram", "rows"))
    return entries.select("id", "gram").join(common, "gram")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("grams").alias(f"grams_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    overlap = both.select("a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"),
                          (F.size("grams_a") + F.size("grams_b")).alias("sizes"))
    return overlap.where(F.col("overlap") * 100 >= (F.col("sizes") - F.col("overlap")) * percent).select("a", "b")


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, one row for each input row.

    Two documents link when the intersection of their shingle sets is at least
    ``percent`` hundredths of the union; ``component_id`` is the smallest id
    reachable by links.  A text with fewer than ``width`` words is one shingle.
    A null or blank text has size 0 and its own id as component.  Repeated rows
    come back repeated; a null id gives a null component.  Other columns of the
    input are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    need = F.expr(f"(size * {percent} + 99) div 100")
    first = settled(_sets(docs, width, percent, whole=False), "first-block")

    # Linked rows share more of the first block than their smallest possible partner may lack.
    least = F.floor(need * (100 - percent) / 100) + 1
    likely = settled(_shared(first.where("size > 0 and id is not null")).groupBy("id").agg(F.count("*").alias("met"))
              .join(first.select("id", "size", "digest"), "id").where(F.col("met") >= least)
              .groupBy("digest").agg(F.min("id").alias("id")).select("id"), "likely")

    rows = settled(_sets(docs.join(likely, "id").dropDuplicates(["id"]), width, percent, whole=True), "sets")
    # In the order of rarity, a row's own n-grams come first; a partner must appear before the allowance is used up.
    keyed = settled(_shared(rows).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("rows", "gram"))).alias("shared"), F.sum("rows").alias("weight"))
        .join(rows.select("id", "size"), "id")
        .withColumn("own", F.col("size") - F.size("shared")).withColumn("spare", F.size("shared") - need)
        .where("spare >= 0")
        .select("id", "size", "own", (F.col("weight") / F.col("size")).alias("weight"),
                F.expr("slice(shared, 1, int(spare) + 1).gram").alias("keys")), "keys")

    # One comparison for each row: with the most typical row that it shares a key with.
    postings = keyed.select("id", "weight", F.explode("keys").alias("key"))
    hubs = postings.groupBy("key").agg(F.min(F.struct((-F.col("weight")).alias("order"), "id")).alias("hub"))
    near = (postings.join(hubs, "key").groupBy("id").agg(F.min("hub").alias("hub"))
            .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).where("a > b").distinct())
    stars = settled(_verified(near, rows, percent), "stars")
    parts = connected_components(stars, "a", "b")

    # Pairs across components, where they first meet: what is left of both rows bounds their overlap.
    placed = settled(keyed.join(parts.withColumnRenamed("node", "id"), "id", "left")
                     .select("id", "size", "own", F.coalesce("component", "id").alias("component"), F.posexplode("keys"))
                     .select("id", "size", "component", (F.col("size") - F.col("own") - F.col("pos")).alias("left"),
                             F.col("col").alias("key")), "postings")
    mixed = placed.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"),
                                      F.min("size").alias("smallest"), F.max("left").alias("longest"))
    # Rows that not even the best partner possible under the key could link to stay out, so templates with much own text cost little.
    partner = F.greatest("smallest", F.ceil(F.col("size") * percent / 100))
    open_keys = (placed.join(mixed.where("one < other").select("key", "smallest", "longest"), "key")
                 .where(F.least("left", "longest") * (100 + percent) >= (F.col("size") + partner) * percent))
    right = open_keys.select("key", *(F.col(c).alias(f"{c}_b") for c in ("id", "size", "component", "left")))
    most = F.least("left", "left_b")
    rest = (open_keys.join(right, "key")
            .where((F.col("id") > F.col("id_b")) & (F.col("component") != F.col("component_b"))
                   & (most * 100 >= (F.col("size") + F.col("size_b") - most) * percent))
            .select(F.col("id").alias("a"), F.col("id_b").alias("b")).distinct())
    links = stars.unionByName(_verified(rest, rows, percent))
    joined = connected_components(links, "a", "b")

    classes = (first.where("size > 0").groupBy("digest").agg(F.min("id").alias("node"))
               .join(joined, "node", "left").select("digest", F.coalesce("component", "node").alias("component")))
    return (first.select("id", "size", "digest").join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component"))
                    .alias("component_id")))
