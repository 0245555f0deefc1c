"""Divide texts into shards of equal bytes by a histogram sort.

Texts are ordered by a hash.  Exact byte counts below candidate boundaries show
where the shard boundaries lie; only the intervals that hold one are counted
again, more finely, until each boundary is within tolerance.  One exchange then
moves every row to its place.  Equal texts share a hash and so a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.staging import settled

_DIGIT = 12  # bits of the key that one count resolves
_BUCKET_BYTES = 64 << 20


def _splitters(sizes: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, int]]:
    """Boundaries as (bits, prefix): the keys below have about the target's bytes."""
    found: dict[int, tuple[int, int]] = {}
    open_at = {k: (0, 0.0) for k in range(len(targets))}  # prefix that holds the boundary, bytes below it
    for bits in range(_DIGIT, 61, _DIGIT):
        prefix = F.shiftrightunsigned("key", 64 - bits)
        held = sizes if bits == _DIGIT else sizes.where(
            F.shiftrightunsigned("key", 64 - bits + _DIGIT).isin([p for p, _ in open_at.values()]))
        counted = sorted(held.groupBy(prefix.alias("prefix")).agg(F.sum("size")).collect())
        for k, (parent, below) in list(open_at.items()):
            inside = [(p, n) for p, n in counted if p >> _DIGIT == parent]
            for p, n in inside:
                if below + n >= targets[k] or p == inside[-1][0]:
                    if n <= tolerance or bits == 60:
                        found[k] = (bits, p + (targets[k] - below > n / 2))
                        del open_at[k]
                    else:
                        open_at[k] = (p, below)
                    break
                below += n
        if not open_at:
            break
    return [found[k] for k in sorted(found)]


def _whole_groups(groups: list[tuple[int, int]], shards: int, total: int) -> tuple[dict[int, int], list[float]]:
    """A shard for each large group of equal texts that fits one, and the bytes each shard has left."""
    room, placed = [total / shards] * shards, {}
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        best = max(range(shards), key=lambda k: (room[k], -k))
        if size <= room[best]:
            placed[key] = best
            room[best] -= size
    return placed, room


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.005,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``size``, ``shard`` and ``slot``, which replace columns of those names.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1).  Shards differ by about
    ``tolerance`` of a shard at each end.  ``slot`` numbers the rows of a shard
    from 0 without gaps.  Equal texts stay together, unless they have more bytes
    than fit in one shard; those are spread.  An empty table gives an empty one.
    """
    size = (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).cast("long")
    text_key = F.xxhash64(text_col)
    sizes = settled(docs.select(F.col(id_col).alias("id"), text_key.alias("text_key"), size.alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    limit = tolerance * total / shards
    # At most shards / tolerance groups are that large.
    large = [tuple(r) for r in sizes.groupBy("text_key").agg(F.sum("size").alias("n")).where(F.col("n") > limit).collect()]
    placed, room = _whole_groups(large, shards, total)
    spread = [key for key, _ in large if key not in placed]

    def key(text_key: Column, id_: Column) -> Column:
        return F.when(text_key.isin(spread), F.xxhash64(text_key, id_)).otherwise(text_key) if spread else text_key

    rest = sizes.where(~F.col("text_key").isin(list(placed))) if placed else sizes
    targets = [sum(room[: k + 1]) for k in range(shards - 1)]
    bounds = _splitters(rest.select(key(F.col("text_key"), F.col("id")).alias("key"), "size"), targets, limit) if total else []

    def shard(text_key: Column, id_: Column) -> Column:
        at = key(text_key, id_)
        place = sum((F.when(F.shiftrightunsigned(at, 64 - b) >= p, 1).otherwise(0) for b, p in bounds), F.lit(0))
        if placed:
            whole = F.create_map(*(F.lit(x) for pair in placed.items() for x in pair))
            place = F.coalesce(F.try_element_at(whole, text_key), place)
        return place.cast("int")

    buckets = int(total / shards // _BUCKET_BYTES) + 1
    bucket = lambda id_: F.pmod(F.xxhash64(id_), F.lit(buckets))
    counts = (sizes.groupBy(shard(F.col("text_key"), F.col("id")).alias("shard"), bucket("id").alias("__bucket"))
              .agg(F.count("*").alias("n")))
    offsets = counts.select("shard", "__bucket", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("__bucket")) - F.col("n")).alias("__offset"))
    rows = docs.withColumns({"size": size, "shard": shard(text_key, F.col(id_col)), "__bucket": bucket(id_col)})
    place = F.row_number().over(Window.partitionBy("shard", "__bucket").orderBy(id_col)) - 1
    return (rows.withColumn("slot", place.cast("long")).join(F.broadcast(offsets), ["shard", "__bucket"])
            .withColumn("slot", F.col("slot") + F.col("__offset"))
            .select(*(c for c in docs.columns if c not in ("size", "shard", "slot")), "size", "shard", "slot"))
