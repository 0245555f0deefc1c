"""Places in a linked list that is spread over a cluster, and sums along an order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.staging import settled

_SPACING = 16  # one item in so many is a milestone
_SHORT = 1 << 16  # a list of so many items is ranked by one task


def rank_list(links: DataFrame) -> DataFrame:
    """``item`` and ``place`` (from 0) for rows of ``item`` and ``before``, which is null for the first item.

    Items are longs.  Milestones are drawn by hash.  Every item doubles its pointer until it
    reaches a milestone, which takes a few rounds however long the list is; then the
    milestones are ranked as a shorter list in the same way.  Pointers of equal reach never
    meet, so no join has a hot key.  Each round is written, so a lost executor repeats one at most.
    """
    start = links.select("item", F.col("before").alias("to"), F.when(F.col("before").isNull(), 0).otherwise(1)
                         .cast("long").alias("steps"))
    return _ranked(settled(start, "list"), 0)


def _ranked(reach: DataFrame, level: int) -> DataFrame:
    """Places of items that are ``steps`` behind item ``to``, or behind the start where that is null."""
    if reach.count() <= _SHORT:
        return reach.groupBy(F.lit("all")).applyInArrow(_ranked_at_once, "item long, place long")
    milestone = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(level)), F.lit(_SPACING)) == 0
    on_the_way = F.col("to").isNotNull() & ~milestone("to")
    while not reach.where(on_the_way).isEmpty():
        further = reach.select(F.col("item").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        moved = reach.where(on_the_way).join(further, "to").select("item", F.col("next").alias("to"),
                                                                   (F.col("steps") + F.col("more")).alias("steps"))
        reach = settled(reach.where(~on_the_way).unionByName(moved), "list")
    known = settled(_ranked(reach.where(milestone("item")), level + 1), "places")
    others = reach.where(~milestone("item"))
    behind = others.join(known.select(F.col("item").alias("to"), "place"), "to").select(
        "item", (F.col("steps") + F.col("place")).alias("place"))
    return known.unionByName(behind).unionByName(
        others.where("to IS NULL").select("item", F.col("steps").alias("place")))


def _ranked_at_once(table: pa.Table) -> pa.Table:
    table = table.sort_by("item")
    items, place = table["item"].to_numpy(), table["steps"].to_numpy().copy()
    first = table["to"].is_null().to_numpy()
    to = np.where(first, -1, np.searchsorted(items, table["to"].fill_null(0).to_numpy()))
    while (to >= 0).any():
        place += np.where(to >= 0, place[to], 0)
        to = np.where(to >= 0, to[to], -1)
    return pa.table([pa.array(items), pa.array(place)], ["item", "place"])


def running_sums(rows: DataFrame, group: str, order: list[str], **values: Column) -> DataFrame:
    """Add the sum of each value over the rows of its group up to this one, in ``order``.

    ``rows`` have a column ``_bucket`` that numbers consecutive ranges of (group, order).  Sums run
    within a bucket; what a group gathered in earlier buckets is added, and only the first group of
    a bucket can have any, so that table has one row a bucket at most.
    """
    here = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_bucket").agg(*[F.sum(v).alias(f"_{name}") for name, v in values.items()])
    carried = totals.select(group, "_bucket", *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    carried = carried.where(F.coalesce(*[F.col(f"_{name}") for name in values]).isNotNull())
    summed = rows.select("*", *[F.sum(v).over(here).alias(name) for name, v in values.items()])
    return summed.join(F.broadcast(carried), [group, "_bucket"], "left").select(
        *rows.columns, *[(F.col(n) + F.coalesce(F.col(f"_{n}"), F.lit(0))).alias(n) for n in values])
