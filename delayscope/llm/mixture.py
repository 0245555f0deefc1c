"""Mix document sources to target weights with a low-discrepancy schedule of blocks.

Each source's documents are shuffled and laid end to end, and the row of words
is cut into blocks of equal size, smaller ones for a smaller source, so that each
source has enough of them to meet its target.  Slot i of the mix falls on the point
frac(i * golden ratio), which cumulative shares of the slots map to a source; the
source's r-th slot takes its r-th block, starting over after the last one.  At
any moment the mix is therefore close to its target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.staging import settled

WORD = r"[^\x20\x09-\x0D]+"
_SLOTS = 1 << 20  # blocks of all sources together, about, whatever the size of the corpus
_LEAST_BLOCKS = 1_000  # of each source that has as many words
_BUCKET_ROWS = 5_000
_GOLDEN = 0.6180339887498949


def word_count(text: F.Column) -> F.Column:
    """Words of a text, separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): shares of all sizes by weight.

    No target exceeds ``repeats`` times its source's size; what a capped source
    leaves is shared among the others by weight.
    """
    cap = F.col("source_size") * repeats
    order = Window.orderBy(cap / F.col("weight"), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # Sources in the order in which a rising level fills them: the first that the level leaves unfilled sets it.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = totals.withColumn("level", level)
    final = F.max(F.when(cap >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.least(cap.cast("double"), final * F.col("weight"))).drop("level")


def _rows_of_blocks(sized: DataFrame, buckets: int) -> DataFrame:
    """Where each document starts in its source's shuffled row of words."""
    shuffled = sized.withColumn("order", F.xxhash64("id", F.lit(11))).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    offsets = (shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
               .drop("words"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    return (shuffled.withColumn("end", F.sum("size").over(inside)).join(offsets, ["source", "bucket"])
            .withColumn("start", F.col("offset") + F.col("end") - F.col("size"))
            .drop("order", "bucket", "offset", "end"))


def _schedule(sources: DataFrame, repeats: int) -> DataFrame:
    """The slots in which the mix takes each block: (source, block, slots), ``repeats`` slots at most."""
    spark = sources.sparkSession
    upto = Window.orderBy("source")
    wanted = F.col("target") / F.col("block_size")
    slots = sources.agg(F.ceil(F.coalesce(F.sum(wanted), F.lit(0.0)))).first()[0]
    shares = sources.where("target > 0").select(
        "source", F.ceil(F.col("source_size") / F.col("block_size")).alias("blocks"),
        (F.sum(wanted).over(upto) / F.sum(wanted).over(Window.partitionBy())).alias("upto"))
    bounds = shares.agg(F.sort_array(F.collect_list(F.struct("upto", "source", "blocks")))).scalar()
    point = F.expr(f"(id * {_GOLDEN}D) % 1")
    ranked = (spark.range(slots).withColumn("bounds", bounds).withColumn("point", point)
              .select("id", F.expr("coalesce(filter(bounds, b -> b.upto > point)[0], element_at(bounds, -1))").alias("s"))
              .select("id", "s.source", "s.blocks")
              .withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("id")) - 1))
    return (ranked.where(F.col("rank") < F.col("blocks") * repeats)
            .groupBy("source", (F.col("rank") % F.col("blocks")).alias("block")).agg(F.sort_array(F.collect_list("id")).alias("slots")))


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of each document, one row for each input row.

    ``weights`` has (source, weight), a row for each source; a null source is one too.
    A source without a weight is left out of the mix.  Returns ``id_col``, ``size``
    (words), ``source_size``, ``target``, ``taken`` (words, repeats counted, at
    most ``repeats`` times the size) and ``slots`` (places of the document's first
    word in the mix, one for each time it is taken).  Null and blank
    texts have size 0.  Rows that repeat an id are documents of their own.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))  # a null can't be joined
    sized = settled(docs.select(F.col(id_col).alias("id"), name(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")), "sizes")
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .join(weights.select(name("source").alias("source"), F.col("weight").cast("double")), "source"))
    blocks = F.greatest(F.lit(_LEAST_BLOCKS), F.lit(_SLOTS) / F.count("*").over(Window.partitionBy()))
    block_size = F.greatest(F.lit(1), F.floor(F.col("source_size") / blocks))
    sources = settled(source_targets(totals, repeats).withColumn("block_size", block_size), "targets")
    placed = settled(_rows_of_blocks(sized.withColumn("row", F.monotonically_increasing_id()),
                                     sized.count() // _BUCKET_ROWS + 1), "placed")
    schedule = settled(_schedule(sources, repeats), "schedule")

    first, last = F.expr("start div block_size"), F.expr("(start + size - 1) div block_size")
    cut = (placed.where("size > 0").join(sources.select("source", "block_size"), "source")
           .select("row", "source", "start", "size", "block_size", F.explode(F.sequence(first, last)).alias("block"))
           .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_size"))
                       - F.greatest("start", F.col("block") * F.col("block_size")))
           .join(schedule, ["source", "block"])
           .groupBy("row").agg(F.sum(F.col("words") * F.size("slots")).alias("taken"),
                               F.max(F.when(F.col("block") == first, F.col("slots"))).alias("slots")))
    return (placed.join(cut, "row", "left").join(sources, "source", "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("slots", F.array().cast("array<long>")).alias("slots")))


def mix_documents(docs: DataFrame, weights: DataFrame, repeats: int = 3, text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in its order, so that any long stretch has its weights.

    Each row is taken for itself, whatever ids repeat or are missing; texts without words are not taken.
    """
    rows = settled(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    slots = (mix_sources(rows, weights, repeats, "__row", text_col, source_col)
             .where(F.size("slots") > 0).select("__row", F.col("slots").alias("__slots")))
    return (rows.join(slots, "__row").withColumn("__slot", F.explode("__slots"))
            .orderBy("__slot", "__row").select(docs.columns))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """(source, weight) with the weights of ``cycle`` in turn, by code point of the source, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
                          .alias("weight"))
