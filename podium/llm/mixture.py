"""Mix document sources to target shares by systematic sampling.

Within a source every document is expected the same number of times.  These
expectations are summed up along the documents, one random offset is added, and a
document is emitted once for every whole number its stretch of the sum crosses.
Documents are ordered by size class, so a source's words follow its target
closely.  The running sum comes from counts of (source, size class, bucket) cells
plus a position within the cell: no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 64
#: Expected copies are whole multiples of 1/ONE, which keeps the sums exact.
ONE = 1 << 24


def source_targets(sources: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Sources in code point order, null last, take turns at the weights and share
    all words by them.  A target stops at ``limit`` times the source's size; what
    is over is shared again by weight.  Needs one task for one small row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    found = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    found = found.withColumn("most", limit * F.col("source_size"))
    # In this order the sources that stop come first, so one running sum settles all of them.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = found.withColumn("share", left / weight_left)
    free = F.when(F.col("share") * F.col("weight") < F.col("most"), F.col("share"))
    share = F.first(free, ignorenulls=True).over(every)
    target = F.least("most", F.coalesce(share * F.col("weight"), F.col("most")))
    return found.select("source", "source_size", target.cast("double").alias("target"))


def mixture(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    Takes doc_id, text and source.  Returns one row for each row with doc_id,
    size (words of the text, 0 for null), source_size, target (words the source
    should give), copies (0 to ``limit``), taken (copies * size) and document, a
    struct of all input columns.  A null source is a source of its own.  The same
    table and seed always give the same result; an empty table gives no rows.
    """
    sized = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        "source",
        # joins and windows meet in a key without nulls
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = sized.withColumn("level", F.floor(4 * F.log2(F.col("size") + F.lit(1.0)))).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    )
    cell = ["name", "level", "bucket"]
    cells = sized.groupBy(cell).agg(
        F.first("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("words")
    )
    cells = stored(cells)
    earlier = Window.partitionBy("name").orderBy("level", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(*cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    sources = cells.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, limit)
    targets = targets.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    starts = starts.join(targets, "name")

    step = F.coalesce(F.round(F.try_divide("target", "source_size") * ONE), F.lit(0)).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(ONE))
    place = F.col("start") + F.row_number().over(Window.partitionBy(cell).orderBy("size", "doc_id"))
    crossed = lambda i: F.shiftright(i * F.col("step") + F.col("offset"), 24)
    return (
        sized.join(starts, cell)
        .select("document", "doc_id", "size", "source_size", "target", step.alias("step"), offset.alias("offset"), place.alias("place"))
        .withColumn("copies", (crossed(F.col("place")) - crossed(F.col("place") - 1)).cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "document")
    )


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 1:2:3 mix of all sources takes."""
    found = mixture(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")
