"""Mixing sources to target weights under a word budget.

Documents are drawn by weighted sampling without replacement: each gets the key
``-ln(u) / weight`` of a uniform ``u`` derived from its id, and smaller keys come first.
A source that must give more than it holds gives whole epochs before a last, partial one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.texts import materialise, table, word_count

#: Most often that one document may be taken.
MAX_EPOCHS = 3
#: Weights given to the sources in name order, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
#: The sampling order is cut into slices, so many for each unit of the key's logarithm, that are summed
#: before any document is ranked. Weights only shift that logarithm, and its density is 1/e at most,
#: so no slice is expected to hold more than 1 in 2,700 documents of a source, whatever their weights.
SLICES = 1000
#: The plan of the sources is broadcast up to this many rows, each of about a hundred bytes.
BROADCAST_SOURCES = 100_000


def letter_share(text: Column) -> Column:
    """Default quality weight: share of letters in the text, from 0.01 to 1."""
    return F.greatest(F.lit(0.01), F.coalesce(
        F.regexp_count(text, F.lit(r"\p{L}")) / F.nullif(F.length(text), F.lit(0)), F.lit(0.01)))


def draw(id_col: Column, weight: Column, seed: int) -> Column:
    """Place in the sampling order, from 0 (first) on: an exponential variable with the weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 12) + F.lit(0.5)) / F.lit(2.0**52)
    return -F.ln(uniform) / weight


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words each source shall give, from ``source`` and ``source_size``.

    Sources by code point, NULL last, take the weights in turn and share the total of all
    sizes. No target passes ``max_epochs`` times its source's size; what is over is shared
    by weight among the others until none is above. In the order of size to weight the
    sources at their limit come first, so running sums give the common level directly.
    The table has one row per source.
    """
    everyone = Window.partitionBy(F.lit(0))
    by_name = everyone.orderBy(F.col("source").asc_nulls_last())
    by_ratio = everyone.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("limit", F.col("source_size") * max_epochs)
            .withColumn("level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.col("level"))).over(everyone))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
        weight: Column | None = None, seed: int = 17, weights: tuple[int, ...] = SOURCE_WEIGHTS,
        max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``mix``, a struct of ``size``, ``source_size``, ``target`` and ``copies``, to every row.

    ``size`` and ``weight`` default to the words of ``text`` and their share of letters.
    ``copies`` is how often the document is taken. Whole documents are taken until the next
    one would lead further from the target than it leaves it, so a source ends within half
    a document of its target. The same rows and seed give the same mix. A document without
    words has size 0 and is never taken; an existing column ``mix`` is replaced; a NULL source is a source; a NULL or non-positive
    quality weight counts as 0.01; rows that repeat an id are taken alike.

    One source may hold most rows: its sampling order is cut into slices that are summed
    first, and only the documents of the slice in which the target falls are ranked.
    """
    size = word_count(F.col("text")) if size is None else size
    weight = letter_share(F.col("text")) if weight is None else weight
    place = draw(F.col(id_col), F.when(weight > 0, weight).otherwise(F.lit(0.01)), seed)
    drawn = materialise(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                                    size.alias("size"), place.alias("place"))
                        .withColumn("slice", _slice(F.col("place"))))
    plan = materialise(_plan(drawn, weights, max_epochs).select(F.struct("*").alias("__plan")))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rows = docs.withColumn("mix", F.struct(size.alias("size"), place.alias("place"), F.col(id_col).alias("id")))
    early = (_slice(F.col("mix.place")) < F.col("__plan.cut_slice")) | (F.struct("mix.place", "mix.id") <= F.col("__plan.last"))
    return rows.join(plan, F.col(source_col).eqNullSafe(F.col("__plan.of"))).withColumn("mix", F.struct(
        F.col("mix.size"), F.col("__plan.source_size"), F.col("__plan.target"),
        F.when(F.col("mix.size") == 0, F.lit(0))
        .otherwise(F.col("__plan.epochs") + F.coalesce(early, F.lit(False)).cast("int")).alias("copies"))).drop("__plan")


def _slice(place: Column) -> Column:
    return F.coalesce(F.floor(F.ln(place) * SLICES), F.lit(-2**31)).cast("int")


def _plan(drawn: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Per source: target, whole epochs, and the last document in order that the partial epoch takes."""
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    plan = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int").alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("slice")
    cut = (slices.withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size"))
           .join(plan, F.col("source").eqNullSafe(F.col("of")))
           .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("slice_size")))
           .select(F.col("of").alias("cut_of"), F.col("slice").alias("cut_slice"), "before", "rest"))
    ranked = Window.partitionBy("cut_of").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (drawn.join(cut, F.col("source").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
            .withColumn("middle", F.col("before") + F.sum("size").over(ranked) - F.col("size") / 2)
            .filter(F.col("middle") <= F.col("rest"))
            .groupBy(F.col("cut_of").alias("last_of")).agg(F.max(F.struct("place", "id")).alias("last")))
    return (plan.join(cut.select("cut_of", "cut_slice"), F.col("of").eqNullSafe(F.col("cut_of")), "left")
            .join(last, F.col("of").eqNullSafe(F.col("last_of")), "left")
            .select("of", "source_size", "target", "epochs", "cut_slice", "last"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with all their columns."""
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(text).alias("size"), letter_share(text).alias("quality"))
    taken = mix(rows, size=F.col("size"), weight=F.col("quality")).filter("mix.copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies"))).alias("copy")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document; texts are read once."""
    text = F.col("text")
    sized = materialise(table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(text).alias("size"), letter_share(text).alias("quality")))
    return mix(sized, size=F.col("size"), weight=F.col("quality")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
