"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countrylake.session import ensure_checkpoint_dir

MOST = 2  # copies of a document, and so the most of a source
_STEPS = 40


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Words that each source should give: by weight, at most twice what it has, the excess shared among the others.

    `totals` has one row per source. Ordered by how soon they reach their bound, the sources that stop there come
    first, and the level of the rest follows from running sums.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    bound = F.col("source_size") * float(MOST)
    by_ratio = Window.orderBy(bound / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0.0))
    return (
        totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= bound, F.col("level"))).over(everything))
        .select("source", "source_size", F.least(bound, F.coalesce(F.col("level") * F.col("weight"), bound)).alias("target"))
    )


def _tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """The exponent of each source's rates: Newton's steps on the convex dual, over counts by source and size."""
    state = targets.withColumn("tilt", F.lit(0.0)).withColumn("gap", F.lit(1.0)).checkpoint()
    odds = 1 / (1 + F.exp(-F.col("tilt") * F.col("x")))
    for _ in range(_STEPS):
        sums = (
            cells.withColumnRenamed("source", "of")
            .join(state, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("x", F.col("size") / F.col("mean"))
            .groupBy("source", "source_size", "target", "mean", "tilt")
            .agg(
                F.sum(F.col("n") * F.col("size") * MOST * odds).alias("taken"),
                F.sum(F.col("n") * F.col("size") * F.col("x") * MOST * odds * (1 - odds)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 1e-9 * F.col("source_size"), gap / F.col("slope")).otherwise(0.0)
        state = sums.select(
            "source", "source_size", "target", "mean", (F.col("tilt") + step).alias("tilt"),
            (F.abs(gap) / F.col("source_size")).alias("gap"),
        ).checkpoint()
        if state.where((F.col("gap") > 1e-3) & (F.col("target") < 0.999 * MOST * F.col("source_size"))).isEmpty():
            break
    return state


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
) -> DataFrame:
    """How often each document enters a mix in which sources weigh as given and that holds `share` of all words.

    Among all rates between 0 and 2 that meet a source's target, those nearest to one in relative entropy are an
    exponential tilt of the document's size; its exponent solves a convex dual by Newton's method. Rates become whole
    copies by systematic rounding within strata of like size, and single documents of falling size then close the gap.

    Returns one row per input row: doc_id, source, size, source_size, target, copies, taken. Null text has size 0,
    null is a source of its own, and documents without words are kept once. Ids may be missing or repeat: rows are
    told apart by id and text, and those alike in both get copies one by one. Reruns give the same mix.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, text_column).alias("key"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = cells.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
        F.sum("n").alias("rows"),
    ).checkpoint()
    targets = source_targets(totals, list(weights), share).withColumnRenamed("source", "of")
    targets = targets.join(totals.select("source", "mean"), F.col("of").eqNullSafe(F.col("source"))).drop("of").checkpoint()
    tilts = _tilts(cells.where("size > 0"), targets.where("source_size > 0"))
    full = F.col("target") >= 0.999 * MOST * F.col("source_size")
    rate = F.when(full, float(MOST)).otherwise(MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    rates = (
        cells.withColumnRenamed("source", "of")
        .join(tilts, F.col("of").eqNullSafe(F.col("source")))
        .select("source", "size", rate.alias("rate"))
        .checkpoint()
    )
    rows = totals.agg(F.sum("rows")).first()[0] or 0
    strata = max(1, round(math.sqrt(rows) / 8))
    kind = F.floor(F.log2("s.size") * 4)
    placed = sized.where("size > 0").alias("s").join(
        rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.size") == F.col("r.size"))
    ).select("row", "key", "doc_id", "s.source", "s.size", "rate", kind.alias("kind"), F.pmod("key", F.lit(strata)).alias("part"))
    along = Window.partitionBy("source", "kind", "part").orderBy(F.desc("size"), F.xxhash64("key"), "doc_id")
    shift = F.pmod(F.xxhash64("source", "kind", "part"), F.lit(1000)) / 1000
    upto = F.sum("rate").over(along.rowsBetween(Window.unboundedPreceding, 0))
    rounded = placed.withColumn(
        "copies", F.least(F.floor(upto + shift) - F.floor(upto - F.col("rate") + shift), F.lit(MOST)).cast("int")
    ).checkpoint()
    changes = _corrections(rounded, targets)
    return _with_copies(sized, rounded, changes, targets)


def _corrections(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """Single documents, one per class of size at most, whose change by one copy closes a source's gap."""
    one = F.struct("size", "key", "copies", "row")  # rows alike in id and text differ in their copies only
    classes = rounded.groupBy("source", "kind").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max(F.when(F.col("copies") < MOST, one)).alias("up"),
        F.max(F.when(F.col("copies") > 0, one)).alias("down"),
    )
    gaps = classes.withColumnRenamed("source", "of").groupBy("of").agg(
        F.sum("taken").alias("taken"), F.collect_list("up").alias("ups"), F.collect_list("down").alias("downs")
    ).join(targets, F.col("of").eqNullSafe(F.col("source")))
    gap = F.col("target") - F.col("taken")
    start = F.struct(F.abs(gap).alias("rest"), F.array().cast("array<bigint>").alias("rows"))
    choices = F.sort_array(F.when(gap > 0, F.col("ups")).otherwise(F.col("downs")), asc=False)
    picked = F.aggregate(
        choices,
        start,
        lambda have, x: F.when(
            have["rest"] > x["size"] / 2,
            F.struct((have["rest"] - x["size"]).alias("rest"), F.concat(have["rows"], F.array(x["row"])).alias("rows")),
        ).otherwise(have),
    )
    return gaps.select(F.explode(picked["rows"]).alias("row"), F.signum(gap).cast("int").alias("change"))


def _with_copies(sized: DataFrame, rounded: DataFrame, changes: DataFrame, targets: DataFrame) -> DataFrame:
    chosen = rounded.join(changes, "row", "left").select(
        "doc_id", "source", "size", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )
    empty = sized.where("size = 0").select("doc_id", "source", "size", F.lit(1).alias("copies"))
    bounded = F.greatest(F.lit(0), F.least(F.lit(MOST), F.col("copies")))
    return (
        chosen.unionByName(empty)
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")), "left")
        .select("doc_id", F.col("of").alias("source"), "size", "source_size", "target", bounded.alias("copies"),
                (F.col("size") * bounded).alias("taken"))
    )
