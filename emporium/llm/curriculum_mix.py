"""A training mix whose source weights change over time.

Every source gets a target number of words by weight, at most ``MAX_REPEATS``
times its own size; what a small source cannot take is shared among the others.
Over training time t from 0 to 1 a source's rate is its target times
``1 + g * (2t - 1)``: sources with a weight above the mean grow, the others
shrink, and the total rate stays constant.  Integrating that schedule and
inverting it turns a document's place in its source's demand into a training
position, by which the documents are range-sorted.

Null texts have size 0 and are not taken.  A null source is a source of its own,
ordered last.  Repeated rows are separate documents.  An empty table gives an
empty mix.  Input columns travel in a struct, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
#: Each source's documents are dealt into this many slices, summed separately, so that no source is one task's work.
SLICES = 4096


def _source_key() -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("doc.source")), F.lit(""))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add weight, target words and schedule slope to one row per source (source_key, source_size).

    Sources are filled in the order in which they reach their limit: the level at
    which the first uncapped source stands is the share per unit of weight.
    """
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    weighed = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    limit = MAX_REPEATS * F.col("source_size").cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    ).withColumn("level", F.when(F.col("level") <= limit / F.col("weight"), F.col("level")))
    # Among sources below their limit the level is the same up to rounding; the first one sets it.
    target = levels.withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
    total = F.sum("target").over(everything)
    lean = target.withColumn(
        "lean", F.col("weight") - F.coalesce(F.try_divide(F.sum(F.col("weight") * F.col("target")).over(everything), total), F.lit(0.0))
    )
    largest = F.max(F.abs("lean")).over(everything)
    return lean.withColumn("slope", F.coalesce(F.try_divide(F.col("lean"), largest), F.lit(0.0))).drop("level", "lean")


def _when(share: Column, slope: Column) -> Column:
    """The time at which a source has given this share of its words: the inverse of slope*t^2 + (1-slope)*t."""
    root = F.sqrt(F.greatest(F.lit(0.0), (1 - slope) * (1 - slope) + 4 * slope * share))
    return F.when(F.abs(slope) < 1e-9, share).otherwise((root - (1 - slope)) / (2 * slope))


def plan_mix(docs: DataFrame) -> DataFrame:
    """Each document (struct ``doc``) with its size, its source's size and target, and how often it is taken.

    ``start`` is the number of words before the document in its source's order, a
    fixed pseudo-random one.  Whole rounds take every document; the last, partial
    round takes documents from the front as long as they fit.  What the first one that
    does not fit leaves of the target is filled with the shortest of the others.
    """
    order = F.xxhash64("doc.doc_id", F.lit("mix"))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).select("doc", "doc.doc_id", "size", _source_key().alias("source_key"), order.alias("order"))
    sized = sized.withColumn("slice", F.pmod(F.shiftrightunsigned("order", 40), F.lit(SLICES)).cast("int"))
    slices = sized.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size")))
    within = (
        Window.partitionBy("source_key", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    # The half word makes up for the rounding of targets, which are doubles.
    rounds = F.coalesce(F.floor(F.try_divide(F.col("target") + 0.5, F.col("source_size"))), F.lit(0))
    targets = targets.withColumns({"rounds": rounds, "last_round": F.col("target") + 0.5 - rounds * F.col("source_size")})

    def placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
        start = F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
        rows = rows.join(plan, ["source_key", "slice"]).withColumn("start", start)
        return rows.withColumn("fits", F.col("start") + F.col("size") <= F.col("last_round"))

    # What is left over is found without the texts, which are shuffled once, to their place.
    plan = slices.join(targets, "source_key")
    fillers = _fillers(placed(sized.drop("doc"), plan))
    mix = placed(sized, plan.join(fillers, "source_key", "left"))
    last = F.col("fits") | F.coalesce(F.col("size") <= F.col("filler"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("rounds") + last.cast("long")).otherwise(F.lit(0))
    return mix.select("doc", "size", "source_size", "target", "slope", "start", copies.cast("long").alias("copies"))


def _fillers(placed: DataFrame) -> DataFrame:
    """For every source, the greatest size up to which all documents that the last round left out still fit in it.

    Works on one row per source and size, of which there are few.
    """
    sizes = placed.where("size > 0").groupBy("source_key", "size").agg(
        F.first("last_round").alias("last_round"),
        F.sum(F.when(F.col("fits"), F.col("size")).otherwise(F.lit(0))).alias("taken"),
        F.sum(F.when(F.col("fits"), F.lit(0)).otherwise(F.col("size"))).alias("left_out"),
    )
    source = Window.partitionBy("source_key")
    shorter = source.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = sizes.withColumn("filled", F.sum("taken").over(source) + F.sum("left_out").over(shorter))
    return filled.where("filled <= last_round").groupBy("source_key").agg(F.max("size").alias("filler"))


def position(copy: Column) -> Column:
    """Training time of one copy (0 for the first) of a planned document."""
    given = copy * F.col("source_size") + F.col("start") + F.col("size") / 2
    return _when(F.least(F.lit(1.0), F.try_divide(given, F.col("target"))), F.col("slope"))


def taken_words(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target, taken words and first training position of every document."""
    return plan_mix(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, position(F.lit(0))).alias("first_position"),
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every taken copy of every document, with the input's columns, in training order."""
    copies = plan_mix(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return copies.withColumn("position", position(F.col("copy"))).orderBy("position", "doc.doc_id").select("doc.*")
