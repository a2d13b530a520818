"""Mixing sources to target weights along a training curriculum.

Every source has a weight and a schedule: the weight's share rises or falls
linearly over the training run. The schedule's integral gives the tokens a
source has supplied by any moment; inverting it turns a document's place in
its source's queue into a training position, and sorting by position gives the
training order. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.llm.common import SPACE_RUN, SPACES, stored, text_or_empty

WEIGHTS = (1.0, 2.0, 3.0)
# Start and end of each schedule, relative to the source's mean weight: the
# lightest sources lead, the heaviest grow towards the end.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MOST_PASSES = 3


def word_count(text_col: str) -> F.Column:
    trimmed = F.btrim(text_or_empty(text_col), F.lit(SPACES))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


def _cycled(values, place: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, most_passes: int = MOST_PASSES) -> DataFrame:
    """Per source: source_size, target, and its schedule's ``start`` and ``end``.

    ``sizes``: source and source_size, one row each. Sources take the weights in
    turn, by code point, null last, and share the total size by weight. A target
    stops at ``most_passes`` times its source's size; the excess goes to the
    others by weight until none is above. That ends at one common level: each
    target is the smaller of its ceiling and level times weight, so the level
    follows from running sums over sources ordered by ceiling per weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    filled = Window.orderBy("ratio", "place")
    place = (F.row_number().over(order) - 1)
    ranked = (sizes.withColumn("place", place)
              .withColumn("weight", _cycled(weights, F.col("place")))
              .withColumn("start", _cycled([s for s, _ in schedules], F.col("place")))
              .withColumn("end", _cycled([e for _, e in schedules], F.col("place")))
              .withColumn("ceiling", F.col("source_size").cast("double") * most_passes)
              .withColumn("ratio", F.col("ceiling") / F.col("weight")))
    everything = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    levels = (ranked
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
                          / F.col("open_weight"))
              # The first source whose ceiling is not reached sets the level for all after it.
              .withColumn("common", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level")))
                          .over(everything)["level"]))
    target = F.least(F.col("ceiling"), F.coalesce(F.col("common") * F.col("weight"), F.col("ceiling")))
    return levels.select("source", "source_size", target.alias("target"), "start", "end")


def _moment(share: F.Column) -> F.Column:
    """When a source with a linear schedule has supplied ``share`` of its tokens.

    The supplied share at time t is (start*t + (end-start)*t^2/2) over its value at 1.
    """
    slope = F.col("end") - F.col("start")
    needed = share * (F.col("start") + F.col("end")) / 2
    root = F.sqrt(F.greatest(F.col("start") * F.col("start") + 2 * slope * needed, F.lit(0.0)))
    return F.least(F.greatest(2 * needed / (F.col("start") + root), F.lit(0.0)), F.lit(1.0))


def plan_mix(docs: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, most_passes: int = MOST_PASSES,
             carry: tuple[str, ...] | None = None, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text") -> DataFrame:
    """Every document with its part in the mix; no row is lost or doubled.

    Returns ``doc`` (a struct of the ``carry`` columns, by default all), size in
    words, source_size, target, copies (how often the document is taken), taken
    (size times copies) and positions (a training position from 0 to 1 for each
    copy). Whole passes over a source come first; the last, partial pass takes
    the documents at the head of its queue, which is ordered by a hash of the id,
    so reruns agree. Null and empty texts have size 0; null sources form one
    source; repeated rows queue next to each other and count each on its own.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("n"))
    queue = F.xxhash64(F.lit("queue"), id_col)
    base = stored(docs.select(
        F.struct(*(carry or "*")).alias("doc"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), F.col(id_col).alias("order_id"), queue.alias("queue"))
        .withColumn("source_key", key).withColumn("stretch", F.shiftrightunsigned("queue", 52)), "mix")
    stretches = base.groupBy("source_key", "stretch").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sources = stretches.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, schedules, most_passes).withColumn(
        "source_key", key).drop("source")
    ahead = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stretches.select("source_key", "stretch", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
               .join(targets, "source_key"))
    within = (Window.partitionBy("source_key", "stretch").orderBy("queue", "order_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (base.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["source_key", "stretch"])
              .withColumn("middle", F.col("ahead") + F.col("inside") + F.col("size") / 2)
              .withColumn("passes", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    full = F.floor("passes")
    partial = (F.col("passes") - full) * F.col("source_size")
    copies = (full + F.when(F.col("middle") < partial, 1).otherwise(0)).cast("int")
    moments = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda i: _moment(
        F.coalesce(F.try_divide((i - 1) * F.col("source_size") + F.col("middle"), F.col("target")), F.lit(0.0))))
    return (placed.withColumn("copies", copies)
            .select("doc", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"),
                    F.when(F.col("copies") > 0, moments).otherwise(F.array().cast("array<double>")).alias("positions")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in training order: each document as often as it is taken."""
    return (plan_mix(docs, **options).select("doc", F.explode("positions").alias("position"))
            .sort("position").select("doc.*"))
