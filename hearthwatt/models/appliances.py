"""Classify the appliance connected to a meter from the distribution of its power readings.

The model is an ensemble of random ferns (Ozuysal et al., 2007). Each fern applies the same few
binary tests to every meter, checking whether the fraction of readings above a power level exceeds a
threshold. Meters with the same outcomes share a leaf, whose most frequent label is the fern's vote.

Training only requires counting, which has two advantages. A meter's own label can be subtracted
exactly, so its leave-one-out prediction can reveal a wrong label. Labels can also be arbitrary free
text, since meters are never cross-joined with all labels or all other meters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.operators.relations import max_row_per_key, null_safe_join, all_not_null
from hearthwatt.plans.readings import filter_valid_power
from hearthwatt.sources.scratch import Scratch

NUM_FERNS = 64
MAX_FERN_DEPTH = 12
# Power thresholds in watts: one for generation, then four per decade from 0.1 to about 3000.
LEVELS = (-1.0, *(10 ** (step / 4) for step in range(-4, 15)))
SHARES = (0.005, 0.02, 0.06, 0.15, 0.3, 0.55, 0.8, 0.97)
_VOTE_SCALE = 1e15


def appliance_classifier(
    electricity: DataFrame, zigbee_devices: DataFrame
) -> DataFrame:
    """Return each meter's latest label and the kind predicted from the other meters' labels."""
    labels = max_row_per_key(
        zigbee_devices.filter(all_not_null("device_id", "timestamp", "load_kind")),
        ["device_id"],
        ["timestamp", "load_kind"],
    ).select("device_id", F.col("load_kind").alias("labelled_kind"))
    fractions_above = F.array(
        *(F.count_if(F.col("power") > level) / F.count("*") for level in LEVELS)
    )
    profiles = (
        filter_valid_power(electricity, "device_id")
        .groupBy("device_id")
        .agg(fractions_above.alias("above"))
    )
    meters, _ = Scratch(electricity.sparkSession, "meters").save(
        profiles.join(labels, "device_id", "left")
    )

    meter_leaves = meters.withColumn(
        "fern", F.explode(F.sequence(F.lit(0), F.lit(NUM_FERNS)))
    )
    meter_leaves = meter_leaves.select(
        "device_id", "labelled_kind", "fern", _compute_leaf_index().alias("leaf")
    )
    votes = null_safe_join(
        meter_leaves, _aggregate_leaf_labels(meter_leaves), ["fern", "leaf"], "left"
    )
    return (
        votes.select("device_id", "labelled_kind", *_leave_one_out_vote())
        .groupBy("device_id", "labelled_kind", "kind")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("device_id", "labelled_kind")
        .agg(F.max(F.struct("weight", "kind"))["kind"].alias("predicted_kind"))
    )


def _compute_leaf_index() -> Column:
    """Pack a fern's binary test outcomes into a leaf index. Hashing picks tests deterministically.

    Fern 0 has no tests, so even an outlier meter gets a vote.
    """
    fern = F.col("fern")

    def append_test_bit(acc: Column, test_index: Column) -> Column:
        level_index = F.pmod(F.hash(fern, test_index), F.lit(len(LEVELS)))
        threshold = F.lit(list(SHARES))[
            F.pmod(F.hash(fern, -test_index), F.lit(len(SHARES)))
        ]
        return 2 * acc + (F.col("above")[level_index] > threshold).cast("int")

    test_indices = F.sequence(F.lit(1), MAX_FERN_DEPTH - fern % (MAX_FERN_DEPTH // 2))
    return F.when(
        fern > 0, F.aggregate(test_indices, F.lit(0), append_test_bit)
    ).otherwise(0)


def _aggregate_leaf_labels(meter_leaves: DataFrame) -> DataFrame:
    """Return the labelled meter count and the two most frequent labels for each leaf.

    Two are enough, because leaving one meter out can only promote the second label to first.
    """
    label_count = F.struct("count", F.col("labelled_kind").alias("kind"))
    counts = (
        meter_leaves.filter(all_not_null("labelled_kind"))
        .groupBy("fern", "leaf", "labelled_kind")
        .count()
    )
    window = Window.partitionBy("fern", "leaf").orderBy(
        F.desc("count"), F.desc("labelled_kind")
    )
    top_labels = (
        counts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= 2)
        .groupBy("fern", "leaf")
        .agg(F.collect_list(label_count).alias("leaders"))
    )
    leaf_sizes = counts.groupBy("fern", "leaf").agg(F.sum("count").alias("labelled"))
    return top_labels.join(leaf_sizes, ["fern", "leaf"])


def _leave_one_out_vote() -> list[Column]:
    """Return the leaf's top ``kind`` and a confidence ``weight``, excluding the meter's own label.

    Smaller leaves are more informative and weigh more, which also keeps frequent labels from
    dominating rare ones. Weights are integers, so their sums do not depend on row order.
    """
    own_label = F.col("labelled_kind")

    def exclude_own_label(label_count: Column) -> Column:
        count = label_count["count"] - label_count["kind"].eqNullSafe(own_label).cast(
            "int"
        )
        return F.struct(count.alias("count"), label_count["kind"].alias("kind"))

    top_label = F.array_max(F.transform("leaders", exclude_own_label))
    num_others = F.col("labelled") - own_label.isNotNull().cast("int")
    purity = top_label["count"] / (num_others + 1)
    vote = {
        "kind": top_label["kind"],
        "weight": F.floor(_VOTE_SCALE * purity**2 / (num_others + 1)),
    }
    return [F.when(num_others > 0, value).alias(name) for name, value in vote.items()]
