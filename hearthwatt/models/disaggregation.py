"""Unsupervised disaggregation of meter readings into per-appliance loads.

Based on Hart, "Nonintrusive Appliance Load Monitoring" (1992). Appliances are detected as recurring
power steps of similar size. Each appliance's power is modelled as a normal distribution, and each
reading is assigned the most likely combination of its meter's appliances. The residual is allocated
in proportion to variance, so most of it goes to variable loads such as a heat pump.

A meter may have any number of appliances. Combinations are built one appliance at a time, keeping
only the smallest for each power and standard deviation bucket, so their number is bounded by the
meter's power range rather than exponential in the number of appliances.

Appliances are assumed to be either on or off: a multi-state appliance may be detected as several,
and two appliances with similar power are detected as one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY, SECOND, elapsed
from hearthwatt.functions.numeric import quantile_position, log_bucket
from hearthwatt.operators.relations import null_safe_join
from hearthwatt.operators.sequences import with_next
from hearthwatt.operators.spans import split
from hearthwatt.plans.energy import JOULES_PER_KWH
from hearthwatt.plans.readings import (
    POWER_TTL,
    TIE_DECIMALS,
    deduplicate_device_readings,
    filter_plausible_power,
)
from hearthwatt.sources.scratch import Scratch

ALWAYS_ON_QUANTILE = 0.05
# Minimum drop that counts as a switch-off, not noise: in watts and relative to the prior reading.
MIN_STEP_WATTS = 20.0
MIN_STEP_SHARE = 0.15
SIZES_PER_DOUBLING = 4
# A histogram bin separates two appliances if it is this many times rarer than bins on both sides.
VALLEY_DEPTH = 3
# A drop after a reading shorter than this fraction of the meter's mean duration is motor inrush.
SURGE_SHARE = 0.1
# Minimum number of switch-off events needed to distinguish an appliance from noise.
MIN_CYCLES = 3

# Lower bounds on a component's standard deviation, as a fraction of its power and in watts.
MIN_SPREAD_SHARE = 0.02
MIN_SPREAD_WATTS = 2.0
# Power more than this many standard deviations above the best combination is left unexplained.
MAX_DEVIATIONS = 4
# Complexity penalty that favours fewer appliances when combinations fit about equally well.
COST_PER_APPLIANCE = 2.0
# Readings within about 0.5% of each other share a level, and are split in the same proportions.
LEVELS_PER_DOUBLING = 128
_COMBINATION_TYPE = "struct<kind: array<long>, size: int, members: array<int>, rated: double, variance: double>"


def appliance_power(electricity: DataFrame) -> DataFrame:
    """Split each meter's consumption over time into components that sum to the reading.

    Each row holds the ``power`` of one ``appliance`` from ``since`` to ``until``, within one day.
    The components are ``always_on``, ``load_1`` onwards by descending ``rated_power``, and
    ``other`` for the unexplained remainder. Production is treated as zero consumption, and readings
    with an overflow or an unset clock are dropped.
    """
    spans, _ = Scratch(electricity.sparkSession, "disaggregation").save(
        _readings_to_spans(electricity)
    )
    levels = _compute_power_levels(spans)
    meters = _detect_appliances(spans).withColumn(
        "combinations", _enumerate_combinations(F.col("appliances"))
    )
    allocations = _select_best_combinations(levels.join(meters, "device_id", "left"))

    power = F.col("power")
    explained = F.least(power, "explains_up_to")
    other = F.struct(
        F.lit("other").alias("appliance"), *_null_doubles("rated_power", "share")
    )
    return (
        null_safe_join(
            split(spans.filter(power > 0), DAY), allocations, ["device_id", "level"]
        )
        .select("*", F.inline(F.array_append("parts", other)))
        .withColumn("power", F.coalesce(F.col("share") * explained, power - explained))
        .filter(power > 0)
        .select("device_id", "since", "until", "appliance", "rated_power", "power")
    )


def load_disaggregation(electricity: DataFrame) -> DataFrame:
    """Compute on-time, mean and peak power while on, and energy per meter, day and appliance."""
    seconds = F.col("seconds")
    joules = F.sum(F.col("power") * seconds)
    return (
        appliance_power(electricity)
        .withColumn("seconds", elapsed("since", "until", SECOND))
        .groupBy("device_id", F.to_date("since").alias("day"), "appliance")
        .agg(
            F.max("rated_power").alias("rated_power"),
            F.sum(seconds).alias("on_s"),
            (joules / F.sum(seconds)).alias("mean_power"),
            F.max("power").alias("peak_power"),
            (joules / JOULES_PER_KWH).alias("kwh"),
        )
    )


def _null_doubles(*names: str) -> list[Column]:
    return [F.lit(None).cast("double").alias(name) for name in names]


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _component_struct(name: Column, rated: Column, stddev: Column) -> Column:
    stddev = F.greatest(stddev, MIN_SPREAD_SHARE * rated, F.lit(MIN_SPREAD_WATTS))
    return F.struct(
        name.alias("name"), rated.alias("rated"), (stddev * stddev).alias("variance")
    )


def _readings_to_spans(electricity: DataFrame) -> DataFrame:
    """Convert each reading to a span with its ``level`` and the ``drop`` to the next reading."""
    readings = deduplicate_device_readings(filter_plausible_power(electricity), "power")
    consumption = readings.withColumn("power", F.greatest(F.lit(0.0), "power"))
    until = F.least("next_timestamp", F.col("timestamp") + F.lit(POWER_TTL))
    return with_next(consumption, ["device_id"], ["power"], within=POWER_TTL).select(
        "device_id",
        F.col("timestamp").alias("since"),
        until.alias("until"),
        elapsed("timestamp", until, SECOND).alias("held_s"),
        "power",
        log_bucket("power", LEVELS_PER_DOUBLING).alias("level"),
        (F.col("power") - F.col("next_power")).alias("drop"),
    )


def _compute_power_levels(spans: DataFrame) -> DataFrame:
    """Return each meter's positive power levels with their max ``power`` and its ``base`` load."""
    meter_window = Window.partitionBy("device_id")
    base_position = quantile_position(
        F.sum("readings").over(meter_window), ALWAYS_ON_QUANTILE
    )
    return (
        spans.groupBy("device_id", "level")
        .agg(F.count("*").alias("readings"), F.max("power").alias("power"))
        .withColumn(
            "past_low",
            F.sum("readings").over(meter_window.orderBy("level")) > base_position,
        )
        .withColumn(
            "base", F.min(F.when(F.col("past_low"), F.col("power"))).over(meter_window)
        )
        .filter(F.col("power") > 0)
    )


def _detect_appliances(spans: DataFrame) -> DataFrame:
    """Detect each meter's ``appliances`` as peaks in its drop histogram, highest power first."""
    drop, steps = F.col("drop"), F.col("steps")
    is_switch_off = drop >= F.greatest(
        F.lit(MIN_STEP_WATTS), MIN_STEP_SHARE * F.col("power")
    )
    size_bin = F.when(is_switch_off, F.floor(F.log2(drop) * SIZES_PER_DOUBLING))
    sum_exprs = {
        "steps": F.lit(1),
        "watts": drop,
        "squares": drop * drop,
        "held_s": F.col("held_s"),
    }

    meter_window = Window.partitionBy("device_id")
    size_window = meter_window.orderBy("size")
    mean_duration = F.sum("held_s").over(meter_window) / F.sum(steps).over(meter_window)
    max_below, max_above = (
        F.max(steps).over(size_window.rangeBetween(*bounds))
        for bounds in ((-2, -1), (1, 2))
    )
    is_valley = (VALLEY_DEPTH * steps < max_below) & (VALLEY_DEPTH * steps < max_above)
    peaks = (
        spans.groupBy("device_id", size_bin.alias("size"))
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .withColumn("surge", F.col("held_s") / steps < SURGE_SHARE * mean_duration)
        .filter(F.col("size").isNotNull() & ~F.col("surge"))
        .withColumn(
            "new_hill",
            is_valley | (F.col("size") > F.lag("size").over(size_window) + 1),
        )
        .withColumn("hill", F.count_if("new_hill").over(size_window))
        .groupBy("device_id", "hill")
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )

    rated = F.col("watts") / steps
    stddev = F.sqrt(F.greatest(F.col("squares") / steps - rated * rated, F.lit(0.0)))
    appliance = F.struct(
        F.round(rated, 1).alias("rated"), F.round(stddev, 1).alias("spread")
    )
    return (
        peaks.filter(steps >= MIN_CYCLES)
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(appliance), asc=False).alias("appliances"))
    )


def _enumerate_combinations(appliances: Column) -> Column:
    """Enumerate the distinguishable appliance combinations, each as an array of indices."""

    def build_combination(members: Column, rated: Column, variance: Column) -> Column:
        bucket = F.array(
            log_bucket(rated, LEVELS_PER_DOUBLING), log_bucket(F.sqrt(variance), 1)
        )
        return F.struct(bucket, F.size(members), members, rated, variance).cast(
            _COMBINATION_TYPE
        )

    def extend_combinations(acc: Column, index: Column) -> Column:
        component = _component_struct(
            F.lit(""), appliances[index]["rated"], appliances[index]["spread"]
        )

        def add_component(combination: Column) -> Column:
            sums = (
                combination[name] + component[name] for name in ("rated", "variance")
            )
            return build_combination(
                F.array_append(combination["members"], index), *sums
            )

        def deduplicate_by_bucket(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: ~x["kind"].eqNullSafe(F.get(ordered, i - 1)["kind"]),
            )

        # Wrap the list in a one-element array so the sort is evaluated once, not per reference.
        candidates = F.sort_array(F.concat(acc, F.transform(acc, add_component)))
        return F.transform(F.array(candidates), deduplicate_by_bucket)[0]

    initial = F.array(build_combination(F.array(), F.lit(0.0), F.lit(0.0)))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(appliances) - 1), initial, extend_combinations
    )["members"]


def _select_best_combinations(levels: DataFrame) -> DataFrame:
    """Select each level's best-fit ``parts``, with their shares and the maximum explained power."""

    def to_named_component(appliance: Column, index: Column) -> Column:
        name = F.concat(F.lit("load_"), (index + 1).cast("string"))
        return _component_struct(name, appliance["rated"], appliance["spread"])

    appliances = F.coalesce(F.transform("appliances", to_named_component), F.array())
    combinations = F.coalesce("combinations", F.array(F.array()))
    active_components = F.array_append(
        F.transform("set", lambda index: F.col("appliances")[index]),
        _component_struct(F.lit("always_on"), F.col("base"), F.lit(0.0)),
    )
    residual = F.col("power") - F.col("rated")
    variance = F.col("variance")
    cost = (
        residual * residual / variance
        + F.log(variance)
        + COST_PER_APPLIANCE * F.size("set")
    )
    candidate = F.struct(
        F.round(cost, TIE_DECIMALS), "set", "running", "rated", "variance"
    )

    def estimate_watts(component: Column) -> Column:
        return F.greatest(
            component["rated"] + residual * component["variance"] / variance, F.lit(0.0)
        )

    def with_share(component: Column) -> Column:
        share = F.try_divide(estimate_watts(component), "watts").alias("share")
        return F.struct(
            component["name"].alias("appliance"),
            component["rated"].alias("rated_power"),
            share,
        )

    return (
        levels.withColumn("appliances", appliances)
        .withColumn("set", F.explode(combinations))
        .withColumn("running", active_components)
        .withColumns(
            {name: _array_sum(f"running.{name}") for name in ("rated", "variance")}
        )
        .groupBy("device_id", "level", "power")
        .agg(F.min(candidate).alias("best"))
        .select("device_id", "level", "power", "best.*")
        .withColumn("watts", _array_sum(F.transform("running", estimate_watts)))
        .select(
            "device_id",
            "level",
            F.transform("running", with_share).alias("parts"),
            (F.col("rated") + MAX_DEVIATIONS * F.sqrt(variance)).alias(
                "explains_up_to"
            ),
        )
    )
