"""Learn a baseline of each home's daily routine and detect anomalous days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import is_valid_timestamp
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.plans.readings import (
    NOT_WORN,
    TIE_DECIMALS,
    day,
    filter_valid_activity,
    get_motion_triggers,
    get_open_reports,
    filter_plausible_power,
)

DAY_PARTS = ("night", "morning", "afternoon", "evening")
# For these signals, no events means zero, not missing, if the home's other sensors are reporting.
COUNT_SIGNALS = ("motion", "doors")

# Scales a median absolute deviation to the standard deviation of normal data.
MAD_TO_SIGMA = 1.4826
# Minimum log-scale spread (about 25%), so small changes in a very regular home are not flagged.
MIN_SPREAD = 0.25
MIN_DAYS_PER_DAY_TYPE = 4


def routine_anomaly_scores(
    electricity: DataFrame,
    activity: DataFrame,
    motion_sensor: DataFrame,
    contact_sensors: DataFrame,
    min_days: int = 4,
    threshold: float = 2.0,
) -> DataFrame:
    """Compute an anomaly score per home and day, and report the top contributing feature.

    The features are power, physical activity, motion and door openings in each quarter of the day.
    The baseline is each feature's median over the home's days, split into weekdays and weekends
    once there is enough data. ``score`` is the root mean square of the features' robust z-scores,
    so a typical day scores about 1 or less. It is null until the home has ``min_days`` of data.
    """
    power_readings = filter_plausible_power(electricity, "home_id")
    worn_samples = filter_valid_activity(activity).filter(
        ~F.col("raw_kind").eqNullSafe(NOT_WORN)
    )
    features = _build_daily_features(
        power=(power_readings, F.avg(F.greatest(F.lit(0.0), "power"))),
        activity=(worn_samples, F.avg("raw_intensity")),
        motion=(get_motion_triggers(motion_sensor, ("home_id",)), F.count("*")),
        doors=(get_open_reports(contact_sensors), F.count("*")),
    )

    # These window partitions hold only one row per day.
    all_days_window = Window.partitionBy("home_id", "signal", "part")
    day_type_window = Window.partitionBy(
        "home_id", "signal", "part", F.weekday("day") >= 5
    )
    log_value = F.log1p("value")
    baseline = F.when(
        F.count("*").over(day_type_window) >= MIN_DAYS_PER_DAY_TYPE,
        F.median(log_value).over(day_type_window),
    ).otherwise(F.median(log_value).over(all_days_window))
    deviation = log_value - F.col("usual")
    # Poisson noise: a count of n has a standard deviation of about sqrt(n).
    poisson_noise = F.when(
        F.col("signal").isin(*COUNT_SIGNALS), F.exp(-F.col("usual") / 2)
    )
    spread = F.greatest(
        MAD_TO_SIGMA * F.median(F.abs(deviation)).over(all_days_window),
        poisson_noise,
        F.lit(MIN_SPREAD),
    )
    has_baseline = (F.count("*").over(all_days_window) >= min_days) & (
        F.max("value").over(all_days_window) > 0
    )
    z_score = F.when(has_baseline, deviation / spread)
    scored = features.withColumn("usual", baseline).withColumn("z", z_score)

    z = F.col("z")
    contribution = F.struct(
        F.round(F.abs(z), TIE_DECIMALS), "signal", "part", "value", "usual"
    )
    top_feature = F.max(F.when(all_not_null("z"), contribution))
    score = F.sqrt(F.avg(z * z))
    return scored.groupBy("home_id", "day").agg(
        score.alias("score"),
        F.coalesce(score >= threshold, F.lit(False)).alias("breaks_routine"),
        F.count("z").cast("int").alias("figures"),
        top_feature["signal"].alias("main_signal"),
        top_feature["part"].alias("main_part"),
        top_feature["value"].alias("main_value"),
        F.expm1(top_feature["usual"]).alias("main_usual_value"),
    )


def _build_daily_features(**signals: tuple[DataFrame, Column]) -> DataFrame:
    """Compute one ``value`` per home, day, ``signal`` and ``part``, omitting offline sensors."""
    day_part = F.lit(list(DAY_PARTS))[
        (F.hour("timestamp") * len(DAY_PARTS) / 24).cast("int")
    ]

    def aggregate_signal(name: str, df: DataFrame, agg_expr: Column) -> DataFrame:
        # Wristbands sync over a separate channel, so their samples don't imply the home was online.
        zero_counts = dict.fromkeys(
            () if name == "activity" else COUNT_SIGNALS, F.lit(0.0)
        )
        aggregations = zero_counts | {name: agg_expr.cast("double")}
        return (
            df.filter(is_valid_timestamp())
            .groupBy("home_id", day(), day_part.alias("part"))
            .agg(*(expr.alias(signal) for signal, expr in aggregations.items()))
            .unpivot(["home_id", "day", "part"], list(aggregations), "signal", "value")
        )

    return (
        union_all(aggregate_signal(name, *signal) for name, signal in signals.items())
        .repartition("home_id")
        .groupBy("home_id", "day", "signal", "part")
        .agg(F.max("value").alias("value"))
    )
