"""Classify sleep and wake from movement and heart rate, trained on the wristbands' own labels."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    MINUTE,
    time_of_day_angle,
    time_bucket_index,
    timestamp_ntz_lit,
)
from hearthwatt.models.binary import score_held_out
from hearthwatt.operators.relations import all_not_null
from hearthwatt.plans.readings import (
    AWAKE,
    DEEP_SLEEP,
    LIGHT_SLEEP,
    WALKING,
    normalize_activity_columns,
    minute,
)
from hearthwatt.plans.wearables import null_if_negative, valid_heart_rate

CONTEXT_MINUTES = 7
# Between typical sleeping and waking heart rates, so a missing value favours neither class.
DEFAULT_HEART_RATE = 65


def sleep_classifier(activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Score each user-minute from ``cutoff`` onwards with a model trained on earlier data.

    The features are movement, steps and heart rate for the minute and its surrounding window, plus
    time of day. Every minute with samples is scored, even if its label or features are missing.
    """
    kind = F.col("raw_kind")
    is_asleep = F.when(kind.isin(LIGHT_SLEEP, DEEP_SLEEP), True).when(
        kind.isin(AWAKE, WALKING), False
    )
    signals = {
        "movement": F.log1p(F.avg(null_if_negative("raw_intensity"))),
        "steps": F.log1p(F.avg(null_if_negative("steps"))),
        "pulse": F.avg(valid_heart_rate()) - DEFAULT_HEART_RATE,
    }
    # Partition by user and day, replicating rows near midnight so both days have full windows.
    context_bounds = (
        F.col("minute") + F.lit(sign * CONTEXT_MINUTES * MINUTE) for sign in (-1, 1)
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy("number")
    context_window = user_day_window.rangeBetween(-CONTEXT_MINUTES, CONTEXT_MINUTES)
    examples = (
        normalize_activity_columns(activity)
        .filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", minute())
        .agg(
            F.max(is_asleep).alias("labelled_asleep"),
            *(v.alias(k) for k, v in signals.items()),
        )
        .withColumn("number", time_bucket_index("minute", MINUTE))
        .withColumn(
            "day",
            F.explode(
                F.sequence(*(time_bucket_index(bound, DAY) for bound in context_bounds))
            ),
        )
        .withColumns(
            {f"nearby_{name}": F.avg(name).over(context_window) for name in signals}
        )
        .filter(F.col("day") == time_bucket_index("minute", DAY))
    )
    features = {
        **{name: F.coalesce(name, f"nearby_{name}") for name in signals},
        **{f"nearby_{name}": F.col(f"nearby_{name}") for name in signals},
        "movement_unknown": F.isnull("nearby_movement"),
        "sin": F.sin(time_of_day_angle("minute")),
        "cos": F.cos(time_of_day_angle("minute")),
    }
    held_out = F.col("minute") >= timestamp_ntz_lit(cutoff)
    return score_held_out(
        examples, ["user_id", "minute"], "labelled_asleep", features, held_out
    ).withColumnsRenamed(
        {"probability": "sleep_probability", "predicted": "predicted_asleep"}
    )
