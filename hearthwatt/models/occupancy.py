"""Classify room occupancy from motion, light and power, using radar reports as training labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HOUR,
    MINUTE,
    time_of_day_angle,
    elapsed,
    floor_time,
    timestamp_ntz_lit,
)
from hearthwatt.models.binary import score_held_out
from hearthwatt.operators.asof import asof_join
from hearthwatt.operators.relations import max_row_per_key, all_not_null
from hearthwatt.plans.readings import (
    BULB_TTL,
    ROOM_KEYS,
    deduplicate_bulb_reports,
    mean_power,
    get_motion_triggers,
    deduplicate_radar_reports,
    filter_valid_power,
)

# Long enough to include someone entering a bedroom the previous evening.
MOTION_LOOKBACK = 10 * HOUR
RECENCY_MINUTES = (1, 10, 60)
# Meters report at least this often, even when idle.
POWER_STEP = 10 * MINUTE


def occupancy_classifier(
    presence: DataFrame,
    motion_sensor: DataFrame,
    smart_bulbs: DataFrame,
    electricity: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Score each radar report from ``cutoff`` onwards with a model trained on earlier reports.

    Motion sensors miss stationary people, so the features also include the recency and location of
    the last motion, the room's lights and power, and the time of day. No feature uses data from
    after the report.
    """

    def recency_decay(time_col: str, minutes: int) -> Column:
        return F.exp(-elapsed(time_col, "timestamp", minutes * MINUTE))

    last_motion_in_room = (F.col("moved_in") == F.col("area")).cast("int")
    time_features = {
        "sin": F.sin(time_of_day_angle("timestamp")),
        "cos": F.cos(time_of_day_angle("timestamp")),
    }
    features = {
        "moving": F.col("occupancy"),
        "no_motion_sensor": F.isnull("occupancy"),
        **{f"room_{n}": recency_decay("room_motion_at", n) for n in RECENCY_MINUTES},
        **{f"home_{n}": recency_decay("home_motion_at", n) for n in RECENCY_MINUTES},
        "last_seen_here": last_motion_in_room,
        **{
            f"here_{n}": last_motion_in_room * recency_decay("home_motion_at", n)
            for n in RECENCY_MINUTES
        },
        "light_on": F.col("is_on"),
        "light_off": ~F.col("is_on"),
        "light_just_on": F.col("is_on").cast("int") * recency_decay("light_at", 60),
        "power": F.log1p(F.greatest("power", F.lit(0.0))),
        "no_meter": F.isnull("power"),
        **time_features,
        **{
            f"here_{name}": last_motion_in_room * value
            for name, value in time_features.items()
        },
    }
    examples = _with_sensor_features(
        deduplicate_radar_reports(presence), motion_sensor, smart_bulbs, electricity
    )
    held_out = F.col("timestamp") >= timestamp_ntz_lit(cutoff)
    return score_held_out(
        examples, [*ROOM_KEYS, "timestamp"], "occupied", features, held_out
    ).withColumnsRenamed(
        {"probability": "occupied_probability", "predicted": "predicted_occupied"}
    )


def _with_sensor_features(
    examples: DataFrame,
    motion_sensor: DataFrame,
    smart_bulbs: DataFrame,
    electricity: DataFrame,
) -> DataFrame:
    """Join the latest sensor values as of each room and timestamp, without leaking future data."""
    dedup_keys = [*ROOM_KEYS, "timestamp"]
    room_motion = max_row_per_key(
        motion_sensor.filter(all_not_null("occupancy")), dedup_keys, ["occupancy"]
    )
    home_motion = get_motion_triggers(motion_sensor).withColumnRenamed(
        "area", "moved_in"
    )
    for time_col, reports, keys, lookback in (
        ("room_motion_at", room_motion, ROOM_KEYS, MOTION_LOOKBACK),
        ("home_motion_at", home_motion, ["home_id"], MOTION_LOOKBACK),
        (
            "light_at",
            deduplicate_bulb_reports(smart_bulbs).drop("device_id"),
            ROOM_KEYS,
            BULB_TTL,
        ),
    ):
        joined = asof_join(examples, reports, keys, tolerance=lookback)
        examples = joined.withColumnRenamed("matched_at", time_col)

    # An interval's mean power is only known once it ends, so use the previous interval.
    power = mean_power(
        filter_valid_power(electricity, *ROOM_KEYS), list(ROOM_KEYS), POWER_STEP
    )
    previous_step = floor_time("timestamp", POWER_STEP) - F.lit(POWER_STEP)
    return examples.withColumn("step", previous_step).join(
        power.withColumnRenamed("timestamp", "step"), [*ROOM_KEYS, "step"], "left"
    )
