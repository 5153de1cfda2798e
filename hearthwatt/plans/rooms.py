"""Room-level analyses that combine meter, presence, bulb, contact sensor and button data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    is_valid_timestamp,
    elapsed,
    micros_between,
    timestamp_ntz_lit,
)
from hearthwatt.operators.asof import asof_join
from hearthwatt.operators.quantiles import describe
from hearthwatt.operators.relations import max_row_per_key, all_not_null
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.sequences import with_previous
from hearthwatt.operators.spans import (
    aggregate_within,
    count_within,
    flatten,
    reports_to_spans,
    reports_to_state_durations,
    compute_state_durations,
)
from hearthwatt.plans.energy import JOULES_PER_KWH
from hearthwatt.plans.readings import (
    BULB_TTL,
    POWER_TTL,
    PRESENCE_TTL,
    PRESS_ACTIONS,
    ROOM_KEYS,
    deduplicate_bulb_reports,
    get_motion_triggers,
    final_power_aggregates,
    partial_power_aggregates,
    deduplicate_radar_reports,
    filter_valid_temperatures,
    filter_valid_power,
)

MICROS_PER_SECOND = SECOND / MICROSECOND


def power_by_room_temperature(
    electricity: DataFrame,
    temperature_and_humidity: DataFrame,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Aggregate each room's power by its last known temperature, floored to whole ``degrees``.

    Finite readings are as-of joined to the room's latest valid temperature within ``max_age``;
    ``degrees`` is null if there is none. This shows at which temperature heating or cooling starts.
    """
    keys = [*ROOM_KEYS, "timestamp"]
    readings = (
        filter_valid_power(electricity, *ROOM_KEYS)
        .groupBy(*keys)
        .agg(*partial_power_aggregates())
    )
    temperatures = max_row_per_key(
        filter_valid_temperatures(temperature_and_humidity), keys, ["temperature"]
    )
    return (
        asof_join(readings, temperatures, ROOM_KEYS, tolerance=max_age)
        .groupBy(*ROOM_KEYS, F.floor("temperature").cast("int").alias("degrees"))
        .agg(*final_power_aggregates())
    )


def energy_in_vacant_rooms(electricity: DataFrame, presence: DataFrame) -> DataFrame:
    """Break down each room's energy consumption by occupancy: occupied, vacant or unknown.

    Power readings and presence reports are valid until superseded or until their TTL expires.
    Energy is split at the exact state changes. Negative power (generation) counts as zero.
    """
    meter_keys = [*ROOM_KEYS, "device_id"]
    readings = max_row_per_key(
        filter_valid_power(electricity, *meter_keys),
        [*meter_keys, "timestamp"],
        ["power"],
    )
    state_durations = reports_to_state_durations(
        readings,
        meter_keys,
        POWER_TTL,
        reports_to_spans(deduplicate_radar_reports(presence), ROOM_KEYS, PRESENCE_TTL),
        ROOM_KEYS,
        {"occupied": F.col("occupied"), "vacant": ~F.col("occupied")},
    )
    unknown_micros = (
        micros_between("since", "until") - F.col("occupied") - F.col("vacant")
    )
    kwh_per_micro = F.greatest(F.lit(0.0), "power") / (
        JOULES_PER_KWH * MICROS_PER_SECOND
    )
    agg_exprs = (
        F.sum(kwh_per_micro * F.col(state)).alias(f"{state}_kwh")
        for state in ("occupied", "vacant", "unknown")
    )
    return (
        state_durations.withColumn("unknown", unknown_micros)
        .groupBy(*ROOM_KEYS)
        .agg(*agg_exprs)
    )


def lights_on_in_vacant_rooms(smart_bulbs: DataFrame, presence: DataFrame) -> DataFrame:
    """Compute the seconds with any bulb on per room and day, in total and while vacant.

    Overlapping bulb intervals count once. A room is vacant only while its presence sensor reports
    it as such, so rooms without a sensor are never vacant.
    """
    lit_spans = reports_to_spans(
        deduplicate_bulb_reports(smart_bulbs), [*ROOM_KEYS, "device_id"], BULB_TTL
    ).filter("is_on")
    state_durations = compute_state_durations(
        flatten(lit_spans, ROOM_KEYS),
        reports_to_spans(deduplicate_radar_reports(presence), ROOM_KEYS, PRESENCE_TTL),
        ROOM_KEYS,
        {"vacant": ~F.col("occupied")},
    )
    return state_durations.groupBy(*ROOM_KEYS, F.to_date("since").alias("day")).agg(
        (F.sum(micros_between("since", "until")) / MICROS_PER_SECOND).alias("lit_s"),
        (F.sum("vacant") / MICROS_PER_SECOND).alias("lit_vacant_s"),
    )


def contact_open_intervals(
    contact_sensors: DataFrame, temperature_and_humidity: DataFrame
) -> DataFrame:
    """Find each interval a door or window was open, with its duration and minimum room temperature.

    An interval runs from a sensor's first open report to its next closed report; conflicts at the
    same timestamp resolve to open. If it has not closed yet, ``closed_at`` and ``open_s`` are null
    and all later temperatures are included.
    """
    sensor_keys = [*ROOM_KEYS, "device_id"]
    valid = contact_sensors.filter(
        all_not_null(*sensor_keys, "contact") & is_valid_timestamp()
    )
    reports = max_row_per_key(
        valid.withColumn("is_open", ~F.col("contact")),
        [*sensor_keys, "timestamp"],
        ["is_open"],
    )
    inclusive_end = F.coalesce("next_at", timestamp_ntz_lit(datetime.max))
    open_intervals = (
        find_runs(reports, sensor_keys, same=["is_open"])
        .filter("is_open")
        .withColumns(
            {"since": F.col("started_at"), "until": inclusive_end + F.lit(MICROSECOND)}
        )
        .select(*sensor_keys, "since", "until", "next_at")
    )
    aggregates = {"lowest_temperature": (F.min, F.col("temperature"))}
    temperatures = filter_valid_temperatures(temperature_and_humidity)
    return aggregate_within(open_intervals, temperatures, ROOM_KEYS, aggregates).select(
        *sensor_keys,
        F.col("since").alias("opened_at"),
        F.col("next_at").alias("closed_at"),
        elapsed("since", "next_at", SECOND).alias("open_s"),
        *aggregates,
    )


def door_then_motion(
    open_reports: DataFrame, triggers: DataFrame, within: timedelta
) -> DataFrame:
    """Count motion triggers in the same home up to ``within`` after each open report, inclusive.

    Both inputs must be deduplicated. Unmatched reports are kept, with ``triggers`` set to 0.
    """
    start = F.col("timestamp")
    end = start + F.lit(within + MICROSECOND)
    spans = open_reports.select(
        "home_id", "device_id", start.alias("since"), end.alias("until")
    )
    return count_within(
        spans, triggers.withColumn("count", F.lit(1)), ["home_id"]
    ).select(
        "home_id",
        "device_id",
        F.col("since").alias("open_at"),
        F.col("first_at").alias("first_motion_at"),
        F.col("points").alias("triggers"),
    )


def button_to_light_delay(
    buttons: DataFrame, smart_bulbs: DataFrame, max_delay: timedelta = 5 * SECOND
) -> DataFrame:
    """Compute bulb response counts and latency quantiles per wall button.

    Each press is matched to the room's first bulb report within ``max_delay``, regardless of state.
    Release events are ignored. Delays are in milliseconds, and null if no press was matched.
    """
    press_keys = [*ROOM_KEYS, "device_id", "timestamp"]
    is_press = all_not_null(*press_keys) & F.col("gesture").isin(*PRESS_ACTIONS)
    responses = asof_join(
        buttons.filter(is_press).select(*press_keys).distinct(),
        smart_bulbs.select(*ROOM_KEYS, "timestamp").distinct(),
        ROOM_KEYS,
        tolerance=max_delay,
        forward=True,
    )
    delays = responses.withColumn(
        "delay", elapsed("timestamp", "matched_at", SECOND / 1000)
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    return describe(
        delays, ["device_id"], "delay", quantiles, tallies={"presses": F.lit(True)}
    ).select("device_id", "presses", F.col("readings").alias("answered"), *quantiles)


def room_transitions(
    motion_sensor: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute the count and mean time gap of transitions between each pair of rooms.

    A transition is two consecutive triggers in different areas of a home, at most ``max_gap``
    apart. ``share`` is the pair's fraction of all transitions from the same origin area.
    """
    gap_s = elapsed("previous_timestamp", "timestamp", SECOND)
    triggers = get_motion_triggers(motion_sensor)
    origin_window = Window.partitionBy("home_id", "from_area")
    return (
        with_previous(
            triggers, ["home_id"], order=["timestamp", "area"], within=max_gap
        )
        .filter(F.col("area") != F.col("previous_area"))
        .withColumnsRenamed({"previous_area": "from_area", "area": "to_area"})
        .groupBy("home_id", "from_area", "to_area")
        .agg(F.count("*").alias("moves"), F.avg(gap_s).alias("mean_gap_s"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(origin_window))
    )
