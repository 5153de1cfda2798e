"""Device fleet health: inactivity, reboots and battery drain."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    is_valid_timestamp,
    elapsed,
    timestamp_ntz_lit,
)
from hearthwatt.functions.numeric import zero_if_below
from hearthwatt.functions.strict_json import (
    get_objects_with_field,
    parse_strict_json,
    get_string_field,
)
from hearthwatt.operators.coincidence import find_coincidence_links
from hearthwatt.operators.components import connected_components
from hearthwatt.operators.relations import (
    max_row_per_key,
    null_safe_join,
    all_not_null,
    union_all,
)
from hearthwatt.operators.sequences import (
    with_time_block,
    with_previous,
    with_running_aggregates,
)

# An uptime above about 31 years is invalid, and would put the boot time out of range.
MAX_UPTIME_S = 1_000_000_000


def silent_devices(
    message_tables: Mapping[str, DataFrame],
    zigbee_devices: DataFrame,
    as_of: datetime,
    inactivity_threshold: timedelta = DAY,
) -> DataFrame:
    """Return listed devices never seen by ``as_of``, or inactive for over ``inactivity_threshold``.

    Any row in ``message_tables`` counts as activity, regardless of its values. ``last_table`` is
    the table containing the latest message, with ties broken alphabetically.
    """
    as_of_ts = timestamp_ntz_lit(as_of)
    messages_df = union_all(
        df.select("device_id", "timestamp", F.lit(name).alias("last_table"))
        for name, df in message_tables.items()
    )
    silent_hours = elapsed("last_seen", as_of_ts, HOUR).alias("silent_hours")
    last_seen_df = (
        messages_df.filter(all_not_null("device_id") & (F.col("timestamp") <= as_of_ts))
        .groupBy("device_id", "last_table")
        .agg(F.max("timestamp").alias("last_seen"))
        .groupBy("device_id")
        .agg(F.min(F.struct(silent_hours, "last_table", "last_seen")).alias("latest"))
        .select("device_id", "latest.*")
    )
    return (
        zigbee_devices.filter(all_not_null("device_id"))
        .groupBy("device_id")
        .agg(F.max("timestamp").alias("last_listed"))
        .join(last_seen_df, "device_id", "left")
        .filter(
            F.col("last_seen").isNull()
            | (F.col("last_seen") < as_of_ts - F.lit(inactivity_threshold))
        )
        .select("device_id", "last_seen", "last_table", "silent_hours", "last_listed")
    )


def device_capabilities(zigbee_devices: DataFrame) -> DataFrame:
    """Count the distinct devices and models that expose each measure or setting.

    Listings with no capabilities (missing, truncated or empty JSON) are counted under null.
    Most devices resend one of a few large definitions every day, so each distinct definition is
    parsed once and joined back to the devices on its hash.
    """
    entries = get_objects_with_field(F.col("whole"), "exposes", "property")

    def extract_capability(entry: Column) -> Column:
        return F.struct(
            *(
                get_string_field(entry, name).alias(name)
                for name in ("property", "unit")
            )
        )

    distinct_capabilities = F.array_distinct(F.transform(entries, extract_capability))
    valid_capabilities = F.filter(
        distinct_capabilities, lambda x: x["property"].isNotNull()
    )
    listings_df = zigbee_devices.filter(all_not_null("device_id"))
    digest = F.sha2("definition", 256).alias("digest")
    definitions_df = (
        listings_df.select("definition")
        .distinct()
        .withColumn("whole", parse_strict_json("definition"))
    )
    capabilities_df = definitions_df.select(digest, F.inline_outer(valid_capabilities))
    return (
        null_safe_join(
            listings_df.select("device_id", "model", digest).distinct(),
            capabilities_df,
            ["digest"],
        )
        .groupBy("property", "unit")
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("model").alias("models"),
        )
    )


def _is_reboot() -> Column:
    return F.col("uptime_s") < F.col("previous_uptime_s")


def reboots_by_firmware(iot_device_uptime: DataFrame) -> DataFrame:
    """Compute reboots per observed day for each firmware version.

    A reboot is detected as a drop in uptime and attributed to the version running before it.
    Normalizing by observed time keeps a widely deployed version from looking worse than a rare one.
    """
    value_columns = ["uptime_s", "firmware"]
    valid_df = iot_device_uptime.filter(
        all_not_null("device_id", "uptime_s") & is_valid_timestamp()
    )
    reports_df = max_row_per_key(valid_df, ["device_id", "timestamp"], value_columns)
    return (
        with_previous(reports_df, ["device_id"], value_columns)
        .filter(all_not_null("previous_timestamp"))
        .groupBy(F.col("previous_firmware").alias("firmware"))
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.sum(elapsed("previous_timestamp", "timestamp", DAY)).alias(
                "observed_days"
            ),
            F.count_if(_is_reboot()).alias("reboots"),
        )
        .withColumn("reboots_per_day", F.col("reboots") / F.col("observed_days"))
    )


def reboot_groups(
    iot_device_uptime: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Group a home's devices that repeatedly reboot together, which suggests a shared circuit.

    Two devices are linked if at least two pairs of their boot times are within ``tolerance``. Each
    group is a connected component, identified by its lowest ``device_id``.
    """
    device_keys = ["home_id", "device_id"]
    valid_df = iot_device_uptime.filter(
        all_not_null(*device_keys)
        & is_valid_timestamp()
        & F.col("uptime_s").between(0, MAX_UPTIME_S)
    )
    reports_df = max_row_per_key(valid_df, [*device_keys, "timestamp"], ["uptime_s"])
    booted_at = F.col("timestamp") - F.lit(SECOND) * F.col("uptime_s")
    reboots_df = (
        with_previous(reports_df, device_keys, ["uptime_s"])
        .filter(_is_reboot())
        .select(
            "home_id", F.col("device_id").alias("member"), booted_at.alias("timestamp")
        )
    )
    components_df = connected_components(
        find_coincidence_links(reboots_df, ["home_id"], tolerance), ["home_id"]
    )
    groups_df = (
        valid_df.select("home_id", F.col("device_id").alias("node"))
        .distinct()
        .join(components_df, ["home_id", "node"], "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    group_keys = ["home_id", "component"]
    return null_safe_join(
        groups_df, components_df.groupBy(*group_keys).count(), group_keys, "left"
    ).select(
        "home_id",
        F.col("node").alias("device_id"),
        F.col("component").alias("group_id"),
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
    )


def battery_forecast(
    message_tables: Iterable[DataFrame],
    replacement_threshold: int = 20,
    min_history: timedelta = DAY,
) -> DataFrame:
    """Forecast each sensor's remaining battery life by linear regression on its current battery.

    An increase of at least ``replacement_threshold`` points marks a battery replacement.
    ``drain_per_day`` is null until the battery has been observed for ``min_history``, and
    ``days_left`` is null unless its level is falling.
    """
    levels_df = union_all(
        df.select("device_id", "timestamp", "battery") for df in message_tables
    )
    valid_df = levels_df.filter(
        all_not_null("device_id")
        & is_valid_timestamp()
        & F.col("battery").between(0, 100)
    )
    readings_df = max_row_per_key(valid_df, ["device_id", "timestamp"], ["battery"])

    level_delta = F.col("battery") - F.col("previous_battery")
    battery_start = F.when(
        level_delta.isNull() | (level_delta >= replacement_threshold),
        F.col("timestamp"),
    )
    lagged_df = with_previous(with_time_block(readings_df), ["device_id"], ["battery"])
    slope = F.regr_slope("battery", elapsed("cell_since", "timestamp", DAY))
    has_min_history = F.max("timestamp") >= F.col("cell_since") + F.lit(min_history)
    batteries_df = (
        with_running_aggregates(
            lagged_df, ["device_id"], {"cell_since": (F.max, battery_start)}
        )
        .groupBy("device_id", "cell_since")
        .agg(
            F.count("*").alias("readings"),
            F.max_by("battery", "timestamp").alias("last_battery"),
            F.when(has_min_history, zero_if_below(-slope, 1e-9)).alias("drain_per_day"),
        )
    )
    latest_df = max_row_per_key(batteries_df, ["device_id"], batteries_df.columns[1:])
    drain_rate = F.col("drain_per_day")
    return latest_df.withColumn(
        "days_left", F.when(drain_rate > 0, F.col("last_battery") / drain_rate)
    )
