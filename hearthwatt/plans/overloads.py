"""Overload alerts with hysteresis: raised by a high reading and cleared by the next low one.

Each meter's readings are split into episodes that end with a low reading. Consecutive partial
episodes can be merged from their aggregates alone, so episodes are built per hour and then merged
over progressively longer periods. No single task has to scan a high-volume meter's full history.

A complete or partial episode has these columns:

* ``started_at``: timestamp of the first reading.
* ``raised_at``: timestamp of the first high reading, if any. Only such episodes are alerts.
* ``cleared_at``: timestamp of the low reading that ends the episode, or null while it is open.
* ``not_low`` and ``readings``: reading counts before clearing, in total and from ``raised_at`` on.
* ``peak_power``: maximum power.
* ``settled``: whether the episode is complete, i.e. cleared and known to follow a low reading.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.operators.relations import all_not_null
from hearthwatt.operators.sequences import time_block
from hearthwatt.plans.readings import deduplicate_device_readings


@dataclass(frozen=True)
class OverloadRule:
    """Thresholds in watts to raise and clear an alert; the gap between them prevents flapping."""

    raise_from: float = 2000.0
    clear_below: float = 1500.0

    def __post_init__(self) -> None:
        if self.clear_below > self.raise_from:
            raise ValueError("clear_below must not be above raise_from")


def build_hourly_episodes(electricity: DataFrame, rule: OverloadRule) -> DataFrame:
    """Build the complete alerts and the partial boundary episodes for each meter and hour."""
    timestamp = F.col("timestamp")
    power = F.col("power")
    is_high = power >= rule.raise_from
    is_low = power < rule.clear_below
    partial_episodes = deduplicate_device_readings(electricity, "power").select(
        "device_id",
        time_block(timestamp).alias("lane"),
        timestamp.alias("started_at"),
        F.when(is_high, timestamp).alias("raised_at"),
        F.when(is_low, timestamp).alias("cleared_at"),
        (~is_low).cast("long").alias("not_low"),
        is_high.cast("long").alias("readings"),
        power.alias("peak_power"),
        F.lit(False).alias("settled"),
    )
    return merge_episodes(partial_episodes, ["lane", "device_id"]).drop("lane")


def merge_episodes_by_period(episodes: DataFrame, period_col: str) -> DataFrame:
    """Merge each meter's episodes from shorter periods into the period given by ``period_col``."""
    # Complete alerts get their own window partition, so only boundary episodes are merged.
    bucket = F.when(F.col("settled"), F.col("started_at"))
    return merge_episodes(
        episodes.withColumn("lane", bucket), ["lane", "device_id", period_col]
    ).drop("lane")


def merge_episodes(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive partial episodes per key, dropping complete ones that raised no alert."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    last_high, last_low = (
        F.max(name).over(preceding) for name in ("raised_at", "cleared_at")
    )
    alert_is_open = last_high.isNotNull() & (last_low.isNull() | (last_high > last_low))
    follows_low = F.lag("cleared_at").over(window).isNotNull()
    is_partial_or_alert = ~F.col("settled") | all_not_null("raised_at")
    return (
        episodes.withColumns(
            {
                "last_low": last_low,
                "readings": F.when(alert_is_open, F.col("not_low")).otherwise(
                    F.col("readings")
                ),
                "settled": F.col("settled")
                | (follows_low & all_not_null("cleared_at")),
            }
        )
        .filter(is_partial_or_alert)
        .groupBy(*keys, "last_low")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("started_at", "raised_at", "cleared_at")
            ),
            *(F.sum(name).alias(name) for name in ("not_low", "readings")),
            *(F.max(name).alias(name) for name in ("peak_power", "settled")),
        )
        .withColumn(
            "settled", F.col("settled") | all_not_null("last_low", "cleared_at")
        )
        .filter(is_partial_or_alert)
        .drop("last_low")
    )


def episodes_to_alerts(episodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the episodes that raised an alert; ``cleared_at`` is null for open alerts."""
    alerts = episodes.filter(all_not_null("raised_at"))
    return alerts.select(
        "device_id", "raised_at", "cleared_at", "readings", "peak_power", *extra_cols
    )
