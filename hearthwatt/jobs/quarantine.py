"""Validate raw electricity readings and quarantine invalid rows with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MINUTE, calendar_date, is_valid_timestamp
from hearthwatt.functions.numeric import finite_or_null
from hearthwatt.operators.relations import all_not_null
from hearthwatt.plans.readings import OVERFLOW_WATTS
from hearthwatt.sources.catalog import SENSORS, TableKey, partition_by_date
from hearthwatt.sources.lake import Lake

ACCEPTED = TableKey(
    SENSORS, "bronze", "electricity_accepted", partition_by_date("received_at")
)
QUARANTINE = TableKey(
    SENSORS, "bronze", "electricity_quarantine", partition_by_date("received_at")
)


def verdict() -> Column:
    """Return a reading's first failed validation rule, or ``accepted``. Negative power is valid."""
    return (
        F.when(~all_not_null("timestamp"), "no_timestamp")
        .when(~is_valid_timestamp(), "unset_clock")
        .when(F.col("timestamp") > F.col("received_at") + F.lit(MINUTE), "clock_ahead")
        .when(~all_not_null("device_id", "home_id"), "no_device")
        .when(~all_not_null("area") | (F.trim("area") == ""), "no_area")
        .when(finite_or_null("power").isNull(), "no_power")
        .when(F.col("power") == OVERFLOW_WATTS, "overflow")
        .otherwise("accepted")
    )


def quarantine_electricity(lake: Lake) -> tuple[int, int]:
    """Overwrite both tables with unmodified readings; return accepted and quarantined counts."""
    validated_df = lake.source("electricity").read().withColumn("verdict", verdict())
    is_accepted = F.col("verdict") == "accepted"
    return (
        lake.derived(ACCEPTED).replace(
            validated_df.filter(is_accepted).drop("verdict")
        ),
        lake.derived(QUARANTINE).replace(validated_df.filter(~is_accepted)),
    )


def count_verdicts_by_arrival_day(lake: Lake) -> DataFrame:
    """Count rows in the accepted and quarantine tables by arrival date and verdict."""
    accepted_df = lake.derived(ACCEPTED).read().withColumn("verdict", F.lit("accepted"))
    return (
        accepted_df.unionByName(lake.derived(QUARANTINE).read())
        .groupBy(
            calendar_date(accepted_df, "received_at").alias("received_day"), "verdict"
        )
        .agg(F.count("*").alias("row_count"))
    )
