"""Entry points for running each model on a configured lake or a directory of Parquet exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.models import (
    appliances,
    disaggregation,
    forecast,
    load_shapes,
    occupancy,
    regression,
    routines,
    sleep,
)
from hearthwatt.sources.lake import LakeSource, read_sources

DEFAULT_CUTOFF = datetime(2024, 4, 1)


def power_from_activity_fit(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate watts per unit of physical activity for each room."""
    tables = read_sources(spark, data, "electricity", "activity")
    return regression.power_from_activity_fit(**tables)


def power_forecast(
    spark: SparkSession, data: LakeSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each meter's hourly power for the two days starting at ``cutoff``."""
    return forecast.power_forecast(
        **read_sources(spark, data, "electricity"), cutoff=cutoff
    )


def load_shape_clusters(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Cluster meter-days by the shape of their load curve."""
    return load_shapes.load_shape_clusters(**read_sources(spark, data, "electricity"))


def sleep_classifier(
    spark: SparkSession, data: LakeSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict whether each user was asleep in each minute from ``cutoff`` onwards."""
    return sleep.sleep_classifier(
        **read_sources(spark, data, "activity"), cutoff=cutoff
    )


def occupancy_classifier(
    spark: SparkSession, data: LakeSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict room occupancy at each radar report from ``cutoff`` onwards."""
    tables = read_sources(
        spark, data, "presence", "motion_sensor", "smart_bulbs", "electricity"
    )
    return occupancy.occupancy_classifier(**tables, cutoff=cutoff)


def appliance_classifier(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Predict the type of appliance connected to each meter."""
    tables = read_sources(spark, data, "electricity", "zigbee_devices")
    return appliances.appliance_classifier(**tables)


def load_disaggregation(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate daily energy consumption per meter and appliance."""
    return disaggregation.load_disaggregation(
        **read_sources(spark, data, "electricity")
    )


def routine_anomaly_scores(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Score how far each home deviates from its routine on each day."""
    table_names = ("electricity", "activity", "motion_sensor", "contact_sensors")
    return routines.routine_anomaly_scores(**read_sources(spark, data, *table_names))
