"""Report availability, row counts and time ranges for the declared raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import convert_timestamps_to_utc_ntz
from hearthwatt.operators.relations import create_literal_df, union_all
from hearthwatt.sources.catalog import RAW_TABLES
from hearthwatt.sources.lake import Lake

_TABLE_STATS_SCHEMA = (
    "row_count bigint, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz"
)


def build_raw_inventory(lake: Lake) -> DataFrame:
    """Register the raw tables as views and list their row counts and time ranges, if available."""
    available_tables = lake.register_raw_views()

    def compute_stats(raw_df: DataFrame) -> DataFrame:
        df = convert_timestamps_to_utc_ntz(raw_df)
        # Raw tables have no declared schema, and a missing timestamp must not fail the inventory.
        has_timestamp = ("timestamp", "timestamp_ntz") in (
            (name.lower(), dtype) for name, dtype in df.dtypes
        )
        time_col = (
            F.col("timestamp") if has_timestamp else F.lit(None).cast("timestamp_ntz")
        )
        return df.agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_timestamp"),
            F.max(time_col).alias("last_timestamp"),
        )

    null_stats = create_literal_df(
        lake.spark, [(None, None, None)], _TABLE_STATS_SCHEMA
    )
    return union_all(
        (
            compute_stats(available_tables[key])
            if key in available_tables
            else null_stats
        ).select(
            F.lit(key.name).alias("source_name"),
            F.lit(key.view_name).alias("view_name"),
            F.lit(key in available_tables).alias("available"),
            "*",
        )
        for key in RAW_TABLES
    )
