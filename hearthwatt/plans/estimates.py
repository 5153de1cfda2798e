"""Single-pass estimates from small mergeable sketches, when exactness is not worth a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from hearthwatt.functions.numeric import is_finite
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.plans.daily import DAILY_KEYS, DAILY_QUANTILES, select_power_with_date
from hearthwatt.plans.distributions import NORMAL_BAND_QUANTILES
from hearthwatt.plans.readings import day, filter_valid_power

# A KLL sketch of this size has a rank error of about 0.15% and uses at most about 50 KB.
QUANTILE_SKETCH_K = 2000
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8% and uses 8 KB.
DISTINCT_SKETCH_BITS = 14
# A frequency sketch with this many counters has an error of at most 0.03% of the total row count.
FREQUENCY_COUNTERS = 10_000
MERGE_SALT_BUCKETS = 256


def _salt_key() -> Column:
    """Return a grouping salt so that no single task merges the sketches of all input partitions."""
    return (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def _extract_quantiles(
    sketches_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Replace the ``sketch`` column with one column per quantile."""
    quantile_columns = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(fraction))
        for name, fraction in quantiles.items()
    }
    return sketches_df.withColumns(quantile_columns).drop("sketch")


def _power_sketch() -> Column:
    return F.kll_sketch_agg_double(
        F.col("power").cast("double"), QUANTILE_SKETCH_K
    ).alias("sketch")


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
    )


def approx_power_by_area_and_date(electricity: DataFrame) -> DataFrame:
    """Compute a cheaper daily table of finite power in which only the quantiles are approximate."""
    sketches_df = (
        select_power_with_date(electricity)
        .filter(is_finite("power"))
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min("power").alias("min"),
            F.avg("power").alias("mean"),
            F.max("power").alias("max"),
            _power_sketch(),
        )
    )
    return _extract_quantiles(sketches_df, DAILY_QUANTILES)


def daily_power_sketches(electricity: DataFrame) -> DataFrame:
    """Build a bounded-size KLL sketch of power for each area and day."""
    by_day = filter_valid_power(electricity).groupBy(day(), "area")
    return by_day.agg(F.count("*").alias("readings"), _power_sketch())


def monthly_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_power_sketches` into monthly quantiles per area, without raw readings."""
    merged_df = daily_sketches.groupBy(
        F.trunc("day", "month").alias("month_start"), "area"
    ).agg(
        F.count("*").cast("int").alias("days"),
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_K).alias("sketch"),
    )
    return _extract_quantiles(merged_df, NORMAL_BAND_QUANTILES)


def active_devices(message_tables: Iterable[DataFrame]) -> DataFrame:
    """Estimate daily active devices and homes, and active devices over the trailing 7 days.

    The ``messages`` count is exact. An ID found in several tables or on several days counts once.
    """
    messages_df = union_all(
        df.select("timestamp", "device_id", "home_id") for df in message_tables
    )
    sketches_df = (
        messages_df.filter(all_not_null("timestamp"))
        .select("*", _salt_key())
        .groupBy(day(), "lane")
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("device_id", DISTINCT_SKETCH_BITS).alias("devices"),
            F.hll_sketch_agg("home_id", DISTINCT_SKETCH_BITS).alias("homes"),
        )
    )

    def get_same_day_value(column: str) -> Column:
        return F.when(F.col("days_ago") == 0, F.col(column))

    return (
        sketches_df.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_ago").alias("day"))
        .agg(
            F.sum(get_same_day_value("messages")).alias("messages"),
            _estimate_distinct_count(get_same_day_value("devices")).alias("devices"),
            _estimate_distinct_count(get_same_day_value("homes")).alias("homes"),
            _estimate_distinct_count("devices").alias("devices_7d"),
        )
        .filter(all_not_null("messages"))
    )


def chatty_devices(
    message_tables: Iterable[DataFrame], min_share: float = 0.0015
) -> DataFrame:
    """Find devices with an estimated message share of at least ``min_share`` without shuffling IDs.

    ``total_messages`` is exact. The error in each device's ``messages`` is at most 0.03% of it.
    """
    if not 10 / FREQUENCY_COUNTERS <= min_share <= 1:
        raise ValueError(f"min_share must be from {10 / FREQUENCY_COUNTERS} to 1")
    num_counters = F.lit(FREQUENCY_COUNTERS)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("device_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        union_all(df.select("device_id") for df in message_tables)
        .filter(all_not_null("device_id"))
        .select("*", _salt_key())
        .groupBy("lane")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant: on empty input, a global aggregate would emit an empty sketch row.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_messages"), merged_sketch.alias("sketch"))
        .select(
            "*",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), num_counters)
            ),
        )
        .filter(F.col("count") >= min_share * F.col("total_messages"))
        .withColumnsRenamed({"item": "device_id", "count": "messages"})
        .select("device_id", "messages", "total_messages")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: exact row, null and NaN counts, approximate distinct counts."""
    return (
        union_all(
            _build_column_sketches(df).withColumn("table_name", F.lit(name.lower()))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("row_count", "null_count", "nan_count")
            ),
            _estimate_distinct_count("sketch").alias("distinct_estimate"),
        )
    )


def _build_column_sketches(df: DataFrame) -> DataFrame:
    def summarize_column(field: StructField) -> Column:
        value = df[f"`{field.name}`"]
        is_floating_point = isinstance(field.dataType, FloatType | DoubleType)
        # Hashing lets the sketch accept any type, and normalizes NaNs and signed zeros.
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            (F.count_if(F.isnan(value)) if is_floating_point else F.lit(0)).alias(
                "nan_count"
            ),
            F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )

    summaries = F.array(*map(summarize_column, df.schema)).alias("columns")
    sketches_df = (
        df.select("*", _salt_key().alias("_lane")).groupBy("_lane").agg(summaries)
    )
    # Emit a row per column even when the table is empty.
    column_names = F.explode(F.lit([name.lower() for name in df.columns])).alias(
        "column_name"
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return union_all([sketches_df.select(F.inline("columns")), column_names_df])
