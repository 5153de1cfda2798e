"""Energy, demand and appliance usage derived from irregularly sampled meter readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    is_valid_timestamp,
    elapsed,
    floor_time,
)
from hearthwatt.functions.numeric import is_finite
from hearthwatt.operators.relations import max_row_per_key, all_not_null
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.sequences import with_time_block, with_previous
from hearthwatt.operators.spans import reports_to_spans, split
from hearthwatt.plans.readings import (
    POWER_TTL,
    TIE_DECIMALS,
    day,
    deduplicate_device_readings,
    mean_power,
    filter_plausible_power,
    filter_valid_power,
)

JOULES_PER_KWH = 3.6e6


def build_power_spans(electricity: DataFrame) -> DataFrame:
    """Convert meter readings to spans that end at the next reading or after ``POWER_TTL``."""
    return reports_to_spans(
        with_time_block(deduplicate_device_readings(electricity, "power")),
        ["device_id"],
        POWER_TTL,
    )


def _sum_energy_kwh(watts: Column) -> Column:
    """Sum the energy in kWh over the spans where ``watts`` is positive."""
    return F.sum(F.greatest(F.lit(0.0), watts) * F.col("seconds")) / JOULES_PER_KWH


def _split_with_duration(spans_df: DataFrame, interval: timedelta) -> DataFrame:
    return split(spans_df, interval).withColumn(
        "seconds", elapsed("since", "until", SECOND)
    )


def energy_by_meter_and_date(electricity: DataFrame) -> DataFrame:
    """Compute energy consumed, energy produced and time-weighted mean power per meter and day.

    Meters report far more often under load than when idle, so an unweighted mean overstates usage.
    ``covered_s`` is the number of seconds in the day covered by readings.
    """
    power, seconds = F.col("power"), F.col("seconds")
    return (
        _split_with_duration(build_power_spans(electricity), DAY)
        .groupBy("device_id", F.to_date("since").alias("day"))
        .agg(
            # Timestamps have microsecond precision, so rounding only removes floating-point error.
            F.round(F.sum(seconds), 6).alias("covered_s"),
            _sum_energy_kwh(power).alias("consumed_kwh"),
            _sum_energy_kwh(-power).alias("produced_kwh"),
            (F.sum(power * seconds) / F.sum(seconds)).alias("mean_power"),
        )
    )


def grid_exchange_by_home_and_date(
    electricity: DataFrame, netting_period: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute each home's daily consumption, solar production, and grid imports and exports.

    As on a utility bill, production only offsets consumption in the same clock-aligned
    ``netting_period``. ``self_sufficiency`` is the fraction of consumption offset this way.
    """
    if DAY % netting_period:
        raise ValueError("a day must be a whole number of netting periods")
    meter_keys = ["home_id", "device_id"]
    power = F.col("power")
    readings_df = max_row_per_key(
        filter_plausible_power(electricity, *meter_keys),
        [*meter_keys, "timestamp"],
        ["power"],
    )
    consumed = F.col("consumed")
    produced = F.col("produced")
    self_consumed = F.least(consumed, produced)
    return (
        _split_with_duration(
            reports_to_spans(readings_df, meter_keys, POWER_TTL), netting_period
        )
        .groupBy("home_id", floor_time("since", netting_period).alias("timestamp"))
        .agg(
            _sum_energy_kwh(power).alias("consumed"),
            _sum_energy_kwh(-power).alias("produced"),
        )
        .groupBy("home_id", day())
        .agg(
            F.sum(consumed).alias("consumed_kwh"),
            F.sum(produced).alias("produced_kwh"),
            F.sum(consumed - self_consumed).alias("imported_kwh"),
            F.sum(produced - self_consumed).alias("exported_kwh"),
            F.try_divide(F.sum(self_consumed), F.sum(consumed)).alias(
                "self_sufficiency"
            ),
        )
    )


def appliance_runs(electricity: DataFrame, working_above: float = 10.0) -> DataFrame:
    """Find the contiguous intervals in which a meter drew more than ``working_above`` watts.

    A run ends at the next reading at or below the threshold, or when its last reading expires, so
    a meter's runs never overlap. Each run includes its reading count, peak power and energy.
    """
    runs_df = find_runs(
        build_power_spans(electricity).filter(F.col("power") > working_above),
        ["device_id"],
        start="since",
        end="until",
        max_gap=0 * SECOND,
        measures={
            "readings": (F.sum, F.lit(1)),
            "peak_power": (F.max, F.col("power")),
            "energy_wh": (F.sum, F.col("power") * elapsed("since", "until", HOUR)),
        },
    )
    return runs_df.drop("next_at")


def _has_counter() -> Column:
    return is_valid_timestamp() & is_finite("energy") & (F.col("energy") >= 0)


def _is_counter_reset() -> Column:
    """Detect a reset to zero: the energy counter falls below half its previous value.

    A smaller drop is caused by an incorrect timestamp and is offset by the next increase.
    """
    return F.col("energy") < F.col("previous_energy") / 2


def meter_reconciliation(electricity: DataFrame) -> DataFrame:
    """Reconcile each meter's energy counter with its integrated power to detect miscalibration.

    Both cover the same intervals: consecutive readings with no counter reset and no gap longer than
    ``POWER_TTL``. ``ratio`` is ``counter_kwh / integrated_kwh`` and should be close to 1.
    """
    valid_df = filter_plausible_power(electricity, "device_id").filter(_has_counter())
    readings_df = max_row_per_key(
        valid_df, ["device_id", "timestamp"], ["energy", "power"]
    )
    seconds = elapsed("previous_timestamp", "timestamp", SECOND)
    is_comparable = (seconds <= POWER_TTL.total_seconds()) & ~_is_counter_reset()

    def sum_comparable(value: Column) -> Column:
        return F.sum(F.when(is_comparable, value).otherwise(0.0))

    return (
        with_previous(readings_df, ["device_id"], ["energy", "power"])
        .groupBy("device_id")
        .agg(
            F.count_if(_is_counter_reset()).alias("restarts"),
            (sum_comparable(seconds) / HOUR.total_seconds()).alias("compared_hours"),
            sum_comparable(F.col("energy") - F.col("previous_energy")).alias(
                "counter_kwh"
            ),
            (sum_comparable(F.abs("previous_power") * seconds) / JOULES_PER_KWH).alias(
                "integrated_kwh"
            ),
        )
        .withColumn("ratio", F.try_divide("counter_kwh", "integrated_kwh"))
    )


def counter_energy_top_meters(electricity: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` meters per home and month, ranked by energy counter increase.

    After a reset, the increase is measured from zero. ``share`` is relative to the monthly total
    of all the home's meters.
    """
    meter_keys = ["home_id", "device_id"]
    energy = F.col("energy")
    previous_energy = F.col("previous_energy")
    valid_df = electricity.filter(all_not_null(*meter_keys) & _has_counter())
    counters_df = max_row_per_key(valid_df, [*meter_keys, "timestamp"], ["energy"])
    energy_delta = F.when(_is_counter_reset(), energy).otherwise(
        energy - previous_energy
    )
    monthly_df = (
        with_previous(counters_df, meter_keys, ["energy"])
        .groupBy(*meter_keys, F.trunc(day(), "month").alias("month_start"))
        .agg(
            F.round(F.sum(F.coalesce(energy_delta, F.lit(0.0))), TIE_DECIMALS).alias(
                "kwh"
            )
        )
    )

    # Compute totals separately: a sum in this window would stop Spark applying the rank filter
    # before the shuffle.
    month_keys = ["home_id", "month_start"]
    rank_window = Window.partitionBy(*month_keys).orderBy(F.desc("kwh"), "device_id")
    top_meters_df = monthly_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    home_totals_df = monthly_df.groupBy(*month_keys).agg(
        F.round(F.sum("kwh"), TIE_DECIMALS).alias("home_kwh")
    )
    share = F.try_divide("kwh", "home_kwh").alias("share")
    return top_meters_df.join(home_totals_df, month_keys).select(
        *month_keys, "place", "device_id", "kwh", share
    )


def peak_demand_by_home(electricity: DataFrame) -> DataFrame:
    """Find each home's daily peak 15-minute demand and the meter that contributed most to it.

    A meter's load is the mean of its finite readings in a clock-aligned 15-minute interval, and the
    home's load is the sum over the meters that reported. Ties are broken by earliest interval and
    lowest ``device_id``.
    """

    def argmax_power(tie_breaker: str, *columns: str) -> Column:
        return F.min(F.struct(-F.round("power", TIE_DECIMALS), tie_breaker, *columns))

    meter_keys = ["home_id", "device_id"]
    demand_df = (
        mean_power(
            filter_valid_power(electricity, *meter_keys), meter_keys, 15 * MINUTE
        )
        .groupBy("home_id", "timestamp")
        .agg(
            F.sum("power").alias("power"),
            argmax_power("device_id").device_id.alias("top"),
        )
    )
    peak = argmax_power("timestamp", "power", "top")
    return demand_df.groupBy("home_id", day()).agg(
        peak["timestamp"].alias("peak_start"),
        peak["power"].alias("peak_power"),
        peak["top"].alias("top_device_id"),
        F.count("*").cast("int").alias("quarters"),
        F.avg("power").alias("mean_power"),
    )
