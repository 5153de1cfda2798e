"""Entry points that run each analysis on a configured lake or a directory of Parquet exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.plans import (
    air,
    automations,
    correlation,
    daily,
    devices,
    distributions,
    energy,
    estimates,
    mesh,
    quality,
    rooms,
    trends,
    wearables,
)
from hearthwatt.sources.catalog import BATTERY_TABLES, MESSAGE_TABLES
from hearthwatt.sources.lake import LakeSource, read_sources


def power_by_area_and_local_date(
    spark: SparkSession, data: LakeSource, zone: str = "Europe/Paris"
) -> DataFrame:
    """Compute daily power statistics per area, using local dates in ``zone``."""
    return daily.power_by_area_and_date(
        **read_sources(spark, data, "electricity"), zone=zone
    )


def power_by_area_and_period(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute exact weekly, monthly and all-time power statistics."""
    return distributions.power_by_area_and_period(
        **read_sources(spark, data, "electricity")
    )


def power_trailing_week_quantiles(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute power quantiles per area over a trailing seven-day window."""
    return distributions.power_trailing_quantiles(
        **read_sources(spark, data, "electricity")
    )


def power_profile_by_weekday_hour(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute each room's load profile by weekday and hour."""
    return distributions.power_profile_by_weekday_hour(
        **read_sources(spark, data, "electricity")
    )


def power_by_activity_level(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize power by area and resident activity level."""
    tables = read_sources(spark, data, "electricity", "activity")
    return distributions.power_by_activity_level(**tables)


def power_by_load_kind_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize daily power by appliance type."""
    tables = read_sources(spark, data, "electricity", "zigbee_devices")
    return distributions.power_by_load_kind_and_date(**tables)


def standby_power_by_home(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compare standby power across homes."""
    return distributions.standby_power_by_home(
        **read_sources(spark, data, "electricity")
    )


def energy_by_meter_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute daily energy and time-weighted power per meter."""
    return energy.energy_by_meter_and_date(**read_sources(spark, data, "electricity"))


def grid_exchange_by_home_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute each home's daily grid import, export and share of self-generated solar power."""
    return energy.grid_exchange_by_home_and_date(
        **read_sources(spark, data, "electricity")
    )


def meter_reconciliation(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Reconcile each meter's energy counter against its power readings."""
    return energy.meter_reconciliation(**read_sources(spark, data, "electricity"))


def appliance_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find the intervals during which each appliance was running."""
    return energy.appliance_runs(**read_sources(spark, data, "electricity"))


def counter_energy_top_meters(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the top three meters by energy per home and month."""
    return energy.counter_energy_top_meters(**read_sources(spark, data, "electricity"))


def peak_demand_by_home(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute peak 15-minute demand per home and day."""
    return energy.peak_demand_by_home(**read_sources(spark, data, "electricity"))


def power_minute_grid(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Resample each meter's readings to one-minute intervals."""
    return trends.power_minute_grid(**read_sources(spark, data, "electricity"))


def power_smoothed(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Smooth each meter's readings with a 30-minute half-life."""
    return trends.power_smoothed(**read_sources(spark, data, "electricity"))


def unusual_power_days(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Measure how far each room's daily power deviates from its recent baseline."""
    return trends.unusual_power_days(**read_sources(spark, data, "electricity"))


def power_level_shifts(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find the date of the strongest change point in each meter's power."""
    return trends.power_level_shifts(**read_sources(spark, data, "electricity"))


def power_activity_correlation(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Correlate each room's power with resident activity."""
    tables = read_sources(spark, data, "electricity", "activity")
    return correlation.power_activity_correlation(**tables)


def power_activity_lags(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Measure whether each home's power leads or lags resident activity."""
    return correlation.power_activity_lags(
        **read_sources(spark, data, "electricity", "activity")
    )


def area_power_correlation(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Correlate power between rooms in the same home."""
    return correlation.area_power_correlation(
        **read_sources(spark, data, "electricity")
    )


def activity_by_user_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute daily activity metrics per user."""
    return wearables.activity_by_user_and_date(**read_sources(spark, data, "activity"))


def sleep_sessions(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find each user's sleep sessions, including naps."""
    return wearables.sleep_sessions(**read_sources(spark, data, "activity"))


def power_during_sleep(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize power consumption while a resident is asleep."""
    return wearables.power_during_sleep(
        **read_sources(spark, data, "electricity", "activity")
    )


def power_by_room_temperature(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize each room's power by its last known temperature."""
    tables = read_sources(spark, data, "electricity", "temperature_and_humidity")
    return rooms.power_by_room_temperature(**tables)


def energy_in_vacant_rooms(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Break down each room's energy consumption by occupancy state."""
    return rooms.energy_in_vacant_rooms(
        **read_sources(spark, data, "electricity", "presence")
    )


def lights_on_in_vacant_rooms(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute how long lights were on, in total and while the room was vacant."""
    return rooms.lights_on_in_vacant_rooms(
        **read_sources(spark, data, "smart_bulbs", "presence")
    )


def contact_open_intervals(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find the intervals during which each door or window was open."""
    tables = read_sources(spark, data, "contact_sensors", "temperature_and_humidity")
    return rooms.contact_open_intervals(**tables)


def button_to_light_delay(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute bulb response counts and latency per button."""
    return rooms.button_to_light_delay(
        **read_sources(spark, data, "buttons", "smart_bulbs")
    )


def co2_exposure(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute peak eight-hour CO2 exposure per sensor and day."""
    return air.co2_exposure(**read_sources(spark, data, "air_quality"))


def ventilation_rates(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate air changes per hour from each period of steady CO2 decay."""
    return air.ventilation_rates(**read_sources(spark, data, "air_quality"))


def room_transitions(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize resident transitions between rooms."""
    return rooms.room_transitions(**read_sources(spark, data, "motion_sensor"))


def device_capabilities(spark: SparkSession, data: LakeSource) -> DataFrame:
    """List the measurements and settings that devices advertise."""
    return devices.device_capabilities(**read_sources(spark, data, "zigbee_devices"))


def reboots_by_firmware(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the reboot rate per firmware version."""
    return devices.reboots_by_firmware(**read_sources(spark, data, "iot_device_uptime"))


def reboot_groups(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find groups of devices that repeatedly reboot together."""
    return devices.reboot_groups(**read_sources(spark, data, "iot_device_uptime"))


def silent_devices(
    spark: SparkSession, data: LakeSource, as_of: datetime = datetime(2024, 4, 3)
) -> DataFrame:
    """Find registered devices with no messages in the 24 hours before ``as_of``."""
    messages = read_sources(spark, data, *MESSAGE_TABLES)
    registry = read_sources(spark, data, "zigbee_devices")
    return devices.silent_devices(messages, **registry, as_of=as_of)


def battery_forecast(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate the drain rate and days remaining for each battery-powered sensor."""
    return devices.battery_forecast(read_sources(spark, data, *BATTERY_TABLES).values())


def mesh_routes(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Resolve each device's mesh route to its hub."""
    return mesh.mesh_routes(**read_sources(spark, data, "zigbee_devices"))


def mesh_router_load(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Count the devices that depend on each mesh router."""
    return mesh.mesh_router_load(**read_sources(spark, data, "zigbee_devices"))


def arrival_delay_by_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize daily ingestion delay for the electricity and activity tables."""
    return quality.arrival_delay_by_date(
        **read_sources(spark, data, "electricity", "activity")
    )


def late_row_restatements(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compare daily power statistics before and after including late-arriving rows."""
    return quality.late_row_restatements(**read_sources(spark, data, "electricity"))


def minute_coverage_by_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Count the minutes covered by electricity and activity data per home and day."""
    return quality.minute_coverage_by_date(
        **read_sources(spark, data, "electricity", "activity")
    )


def home_outages(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find whole-home outages and count the messages buffered during each."""
    return quality.home_outages(read_sources(spark, data, *MESSAGE_TABLES).values())


def area_spellings(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find spelling variants of area names that the daily table treats as distinct."""
    return quality.area_spellings(**read_sources(spark, data, "electricity"))


def stuck_sensors(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find temperature sensors that reported a constant value for hours."""
    return quality.stuck_sensors(
        **read_sources(spark, data, "temperature_and_humidity")
    )


def approx_power_by_area_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute daily power statistics in a single pass, using approximate quantiles."""
    return estimates.approx_power_by_area_and_date(
        **read_sources(spark, data, "electricity")
    )


def approx_active_devices(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate the number of daily and weekly active devices and homes."""
    return estimates.active_devices(read_sources(spark, data, *MESSAGE_TABLES).values())


def approx_chatty_devices(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate which devices send the most messages to the collector."""
    return estimates.chatty_devices(read_sources(spark, data, *MESSAGE_TABLES).values())


def raw_column_profile(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute null, NaN and approximate distinct counts for each source column."""
    tables = read_sources(spark, data, *MESSAGE_TABLES, "zigbee_devices", "activity")
    return estimates.column_profile(tables)


def lighting_rules(
    spark: SparkSession, data: LakeSource, min_slots: int = 10
) -> DataFrame:
    """Suggest automations from events that co-occur with a home's lights reporting on or off."""
    tables = read_sources(
        spark, data, "motion_sensor", "contact_sensors", "buttons", "smart_bulbs"
    )
    return automations.lighting_rules(**tables, min_slots=min_slots)
