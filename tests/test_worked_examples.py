"""Test analyses on small datasets with hand-computed results, focusing on ties and boundaries."""

import json
import math

from hearthwatt.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from hearthwatt.plans import (
    air,
    automations,
    correlation,
    devices,
    distributions,
    energy,
    quality,
    rooms,
    trends,
    wearables,
)
from tests.compare import assert_rows
from tests.small_tables import JAN_1, JAN_3, at, source

NOON = at("12:00")


def make_message(minutes: float, **values) -> dict:
    """Build a message timestamped `minutes` after noon, defaulting to device 1 in the hall."""
    timestamp = NOON + minutes * MINUTE
    return {
        "timestamp": timestamp,
        "home_id": 1,
        "device_id": 1,
        "area": "hall",
        **values,
    }


def test_ventilation_rate_when_excess_co2_halves_every_half_hour(spark):
    readings = [make_message(30 * n, co2=420 + 1600 // 2**n) for n in range(5)]
    result_df = air.ventilation_rates(
        source(spark, "air_quality", [*readings, make_message(150, co2=900)])
    )
    assert_rows(
        result_df.select("steps", "air_changes_per_hour"), [(4, 2 * math.log(2))]
    )


def test_meter_reconciliation_detects_ten_percent_overcount(spark):
    rows = [make_message(6 * n, power=1000, energy=50 + 0.11 * n) for n in range(11)]
    row_after_gap = make_message(300, power=1000, energy=99)
    result_df = energy.meter_reconciliation(
        source(spark, "electricity", [*rows, row_after_gap])
    )
    assert_rows(result_df, [(1, 0, 1.0, 1.1, 1.0, 1.1)])


def test_solar_power_offsets_consumption_only_in_same_quarter_hour(spark):
    consumption_rows = [make_message(15 * n, power=1000) for n in range(4)]
    solar_rows = [
        make_message(0, device_id=2, power=-3000),
        make_message(15, device_id=2, power=-400),
    ]
    result_df = energy.grid_exchange_by_home_and_date(
        source(spark, "electricity", consumption_rows + solar_rows)
    )
    assert_rows(result_df, [(1, JAN_1, 1.0, 0.85, 0.65, 0.5, 0.35)])


def test_home_outages_include_resolved_and_ongoing(spark):
    offsets_by_home = {
        1: [(0, 0), (30, 30), (40, 90)],
        2: [(n, n) for n in range(0, 181, 30)],
    }
    rows = [
        make_message(
            event_minute, home_id=home_id, received_at=NOON + arrival_minute * MINUTE
        )
        for home_id, offsets in offsets_by_home.items()
        for event_minute, arrival_minute in offsets
    ]
    assert_rows(
        quality.home_outages([source(spark, "buttons", rows)]),
        [(1, at("12:30"), at("13:30"), 3600.0, 1), (1, at("13:30"), None, 5400.0, 0)],
    )


def test_area_spellings_groups_case_whitespace_and_unicode_variants(spark):
    names = ["Küche", "Küche", "küche ", "Ku\N{COMBINING DIAERESIS}che", "Kuche", None]
    result_df = quality.area_spellings(
        source(spark, "electricity", [make_message(0, area=n) for n in names])
    )
    assert_rows(
        result_df, [(name, names.count(name), "Küche", 3) for name in names[1:4]]
    )


def test_stuck_sensor_requires_at_least_ten_readings_and_six_hours(spark):
    runs_by_device = {1: (10, 40), 2: (9, 60), 3: (10, 39.9)}
    rows = [
        make_message(n * interval_minutes, device_id=device_id, temperature=20)
        for device_id, (count, interval_minutes) in runs_by_device.items()
        for n in range(count)
    ]
    result_df = quality.stuck_sensors(
        source(spark, "temperature_and_humidity", rows * 2)
    )
    assert_rows(result_df, [(1, NOON, at("18:00"), 20.0, 10)])


def test_appliance_run_allows_fifteen_minute_gap_and_ends_at_ten_watts(spark):
    rows = [
        make_message(m, power=w)
        for m, w in ((0, 100), (15, 200), (15, 40), (21, 10), (60, 11))
    ]
    assert_rows(
        energy.appliance_runs(source(spark, "electricity", rows)),
        [
            (1, NOON, at("12:21"), 2, 200.0, 45.0),
            (1, at("13:00"), at("13:15"), 1, 11.0, 2.75),
        ],
    )


def test_top_meters_detects_reset_only_below_half_and_breaks_ties_by_lowest_id(spark):
    totals_by_device = {1: (10, 5, 12), 2: (10, 1, 2), 3: (0, 4), 4: (7, 9)}
    rows = [
        make_message(n, device_id=d, energy=e)
        for d, totals in totals_by_device.items()
        for n, e in enumerate(totals)
    ]
    result_df = energy.counter_energy_top_meters(source(spark, "electricity", rows))
    expected = [(1, 3, 4.0, 0.4), (2, 1, 2.0, 0.2), (3, 2, 2.0, 0.2)]
    assert_rows(result_df.select("place", "device_id", "kwh", "share"), expected)


def test_peak_demand_breaks_ties_by_earliest_time(spark):
    loads = [(0, 2, 100), (14, 2, 300), (5, 3, 200), (15, 1, 400), (30, 1, 100)]
    rows = [make_message(m, device_id=device_id, power=w) for m, device_id, w in loads]
    result_df = energy.peak_demand_by_home(source(spark, "electricity", rows))
    assert_rows(result_df, [(1, JAN_1, NOON, 400.0, 2, 3, 300.0)])


def test_sleep_session_allows_thirty_minute_gap_and_requires_sixty_minutes(spark):
    sleep_minutes = [*range(30), *range(59, 89), *range(119, 178)]
    rows = [
        {"USER_ID": 1, "TIMESTAMP": NOON + n * MINUTE, "RAW_KIND": 4 + (n < 7)}
        for n in sleep_minutes
    ]
    result_df = wearables.sleep_sessions(source(spark, "activity", rows))
    assert_rows(result_df, [(1, NOON, at("13:29"), 60, 7, 1)])


def test_device_is_silent_only_after_more_than_one_day(spark):
    devices_df = source(
        spark, "zigbee_devices", [make_message(0, device_id=n) for n in (1, 2, 3)]
    )
    rows = [
        make_message(0),
        make_message(-60, device_id=2),
        make_message(1441, device_id=3),
    ]
    messages_by_table = {
        name: source(spark, name, rows) for name in ("presence", "buttons")
    }
    assert_rows(
        devices.silent_devices(messages_by_table, devices_df, NOON + DAY),
        [(2, NOON - HOUR, "buttons", 25.0, NOON), (3, None, None, None, NOON)],
    )


def test_device_capabilities_tolerates_duplicate_keys_in_ignored_fields(spark):
    # Synthetic data: the last three entries are not objects with a string "property" field.
    entries = [
        '{"property": "power", "unit": "W", "note": 1, "note": 2}',
        '{"property": "state", "unit": 5}',
        '{"property": 7}, 8',
        json.dumps('{"property": "quoted"}'),
    ]
    definition = (
        f'{{"description": "a", "description": "b", "exposes": [{", ".join(entries)}]}}'
    )
    devices_df = source(
        spark, "zigbee_devices", [make_message(0, definition=definition, model="m")]
    )
    assert_rows(
        devices.device_capabilities(devices_df),
        [("power", "W", 1, 1), ("state", None, 1, 1)],
    )


def test_button_to_light_delay_matches_zero_to_five_seconds_inclusive(spark):
    button_rows = [make_message(n, gesture="single") for n in range(3)] + [
        make_message(3, gesture="release")
    ]
    delays = (0 * SECOND, 5 * SECOND, 5 * SECOND + MICROSECOND, SECOND)
    bulb_rows = [
        make_message(0) | {"timestamp": NOON + n * MINUTE + delay}
        for n, delay in enumerate(delays)
    ]
    result_df = rooms.button_to_light_delay(
        source(spark, "buttons", button_rows), source(spark, "smart_bulbs", bulb_rows)
    )
    assert_rows(result_df, [(1, 3, 2, 5000.0, 5000.0)])


def test_room_transitions_allow_at_most_ten_minutes_and_break_ties_by_name(spark):
    visits = [(0, "b"), (0, "a"), (10, "a"), (12, "c"), (22.1, "a")]
    motion_rows = [make_message(m, area=area, occupancy=True) for m, area in visits]
    assert_rows(
        rooms.room_transitions(source(spark, "motion_sensor", motion_rows)).drop(
            "home_id"
        ),
        [("a", "b", 1, 0.0, 0.5), ("b", "a", 1, 600.0, 1.0), ("a", "c", 1, 120.0, 0.5)],
    )


def test_co2_exposure_window_excludes_reading_exactly_eight_hours_old(spark):
    rows = [make_message(30 * n, co2=1000 if n else 200) for n in range(18)]
    result_df = air.co2_exposure(source(spark, "air_quality", rows))
    assert_rows(result_df, [(1, JAN_1, 18, 0, 1000.0, at("20:00"))])


def test_power_level_shifts_break_ties_by_earliest_date(spark):
    rows = [make_message(1440 * n, power=w) for n, w in enumerate((0, 0, 6, 0, 0))]
    result_df = trends.power_level_shifts(source(spark, "electricity", rows))
    assert_rows(result_df, [(1, 5, JAN_3, 0.0, 2.0)])


def test_trailing_quantile_window_spans_seven_calendar_days(spark):
    rows = [make_message(1440 * n, power=n) for n in (0, 6, 7)]
    result_df = distributions.power_trailing_quantiles(
        source(spark, "electricity", rows)
    )
    expected = [(1, 0.0, 0.0), (2, 0.0, 6.0), (2, 6.0, 7.0)]
    assert_rows(result_df.select("days_with_data", "p05", "p50"), expected)


def test_rank_correlation_is_one_when_power_is_activity_squared(spark):
    power_rows = [make_message(n, power=(n % 3) ** 2) for n in range(30)]
    activity_rows = [
        {"HOME_ID": 1, "TIMESTAMP": NOON + n * MINUTE, "RAW_INTENSITY": n % 3}
        for n in range(30)
    ]
    result_df = correlation.power_activity_correlation(
        source(spark, "electricity", power_rows),
        source(spark, "activity", activity_rows),
    )
    assert_rows(result_df, [(1, "hall", 30, math.sqrt(12 / 13), 1.0)])


def test_lighting_rules_with_one_and_two_event_antecedents(spark):
    def make_events_df(table: str, slot_indices: range, **values):
        return source(
            spark, table, [make_message(5 * n + 4, **values) for n in slot_indices] * 2
        )

    result_df = automations.lighting_rules(
        make_events_df("motion_sensor", range(40), occupancy=True),
        make_events_df("contact_sensors", range(9), contact=False),
        make_events_df("buttons", range(20), gesture="hold"),
        make_events_df("smart_bulbs", range(10), state=" On"),
    )
    antecedents = ("press:hall", "motion:hall|press:hall")
    assert_rows(
        result_df,
        [(1, antecedent, "on:hall", 10, 0.5, 2.0) for antecedent in antecedents],
    )
