"""Test models against reference solutions, holdout data and synthetic ground truth."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY, HOUR, MINUTE, SECOND, timestamp_ntz_lit
from hearthwatt.models import queries
from hearthwatt.models.appliances import appliance_classifier
from hearthwatt.models.disaggregation import load_disaggregation
from hearthwatt.models.forecast import power_forecast
from hearthwatt.models.load_shapes import load_shape_clusters
from hearthwatt.models.occupancy import occupancy_classifier
from hearthwatt.models.queries import DEFAULT_CUTOFF as CUTOFF
from hearthwatt.models.routines import routine_anomaly_scores
from hearthwatt.models.sleep import sleep_classifier
from hearthwatt.plans.energy import energy_by_meter_and_date
from hearthwatt.plans.readings import filter_plausible_power
from hearthwatt.sources.lake import read_sources
from tests.compare import query_duckdb, assert_rows, collect_rows
from tests.small_tables import JAN_1, at, reading, source


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def overwrite_holdout_values(df: DataFrame, column: str, value) -> DataFrame:
    is_holdout = F.col("timestamp") >= timestamp_ntz_lit(CUTOFF)
    return df.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def macro_recall(labels: pd.Series, predictions: pd.Series) -> float:
    return (labels == predictions).groupby(labels).mean().mean()


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_ridge_fit_matches_numpy_least_squares_per_group(spark, request, data):
    data_dir = request.getfixturevalue(data)
    samples_by_room = defaultdict(list)
    sql = """SELECT home_id, area, hour(m) * 60 + minute(m), x, y
             FROM (SELECT home_id, area, date_trunc('minute', "timestamp") AS m, avg(power) AS y
                   FROM electricity WHERE isfinite(power) GROUP BY ALL)
             JOIN (SELECT home_id, date_trunc('minute', "timestamp") AS m, avg(raw_intensity) AS x
                   FROM activity WHERE raw_intensity >= 0 GROUP BY ALL) USING (home_id, m)"""
    for home, area, minute, x, y in query_duckdb(data_dir, sql):
        angle = math.tau * minute / 1440
        samples_by_room[home, area].append((1, x, math.sin(angle), math.cos(angle), y))
    expected = []
    for room, samples in samples_by_room.items():
        if len(samples) >= 30:
            features = np.array(samples)[:, :4]
            y = np.array(samples)[:, 4]
            coefs, *_ = np.linalg.lstsq(
                np.vstack([features, np.eye(4)[1:]]), np.append(y, [0] * 3)
            )
            expected.append(
                (*room, len(y), *coefs, math.sqrt(np.mean((features @ coefs - y) ** 2)))
            )
    assert expected
    assert_rows(queries.power_from_activity_fit(spark, data_dir), expected)


def test_forecast_outperforms_mean_and_median_baselines(spark, large_sample):
    sql = f"""SELECT device_id, avg(y), median(y)
              FROM (SELECT device_id, avg(power) AS y FROM electricity
                    WHERE isfinite(power)
                      AND "timestamp" >= '2020-01-01' AND "timestamp" < '{CUTOFF}'
                    GROUP BY device_id, date_trunc('hour', "timestamp"))
              WHERE device_id IS NOT NULL GROUP BY 1"""
    baselines = pd.DataFrame(
        query_duckdb(large_sample, sql), columns=["device_id", "mean", "median"]
    )
    result = to_pandas(queries.power_forecast(spark, large_sample)).merge(baselines)
    assert len(result) == 48 * len(baselines)
    predictions = result[["forecast_power", "mean", "median"]]
    mae = predictions.sub(result.actual_power, axis=0).abs().mean()
    assert mae["forecast_power"] < 0.8 * min(mae["mean"], mae["median"])


def test_forecast_is_finite_and_has_no_holdout_leakage(spark, awkward):
    [electricity_df] = read_sources(spark, awkward, "electricity").values()
    forecast = collect_rows(power_forecast(electricity_df, CUTOFF).drop("actual_power"))
    assert all(math.isfinite(power) for *_, power in forecast)
    perturbed_df = overwrite_holdout_values(electricity_df, "power", 1e6)
    assert_rows(power_forecast(perturbed_df, CUTOFF).drop("actual_power"), forecast)


def test_forecast_from_single_reading(spark):
    rows = [reading(at("08:10"), None, 40), reading(CUTOFF + 70 * MINUTE, None, 3)]
    rows.append(reading(CUTOFF, None, 9, device_id=2))
    assert_rows(
        power_forecast(source(spark, "electricity", rows), CUTOFF, hours=2),
        [(1, CUTOFF, 40.0, None), (1, CUTOFF + HOUR, 40.0, 3.0)],
    )


def test_load_shape_clusters_are_compact_and_deterministic(spark, sample):
    sql = """SELECT device_id, d, list(y ORDER BY h)
             FROM (SELECT device_id, "timestamp"::DATE AS d, hour("timestamp") AS h,
                          avg(abs(power)) AS y
                   FROM electricity WHERE isfinite(power) AND device_id IS NOT NULL GROUP BY ALL)
             GROUP BY ALL HAVING count(h) = 24 AND sum(y) > 0 ORDER BY 1, 2"""
    daily_curves = query_duckdb(sample, sql)
    [electricity_df] = read_sources(spark, sample, "electricity").values()
    result = sorted(collect_rows(load_shape_clusters(electricity_df)))
    assert [row[:2] for row in result] == [day[:2] for day in daily_curves]

    shapes = np.array([np.array(curve) / sum(curve) for *_, curve in daily_curves])
    cluster_ids, distances = (np.array([row[n] for row in result]) for n in (2, 3))
    centroids = np.array([shapes[cluster_ids == n].mean(axis=0) for n in range(6)])
    distance_matrix = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(shapes)), cluster_ids], abs=1e-9
    )
    assert (distance_matrix.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert (distances**2).sum() < 0.7 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    assert_rows(load_shape_clusters(electricity_df.repartition(7)), result)


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    rows = [
        reading(at("00:30") + hour * HOUR, None, power, device_id=device)
        for device, power, hours in ((1, 5, 24), (2, -80, 24), (3, 0, 24), (4, 5, 23))
        for hour in range(hours)
    ]
    dirty_rows = [
        reading(at("23:30"), None, power, device_id=4)
        for power in (None, math.nan, math.inf)
    ]
    dirty_rows += [
        reading(None, None, 9),
        *(row | {"device_id": None} for row in rows),
        *rows[:5],
    ]
    result = load_shape_clusters(source(spark, "electricity", rows + dirty_rows))
    assert_rows(result, [(1, JAN_1, 0, 0.0), (2, JAN_1, 0, 0.0)])


def test_sleep_classifier_has_high_recall_without_label_leakage(spark, sample):
    [activity_df] = read_sources(spark, sample, "activity").values()
    result = sleep_classifier(activity_df, CUTOFF)
    scored = to_pandas(result)
    assert macro_recall(scored.labelled_asleep, scored.predicted_asleep) > 0.95
    masked_result = sleep_classifier(
        overwrite_holdout_values(activity_df, "RAW_KIND", 1), CUTOFF
    )
    assert_rows(
        masked_result.drop("labelled_asleep"),
        collect_rows(result.drop("labelled_asleep")),
    )


def test_sleep_classifier_scores_every_minute_of_dirty_data(spark, awkward):
    sql = f"""SELECT USER_ID, date_trunc('minute', "TIMESTAMP"),
                     bool_or(RAW_KIND IN (4, 5)) FILTER (RAW_KIND IN (1, 2, 4, 5)), true
              FROM activity WHERE USER_ID IS NOT NULL AND "TIMESTAMP" >= '{CUTOFF}' GROUP BY 1, 2"""
    in_range = F.col("sleep_probability").between(0, 1)
    result = queries.sleep_classifier(spark, awkward)
    assert_rows(
        result.select("user_id", "minute", "labelled_asleep", in_range),
        query_duckdb(awkward, sql),
    )


def test_sleep_classifier_handles_empty_training_set(spark):
    activity_df = source(spark, "activity", [{"USER_ID": 1, "TIMESTAMP": CUTOFF}])
    assert_rows(sleep_classifier(activity_df, CUTOFF), [(1, CUTOFF, None, 0.5, True)])


def test_occupancy_classifier_has_high_recall_without_data_leakage(spark, sample):
    tables = read_sources(
        spark, sample, "presence", "motion_sensor", "smart_bulbs", "electricity"
    )
    result = occupancy_classifier(**tables, cutoff=CUTOFF)
    scored = to_pandas(result)
    assert macro_recall(scored.occupied, scored.predicted_occupied) > 0.8

    up_to_median = F.col("timestamp") <= timestamp_ntz_lit(
        scored.timestamp.median().to_pydatetime()
    )
    truncated_tables = {name: df.where(up_to_median) for name, df in tables.items()}
    flipped_label = ~F.col("occupied")
    truncated_tables["presence"] = overwrite_holdout_values(
        truncated_tables["presence"], "occupied", flipped_label
    )
    truncated_result = occupancy_classifier(**truncated_tables, cutoff=CUTOFF)
    assert_rows(
        truncated_result.drop("occupied"),
        collect_rows(result.where(up_to_median).drop("occupied")),
    )


def test_occupancy_classifier_scores_every_report_in_dirty_data(spark, awkward):
    sql = f"""SELECT home_id, area, "timestamp", bool_or(occupied), true FROM presence
              WHERE home_id IS NOT NULL AND area IS NOT NULL AND occupied IS NOT NULL
                AND "timestamp" >= '{CUTOFF}' GROUP BY 1, 2, 3"""
    in_range = F.col("occupied_probability").between(0, 1)
    result = queries.occupancy_classifier(spark, awkward)
    assert_rows(
        result.select(*result.columns[:4], in_range), query_duckdb(awkward, sql)
    )


def test_appliance_classifier_has_high_leave_one_out_accuracy(spark, large_sample):
    labelled = to_pandas(queries.appliance_classifier(spark, large_sample)).dropna()
    assert len(labelled) >= 50
    assert (labelled.labelled_kind == labelled.predicted_kind).mean() > 0.8


def test_appliance_classifier_uses_other_meters_labels_on_dirty_data(spark, awkward):
    sql = """SELECT device_id, kind
             FROM (SELECT DISTINCT device_id FROM electricity
                   WHERE isfinite(power) AND "timestamp" IS NOT NULL AND device_id IS NOT NULL)
             LEFT JOIN (SELECT device_id, last(load_kind ORDER BY "timestamp", load_kind) AS kind
                        FROM zigbee_devices WHERE load_kind IS NOT NULL AND "timestamp" IS NOT NULL
                        GROUP BY 1) USING (device_id)"""
    labels = dict(query_duckdb(awkward, sql))
    result = collect_rows(queries.appliance_classifier(spark, awkward))
    assert sorted(row[:2] for row in result) == sorted(labels.items())
    for device, _, predicted in result:
        assert predicted in {
            kind for other, kind in labels.items() if other != device
        } - {None}


@pytest.mark.parametrize(
    ("labels", "predictions"),
    [
        ([None, None, None, None], [None, None, None, None]),
        (["lamp", None, None, None], [None, "lamp", "lamp", "lamp"]),
        (["lamp", None, "oven", None], ["oven", "lamp", "lamp", "oven"]),
        (["lamp", "lamp", "oven", "lamp"], ["lamp", "lamp", "lamp", "oven"]),
        (["lamp", "lamp", "oven", "oven"], ["lamp", "lamp", "oven", "oven"]),
    ],
)
def test_appliance_classifier_excludes_meters_own_label(spark, labels, predictions):
    readings = [
        reading(at("12:00"), None, w, device_id=n)
        for n, w in enumerate([8, 8, 2500, 2500])
    ]
    listings = [
        {"device_id": n, "timestamp": at("00:00"), "load_kind": kind}
        for n, kind in enumerate(labels)
    ]
    result = appliance_classifier(
        source(spark, "electricity", readings),
        source(spark, "zigbee_devices", listings),
    )
    assert_rows(result, zip(range(4), labels, predictions, strict=True))


def test_disaggregation_recovers_synthetic_appliances(spark):
    rng = random.Random(1)
    rows = []
    expected_kwh = defaultdict(float)
    for minute in range(1440):
        power_by_appliance = {
            "always_on": 50,
            "load_1": 2000 * (minute % 97 < 5),
            "load_2": 700 * (minute % 211 < 60),
            "load_3": 120 * (minute % 45 < 15),
        }
        watts = sum(power_by_appliance.values()) + rng.random()
        rows.append(reading(at("00:00") + minute * MINUTE, None, watts))
        for name, power in power_by_appliance.items():
            expected_kwh[name] += power / 60_000
    result = to_pandas(
        load_disaggregation(source(spark, "electricity", rows + rows[:99]))
    )
    detected = result[(result.day == JAN_1) & (result.appliance != "other")].set_index(
        "appliance"
    )
    assert detected.kwh.to_dict() == pytest.approx(expected_kwh, rel=0.03)
    assert sorted(detected.rated_power) == pytest.approx([50, 120, 700, 2000], rel=0.03)


def test_disaggregation_separates_variable_and_fixed_loads_despite_surges(spark):
    rng = random.Random(3)
    rows = []
    expected_kwh = defaultdict(float)
    for minute in range(5 * 1440):
        time = at("00:00") + minute * MINUTE
        power_by_appliance = {
            "always_on": 140,
            "load_1": 2800 * (minute % 311 < 30),
            "load_2": (900 + minute // 83 % 7 * 100) * (minute % 83 < 25),
        }
        watts = sum(power_by_appliance.values()) * rng.gauss(1, 0.01)
        if minute % 83 == 0:
            rows.append(reading(time - 2 * SECOND, None, watts + 450))
        rows.append(reading(time, None, watts))
        for name, power in power_by_appliance.items():
            expected_kwh[name] += power / 60_000
    result = to_pandas(load_disaggregation(source(spark, "electricity", rows)))
    actual_kwh = result[result.appliance != "other"].groupby("appliance").kwh.sum()
    assert actual_kwh.to_dict() == pytest.approx(expected_kwh, rel=0.05)


@pytest.mark.parametrize("count", [8, 14])
def test_disaggregation_detects_many_appliances_including_rarely_used(spark, count):
    rng = random.Random(4)
    rows = []
    expected_kwh = defaultdict(float)
    activations = [
        rank for rank in range(1, count + 1) for _ in range(3 if rank == 2 else 30)
    ]
    rng.shuffle(activations)
    for index, rank in enumerate(activations):
        rated_power = 40 * 1.6 ** (count - rank)
        expected_kwh[f"load_{rank}"] += 4 * rated_power / 60_000
        for minute in range(8):
            watts = 50 + rated_power * (minute < 4) + rng.random()
            rows.append(
                reading(at("00:00") + (8 * index + minute) * MINUTE, None, watts)
            )
    electricity_df = source(spark, "electricity", rows)
    actual_kwh = (
        to_pandas(load_disaggregation(electricity_df)).groupby("appliance").kwh.sum()
    )
    assert actual_kwh.filter(like="load").to_dict() == pytest.approx(
        expected_kwh, rel=0.1
    )
    metered_kwh = to_pandas(energy_by_meter_and_date(electricity_df)).consumed_kwh
    assert actual_kwh.sum() == pytest.approx(metered_kwh.sum())


def test_disaggregated_energy_sums_to_metered_total(spark, awkward):
    [electricity_df] = read_sources(spark, awkward, "electricity").values()
    plausible_df = filter_plausible_power(electricity_df)
    metered_df = energy_by_meter_and_date(plausible_df).select(
        "device_id", "day", "consumed_kwh"
    )
    totals_df = (
        load_disaggregation(electricity_df).groupBy("device_id", "day").sum("kwh")
    )
    assert_rows(totals_df, collect_rows(metered_df.where(F.col("consumed_kwh") > 0)))


def test_routine_scores_flag_absence_but_not_weekends_or_outages(spark):
    rng = random.Random(2)
    away_date = JAN_1 + 9 * DAY
    power_rows = []
    motion_rows = []
    for quarter_hour in range(28 * 96):
        time = at("00:00") + quarter_hour * 15 * MINUTE
        if time.date() == away_date + 7 * DAY and time.hour >= 6:
            continue
        usually_home = time.hour >= (9 if time.weekday() >= 5 else 18) or time.hour == 7
        is_active = usually_home and time.date() != away_date
        power_rows.append(
            reading(time, "hall", (900 if is_active else 60) * rng.uniform(0.8, 1.2))
        )
        motion_rows.append(
            {**power_rows[-1], "occupancy": is_active and rng.random() < 0.8}
        )
    scores = routine_anomaly_scores(
        source(
            spark,
            "electricity",
            [*power_rows, reading(at("12:00"), "hall", 1, home_id=2)],
        ),
        source(spark, "activity", []),
        source(spark, "motion_sensor", motion_rows),
        source(spark, "contact_sensors", []),
    )
    assert_rows(
        scores.where("breaks_routine").select("day", "main_part"),
        [(away_date, "evening")],
    )
    assert_rows(scores.where(F.isnull("score")).select("home_id"), [(2,)])


def test_routine_scores_are_finite_on_dirty_data(spark, awkward):
    scores = to_pandas(queries.routine_anomaly_scores(spark, awkward))
    assert not scores.duplicated(["home_id", "day"]).any()
    assert np.isfinite(scores.score[scores.figures > 0]).all()
