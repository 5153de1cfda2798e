"""Test that analyses scale on a cluster: efficient query plans and no task skew from hot keys."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MINUTE, SECOND, timestamp_ntz_lit
from hearthwatt.operators import sizing
from hearthwatt.operators.coincidence import find_coincidence_links
from hearthwatt.operators.quantiles import describe
from hearthwatt.plans import daily, energy, rooms, steps, trends
from hearthwatt.plans import queries as plan_queries
from hearthwatt.plans.overloads import OverloadRule, build_hourly_episodes
from hearthwatt.registry import discover_queries
from tests.compare import assert_rows, collect_rows
from tests.small_tables import at

ANALYSIS_QUERIES = discover_queries(plan_queries, steps)
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Limit \d|ExistingRDD"
)
ROWS, TASKS = 120_000, 16


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plans_avoid_cross_joins_limits_and_python_execution(
    spark, empty, capsys, name
):
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        get_query_plan(ANALYSIS_QUERIES[name](spark, empty), capsys)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, capsys):
    plan = get_query_plan(steps.full_join_minute(spark, sample), capsys)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "timestamp:timestamp_ntz,power:double",
        "TIMESTAMP:timestamp_ntz,RAW_INTENSITY:int",
    }
    plan = get_query_plan(
        plan_queries.approx_power_by_area_and_date(spark, sample), capsys
    )
    assert re.search(r"PushedFilters: \[.*LessThan\(power,Infinity\)", plan)


def test_daily_table_scans_source_once(spark, sample, capsys):
    daily_df = steps.power_quantiles(spark, sample)
    daily_df.collect()
    final_plan, _ = get_query_plan(daily_df, capsys).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"), [("full_join_minute", 1), ("energy_in_vacant_rooms", 5)]
)
def test_plan_has_expected_shuffle_count(spark, sample, capsys, name, shuffles):
    assert (
        get_query_plan(ANALYSIS_QUERIES[name](spark, sample), capsys).count("Exchange ")
        == shuffles
    )


@pytest.fixture
def like_a_cluster(spark):
    """Return a session with reduced size thresholds so small inputs get cluster-scale plans."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": TASKS,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "100k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "400k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def one_busy_meter(like_a_cluster) -> DataFrame:
    """Return two weeks of readings with distinct values, all from one meter, room and home."""
    row_id = F.col("id")
    return like_a_cluster.range(ROWS, numPartitions=4).select(
        (timestamp_ntz_lit(at("00:00")) + F.lit(10 * SECOND) * row_id).alias(
            "timestamp"
        ),
        F.lit("plant room").alias("area"),
        *(F.when(row_id >= 0, 7).alias(name) for name in ("home_id", "device_id")),
        *((F.rand(1) * 2500).alias(name) for name in ("power", "energy")),
        (F.rand(2) * 30).alias("temperature"),
        (F.rand(3) < 0.5).alias("occupied"),
    )


def iter_shuffle_read_bytes(node) -> Iterator[list[int]]:
    """Yield the bytes read per task for each shuffle in an executed plan."""
    if node.nodeName() == "AQEShuffleRead":
        partition_specs = node.partitionSpecs()
        sizes = [
            partition_specs.apply(n).dataSize() for n in range(partition_specs.size())
        ]
        yield [size if isinstance(size, int) else size.get() for size in sizes]
        node = node.child()
    elif node.nodeName() == "ShuffleQueryStage":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_read_bytes(node.plan())
    for n in range(node.children().size()):
        yield from iter_shuffle_read_bytes(node.children().apply(n))


def measure_max_task_shuffle_share(df: DataFrame) -> float:
    """Execute ``df`` and return the largest per-task read as a fraction of the largest shuffle."""
    df.collect()
    shuffle_bytes = list(
        iter_shuffle_read_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
    )
    return max(map(max, shuffle_bytes)) / max(map(sum, shuffle_bytes))


@pytest.mark.parametrize(
    "analysis",
    [
        daily.power_by_area_and_date,
        energy.energy_by_meter_and_date,
        energy.appliance_runs,
        energy.counter_energy_top_meters,
        trends.power_smoothed,
        pytest.param(
            lambda df: rooms.power_by_room_temperature(df, df, MINUTE), id="asof"
        ),
        pytest.param(lambda df: rooms.energy_in_vacant_rooms(df, df), id="states"),
        pytest.param(
            lambda df: build_hourly_episodes(df, OverloadRule()), id="overloads"
        ),
    ],
)
def test_hot_key_does_not_cause_skew(one_busy_meter, analysis):
    assert measure_max_task_shuffle_share(analysis(one_busy_meter)) < 2.5 / TASKS


def test_quantiles_of_nearly_equal_values_do_not_cause_skew(one_busy_meter):
    near_constant_df = one_busy_meter.withColumn("power", 230 + F.col("power") / 1e7)
    medians_df = describe(
        near_constant_df, ["device_id"], "power", {"p50": 0.5}, crowd=1000
    )
    assert measure_max_task_shuffle_share(medians_df) < 2.5 / TASKS


def test_reboot_loop_overlapping_mass_restart_does_not_cause_skew(like_a_cluster):
    def create_restarts(count: int, member: Column, seconds: Column) -> DataFrame:
        timestamp = timestamp_ntz_lit(at("00:00")) + F.lit(SECOND) * seconds
        df = like_a_cluster.range(count).select(F.lit(7), member, timestamp)
        return df.toDF("home_id", "member", "timestamp")

    row_id = F.col("id")
    loop_df = create_restarts(20_000, row_id % 2, row_id * 35)
    burst_df = create_restarts(600, row_id + 2, F.lit(700))
    links_df = find_coincidence_links(loop_df.union(burst_df), ["home_id"], MINUTE)
    assert measure_max_task_shuffle_share(links_df) < 2.5 / TASKS


@pytest.fixture
def meter_files(like_a_cluster, tmp_path, monkeypatch):
    """Return a function that reads the first ``count`` of four equally sized files.

    Each file yields about ``TASKS`` tasks or two per core, whichever is greater.
    """
    row_id = F.col("id")
    # Every third row is a duplicate of the same message.
    seconds = F.when(row_id % 3 == 0, 0).otherwise(row_id * 40)
    like_a_cluster.range(ROWS, numPartitions=4).select(
        (timestamp_ntz_lit(at("00:00")) + F.lit(SECOND) * seconds).alias("timestamp"),
        F.lit(7).alias("device_id"),
        (F.rand(1) * 2500).alias("power"),
    ).write.parquet(str(tmp_path / "meter"))
    files = sorted((tmp_path / "meter").glob("*.parquet"))
    tasks_per_file = max(TASKS, 2 * like_a_cluster.sparkContext.defaultParallelism)
    monkeypatch.setattr(sizing, "TASK_BYTES", files[0].stat().st_size // tasks_per_file)
    like_a_cluster.conf.set("spark.sql.shuffle.partitions", 2)
    like_a_cluster.conf.set("spark.sql.files.minPartitionNum", len(files))
    return lambda count: like_a_cluster.read.parquet(*map(str, files[:count]))


def test_minute_grid_parallelism_scales_with_input_size(meter_files):
    def measure_max_task_bytes(file_count: int) -> int:
        unique_df = meter_files(file_count).where(
            F.col("timestamp") > timestamp_ntz_lit(at("00:00"))
        )
        grid_df = trends.power_minute_grid(unique_df)
        grid_df.collect()
        return max(
            map(
                max,
                iter_shuffle_read_bytes(
                    grid_df._jdf.queryExecution().executedPlan().executedPlan()
                ),
            )
        )

    assert measure_max_task_bytes(4) < 2.5 * measure_max_task_bytes(1)


def test_duplicate_messages_in_large_input_do_not_cause_skew(meter_files):
    assert (
        measure_max_task_shuffle_share(trends.power_minute_grid(meter_files(4)))
        < 2.5 / TASKS
    )


@pytest.mark.parametrize(
    "name",
    [
        "power_minute_grid",
        "power_smoothed",
        "energy_by_meter_and_date",
        "room_transitions",
    ],
)
def test_large_input_plan_returns_same_rows(spark, awkward, monkeypatch, name):
    expected = collect_rows(ANALYSIS_QUERIES[name](spark, awkward))
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    monkeypatch.setattr(sizing, "MAX_TASKS", TASKS)
    assert_rows(ANALYSIS_QUERIES[name](spark, awkward), expected)


def test_shuffle_share_metric_detects_skew(one_busy_meter):
    assert measure_max_task_shuffle_share(one_busy_meter.repartition("device_id")) > 0.9
