"""Build, check, refresh and query smart-home sensor tables with Spark."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from hearthwatt.jobs import build, date_folders, erasure, repair, upserts
from hearthwatt.jobs.checks import CheckFailed
from hearthwatt.jobs.device_history import DEVICE_HISTORY
from hearthwatt.registry import QUERIES, Query
from hearthwatt.session import build_session
from hearthwatt.sources.catalog import SOURCES, TableKey
from hearthwatt.sources.columns import ColumnError
from hearthwatt.sources.config import ConfigError, LakeConfig
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.tables import StorageError
from hearthwatt.streaming import episodes, live, refresh
from hearthwatt.streaming.runner import start_over

log = logging.getLogger("hearthwatt")

STREAMS = {
    build.DAILY_POWER: refresh.refresh_daily,
    build.MINUTES: refresh.refresh_minute,
    upserts.CURRENT_SAMPLES: live.track_activity,
    DEVICE_HISTORY: live.track_device_history,
    live.UNIQUE_MESSAGES: live.land_unique_messages,
    live.SLIDING_POWER: live.track_sliding_power,
    live.LATEST_READINGS: live.track_latest_readings,
    live.DOOR_THEN_MOTION: live.track_door_then_motion,
    episodes.OVERLOAD_ALERTS: episodes.track_overload_alerts,
    episodes.METER_GAPS: episodes.track_meter_gaps,
    episodes.MOTION_SESSIONS: episodes.track_motion_sessions,
}
TABLES = {key.name: key for key in (*build.TABLE_DEFINITIONS, *STREAMS)}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails or an input is unusable."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (CheckFailed, ColumnError, ConfigError, StorageError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthwatt", description=__doc__)
    parser.add_argument(
        "--config", default="lake.toml", help="storage settings (%(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.strip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        return added

    def table_command(run, tables) -> argparse.ArgumentParser:
        added = command(run)
        names = [key.name for key in tables]
        added.add_argument(
            "tables", nargs="*", choices=names, help="default: daily and minute"
        )
        return added

    def result_command(run) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument(
            "--output", help="write all rows to this new folder, as Parquet"
        )
        added.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
        return added

    table_command(_build, build.TABLE_DEFINITIONS)
    table_command(_check, TABLES.values())

    refreshing = table_command(_refresh, STREAMS)
    refreshing.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running"
    )
    refreshing.add_argument(
        "--start-over", action="store_true", help="read all input again"
    )

    backfill = table_command(_backfill, build.TABLE_DEFINITIONS)
    backfill.add_argument(
        "--first", type=date.fromisoformat, required=True, metavar="DATE"
    )
    backfill.add_argument(
        "--last", type=date.fromisoformat, metavar="DATE", help="default: first"
    )
    backfill.add_argument(
        "--from-date-folders", action="store_true", help="read the dated copy"
    )

    table_command(_resync, build.TABLE_DEFINITIONS)
    command(_retain).add_argument("keep_from", type=date.fromisoformat)
    command(_manage)

    query = result_command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--folder", help="read <table>.parquet files here, not the configured lake"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    result_command(_sql).add_argument("statement")
    command(_list)
    return parser


def _create_lake(options: argparse.Namespace) -> Lake:
    config = LakeConfig.from_toml(options.config)
    return Lake(build_session(), config)


def _resolve_tables(options: argparse.Namespace) -> list[TableKey]:
    return [TABLES[name] for name in options.tables] or list(build.CORE_TABLES)


def _build(options: argparse.Namespace) -> None:
    """rebuild tables from their sources, and check them"""
    build.build_tables(_create_lake(options), _resolve_tables(options))


def _check(options: argparse.Namespace) -> None:
    """check that stored tables have rows"""
    build.check_tables(_create_lake(options), _resolve_tables(options))


def _refresh(options: argparse.Namespace) -> None:
    """bring tables up to date with what has changed since the last refresh"""
    lake = _create_lake(options)
    tables = _resolve_tables(options)
    if options.start_over:
        for key in tables:
            start_over(lake.derived(key))
    while True:
        for key in tables:
            STREAMS[key](lake)
        if options.every is None:
            return
        time.sleep(options.every)


def _backfill(options: argparse.Namespace) -> None:
    """recompute a range of dates, and leave all others as they are"""
    first = options.first
    last = options.last or options.first
    if last < first:
        raise ConfigError(f"--last {last} is before --first {first}")
    lake = _create_lake(options)
    for key in _resolve_tables(options):
        repair.backfill(lake, key, first, last, options.from_date_folders)


def _resync(options: argparse.Namespace) -> None:
    """compare tables with their whole sources, and correct the dates that differ"""
    lake = _create_lake(options)
    for key in _resolve_tables(options):
        log.info("recomputed %d dates of %s", len(repair.resync(lake, key)), key)


def _retain(options: argparse.Namespace) -> None:
    """replace older readings in the dated copy of electricity by hourly summaries"""
    archived = date_folders.apply_retention(_create_lake(options), options.keep_from)
    log.info("archived %d dates", len(archived))


def _manage(options: argparse.Namespace) -> None:
    """store the copies of the sources from which homes can be erased"""
    erasure.store_managed_copies(_create_lake(options))


def _query(options: argparse.Namespace) -> None:
    """run a ready-made query"""
    query = QUERIES[options.name]
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    data = options.folder or LakeConfig.from_toml(options.config)
    _write_or_show(query(build_session(), data, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    """run Spark SQL over views named LAYER_TABLE, such as raw_air_quality"""
    lake = _create_lake(options)
    for table in (*map(lake.source, SOURCES), *map(lake.derived, TABLES.values())):
        # Opening a table lists its files, so those that the statement cannot mean are left alone.
        if table.key.view_name in options.statement.lower() and table.exists():
            table.register_view()
    _write_or_show(lake.spark.sql(options.statement), options)


def _list(_: argparse.Namespace) -> None:
    """list the ready-made queries"""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:35} {inspect.getdoc(query).splitlines()[0]}")


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    _spark, _data, *own = inspect.signature(query).parameters.values()
    kinds = {parameter.name: parameter.annotation for parameter in own}
    if name not in kinds:
        raise ConfigError(
            f"{query.__name__} has no parameter {name}; it has {list(kinds)}"
        )
    kind, *_ = get_args(kinds[name]) or [kinds[name]]
    try:
        return name, (datetime.fromisoformat if kind is datetime else kind)(text)
    except ValueError as error:
        raise ConfigError(f"cannot set {name}: {error}") from error


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)
