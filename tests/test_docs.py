"""The documentation covers every query and table, and the example config loads."""

import re
from pathlib import Path

from hearthwatt import LakeConfig
from hearthwatt.cli import TABLES
from hearthwatt.registry import QUERIES

ROOT = Path(__file__).parents[1]


def test_every_query_and_table_is_documented():
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert {*QUERIES, *TABLES} <= set(re.findall(r"`(\w+)`", text))


def test_example_config_loads():
    assert LakeConfig.from_toml(ROOT / "lake.example.toml").table_format == "parquet"
