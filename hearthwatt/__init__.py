"""Spark jobs and analyses for smart-home sensor and wrist-band data."""

from hearthwatt.sources.config import LakeConfig
from hearthwatt.sources.lake import Lake

__all__ = ["Lake", "LakeConfig"]
