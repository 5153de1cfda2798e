"""Analyses implemented as functions that transform source DataFrames into a result DataFrame."""
