"""Readers for the input tables.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Readers select
only the columns an operator needs, so Catalyst prunes the scan and pushes
filters down to the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "hotels",
    "occupancy_lines",
    "budget_days",
    "rate_shop",
    "booking_snapshots",
    "rate_cards",
    "calendar_entries",
    "lexicon",
    "guest_reviews",
    "model_runs",
    "published_forecasts",
    "rate_decisions",
    "workbook_rows",
    "model_scores",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from `folder`."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: `Tables(spark, path).hotels`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A headed CSV file or folder read with an explicit schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_json_records(spark: SparkSession, path: str, schema=None, multiline: bool = True) -> DataFrame:
    """JSON records: an array of objects per file (multiline) or one object per line."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
