"""Shared derived tables for the query jobs.

A `Workload` reads the input tables of one folder and builds the cleaned tables
lazily, once per job, so a job that needs clean occupancy in two places plans
it once (Catalyst reuses the identical sub-plan's exchanges).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import clean
from roomcast.sources.tables import Tables

# Nights of the published floor calendar. Jobs that join floors to nights ask for those nights instead.
FLOOR_START = dt.date(2025, 1, 1)
FLOOR_END = dt.date(2026, 12, 31)


class Workload:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.t = Tables(spark, folder)

    @cached_property
    def hotels(self) -> DataFrame:
        return self.t.hotels

    @cached_property
    def occupancy(self) -> DataFrame:
        return clean.clean_occupancy(self.t.occupancy_lines, self.hotels)

    @cached_property
    def budget(self) -> DataFrame:
        return clean.clean_budget(self.t.budget_days)

    @cached_property
    def rate_shop(self) -> DataFrame:
        return clean.clean_rate_shop(self.t.rate_shop)

    @cached_property
    def rate_card(self) -> DataFrame:
        return clean.clean_rate_card(self.t.rate_cards)

    @cached_property
    def calendar(self) -> DataFrame:
        return clean.expand_calendar(self.t.calendar_entries)

    @cached_property
    def floors(self) -> DataFrame:
        return clean.floor_calendar(self.hotels, self.calendar, self.rate_card, FLOOR_START, FLOOR_END)

    def floors_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Season and floor price of every night from `first` to `last`."""
        return clean.floor_calendar(self.hotels, self.calendar, self.rate_card, first, last)

    @cached_property
    def floors_of_history(self) -> DataFrame:
        """Season and floor price of every night that occupancy was reported for."""
        first, last = self.t.occupancy_lines.agg(F.min("stay_date"), F.max("stay_date")).first()
        return self.floors_between(first or FLOOR_START, last or FLOOR_END)

    @cached_property
    def reviews(self) -> DataFrame:
        return clean.normalise_reviews(self.t.guest_reviews)

    def latest_snapshot(self, as_of: dt.date) -> DataFrame:
        return clean.latest_snapshot(self.t.booking_snapshots, self.hotels, as_of)

    def latest_pickup(self, as_of: dt.date, keep_extra: bool = False) -> DataFrame:
        """Clean pickup rows of each property's latest snapshot at `as_of`.

        Only the chosen snapshots' rows are cleaned (semi join first), which
        gives the same rows as cleaning everything and filtering afterwards.
        """
        chosen = self.latest_snapshot(as_of)
        rows = clean.snapshot_rows(self.t.booking_snapshots, chosen)
        return clean.clean_pickup(rows, self.hotels, self.occupancy, keep_extra=keep_extra)

    @cached_property
    def pickup(self) -> DataFrame:
        return clean.clean_pickup(self.t.booking_snapshots, self.hotels, self.occupancy)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def month_start(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")
