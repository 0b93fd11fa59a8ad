"""Figures read from workbook cells: made-up sheets in the layouts that reports come in."""

import datetime as dt

from roomcast.operators.report_cells import report_cells

SCHEMA = "workbook string, property_id string, kind string, sheet string, row_no long, cells array<string>"


def found(spark, kind, cells):
    rows = [("w", "H1", kind, "s", i, c) for i, c in enumerate(cells)]
    return {(r.night, r.item, r.measure): r.value for r in report_cells(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_a_block_that_crosses_a_page(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    cells = [
        ["Room Type", "Mon 01 Jan 2024", None, "Tue 02 Jan 2024", None],
        [None, "Avl", "Let", "Avl", "Let"],
        ["DB", "1", "2", "3", "4"],
        [None, "5", None, "£1,007", " 8 "],  # figures above their label
        ["TB"],
        ["Page 2"],
        ["Some Hotel"],
        ["Room Type"],
        [None, "Avl", "Let", "Avl", "Let"],
        ["Totals"],
        [None, "9", "10", "n/a", "12.5"],  # and below it
        ["Room Type", "Wed 03 Jan 2024"],  # without totals
        [None, "Avl"],
        ["DB", "13"],
        ["Room Type", "Totals"],
        [None, "Avl"],
        ["DB", "14"],
        ["Totals", "14"],
    ]
    assert found(spark, "occupancy", cells) == {
        (first, "DB", "Avl"): 1, (first, "DB", "Let"): 2, (second, "DB", "Avl"): 3, (second, "DB", "Let"): 4,
        (first, "TB", "Avl"): 5, (second, "TB", "Avl"): 1007, (second, "TB", "Let"): 8,
        (first, "Totals", "Avl"): 9, (first, "Totals", "Let"): 10, (second, "Totals", "Let"): 12.5,
    }


def test_sheets_with_one_row_of_headings(spark):
    cells = [["7", None], ["Hotel ", "Date TY", "Date LY", "Sold"], ["Inn", "2026-01-01 00:00:00", "2025-01-02 00:00:00", "£ 1,200.5"], ["Inn", "Total Jan", None, "9"]]
    assert found(spark, "last_year", cells) == {(dt.date(2026, 1, 1), "Inn", "Sold"): 1200.5}
    assert found(spark, "rate_card", [["DB", "Monday"], ["low", "95"]]) == {}
