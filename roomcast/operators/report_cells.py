"""Dated figures from the cells of source workbooks as delivered.

The sheets are read by what stands in them, not by fixed positions. In a night-audit
report a block begins with a row of dates, its figures may stand above, beside or
below their labels, and page breaks cut through it; so the n-th row of figures in a
block is paired with the n-th label. All other sheets have one row of headings and
a date per row.

All windows are over the rows of one sheet, whose size a workbook bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHEET = ["workbook", "property_id", "kind", "sheet"]
LABELS = ("DB", "DB_SB", "EXEC", "TB", "Totals")
MEASURES = ("Avl", "Ov", "Let", "Tot", "Occ%", "Slprs")
FIGURE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
NIGHT = r"^[A-Za-z]{3} ([0-9]{2} [A-Za-z]{3} [0-9]{4})$"
DATE_CELL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00$"


def _number_text(cell: Column) -> Column:
    return F.regexp_replace(cell, r"[\s£,]", "")


def _any(cells: str, test) -> Column:
    return F.exists(cells, lambda c: F.coalesce(test(c), F.lit(False)))


def _figures(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per figure: the columns, its position `at` and `value`."""
    out = rows.select(*columns, F.posexplode("cells").alias("at", "cell"))
    return out.withColumn("text", _number_text(F.col("cell"))).where(F.col("text").rlike(FIGURE)).withColumn("value", F.col("text").cast("double")).drop("cell", "text")


def audit_figures(rows: DataFrame) -> DataFrame:
    """Figures of night-audit reports; blocks without a Totals label and yearly totals give nothing."""
    in_order = Window.partitionBy(*SHEET).orderBy("row_no")
    night = lambda c: F.try_to_date(F.regexp_extract(c, NIGHT, 1), "dd MMM yyyy")
    dates = F.filter(F.transform("cells", lambda c, i: F.struct(i.alias("at"), night(c).alias("night"))), lambda d: d["night"].isNotNull())
    first = F.get("cells", F.lit(0))
    rows = rows.withColumns({"dates": F.when(first == "Room Type", dates), "yearly": (first == "Room Type") & _any("cells", lambda c: c == "Totals")})
    begins = F.coalesce((F.size("dates") > 0) | F.col("yearly"), F.lit(False))
    rows = rows.withColumns({
        "block": F.sum(begins.cast("int")).over(in_order),
        "headings": F.last(F.when(_any("cells", lambda c: c.isin(*MEASURES)), F.col("cells")), ignorenulls=True).over(in_order),
        "label": F.when(first.isin(*LABELS), first),
        "has_figures": _any("cells", lambda c: _number_text(c).rlike(FIGURE)),
    })
    in_block = Window.partitionBy(*SHEET, "block").orderBy("row_no")
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({
        "dates": F.first(F.when(begins, F.col("dates"))).over(whole),
        "labels": F.collect_list("label").over(whole),
        "nth": F.sum(F.col("has_figures").cast("int")).over(in_block),
    })
    rows = rows.where(F.col("has_figures") & (F.size("dates") > 0) & F.array_contains("labels", "Totals"))
    rows = rows.withColumn("item", F.get("labels", F.col("nth").cast("int") - 1)).where("item is not null")
    found = _figures(rows, *SHEET, "dates", "headings", "item")
    nearest = F.try_element_at(F.filter("dates", lambda d: d["at"] <= F.col("at")), F.lit(-1))
    return found.select(*SHEET, nearest["night"].alias("night"), "item", F.get("headings", F.col("at")).alias("measure"), "value").where("night is not null")


def dated_figures(rows: DataFrame) -> DataFrame:
    """Figures of sheets with one row of headings, the first with a cell that starts with 'Date'; sheets without dates give nothing."""
    sheet = Window.partitionBy(*SHEET)
    dated = _any("cells", lambda c: c.startswith("Date"))
    rows = rows.withColumn("h", F.min(F.when(dated, F.struct("row_no", "cells"))).over(sheet)).where(F.col("row_no") > F.col("h.row_no"))
    place = lambda test: F.get(F.filter(F.transform("h.cells", lambda c, i: F.when(test(c), i)), lambda i: i.isNotNull()), F.lit(0))
    night = F.try_to_date(F.regexp_extract(F.get("cells", place(lambda c: c.startswith("Date"))), DATE_CELL, 1), "yyyy-MM-dd")
    rows = rows.withColumns({"night": night, "item": F.get("cells", place(lambda c: c == "Hotel")), "headings": F.col("h.cells")}).where("night is not null")
    found = _figures(rows, *SHEET, "night", "item", "headings")
    return found.select(*SHEET, "night", "item", F.get("headings", F.col("at")).alias("measure"), "value")


def report_cells(workbook_rows: DataFrame) -> DataFrame:
    """Every dated figure of all workbooks: workbook, property_id, kind, sheet, night, item, measure, value."""
    rows = workbook_rows.select(*SHEET, "row_no", F.transform("cells", lambda c: F.nullif(F.trim(c), F.lit(""))).alias("cells"))
    audit = F.col("kind") == "occupancy"
    return audit_figures(rows.where(audit)).unionByName(dated_figures(rows.where(~audit)))
