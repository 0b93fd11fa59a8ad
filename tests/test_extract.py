"""Report extraction from workbook cells, on small report layouts the test builds (names and figures made up)."""

import datetime as dt
import os
import tempfile


def _night(d):
    return d.strftime("%a %d %b %Y")


def test_single_dates_outside_the_allowed_years_are_dropped(spark):
    from roomcast.operators.clean import expand_calendar

    entries = spark.createDataFrame(
        [("P", "local_event", "03-05-2024"), ("P", "local_event", "04-05-2025"), ("P", "local_event", "30-12-2024 to 01-01-2025"), ("P", "local_event", "TBC - regatta")],
        "property_id string, kind string, entry_text string",
    )
    everything = sorted(r.night for r in expand_calendar(entries).collect())
    allowed = sorted(r.night for r in expand_calendar(entries, years=(2025, 2026)).collect())
    assert len(everything) == 5
    assert allowed == [dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 5, 4)]
