"""Column expressions shared by the operators.

Everything here returns a `Column` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned price or count: optional sign, digits with an optional decimal part.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Room types a night-audit report breaks the hotel total into.
ROOM_TYPES = ("DB", "DB_SB", "EXEC", "TB")

# Full English weekday names, Monday first, matching Spark's weekday() numbering.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even at `places` decimals on the binary value (NumPy's rule)."""
    scale = float(10**places)
    return F.rint(col_or(c) * F.lit(scale)) / F.lit(scale)


def clip(c: str | Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (least/greatest alone would drop it)."""
    x = col_or(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
    )


def cap(c: str | Column, hi: float) -> Column:
    """Upper bound only; NULL stays NULL."""
    x = col_or(c)
    return F.when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def floor_at_zero(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    x = col_or(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def null_nan(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and averages skip it."""
    x = col_or(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def parse_number(c: str | Column, strip_pattern: str = r"[£,]") -> Column:
    """Parse a scraped price such as '£1,085' or ' 99.50 ' into a double.

    Removes `strip_pattern`, trims spaces, and accepts only plain decimal
    numbers; markers such as 'Sold out', 'LOS2', '--' or 'n/a' give NULL.
    """
    cleaned = F.trim(F.regexp_replace(col_or(c), strip_pattern, ""))
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.cast("double"))


def parse_rank(c: str | Column) -> tuple[Column, Column]:
    """Split an 'a of b' rank into its two integers (NULL when unparseable)."""
    pattern = r"^\s*([0-9]+)\s+of\s+([0-9]+)\s*$"
    s = col_or(c)
    ok = s.rlike(pattern)
    first = F.when(ok, F.regexp_extract(s, pattern, 1).cast("int"))
    second = F.when(ok, F.regexp_extract(s, pattern, 2).cast("int"))
    return first, second


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_or(num), col_or(den))


def array_median(arr: str | Column) -> Column:
    """Median of the non-NULL elements of an array of doubles (NULL if none).

    Even counts average the two middle values.
    """
    vals = F.array_sort(F.filter(col_or(arr), lambda x: x.isNotNull()))
    n = F.size(vals)
    mid_hi = F.element_at(vals, (n / 2 + 1).cast("int"))
    mid_lo = F.element_at(vals, (n / 2).cast("int"))
    odd_mid = F.element_at(vals, ((n + 1) / 2).cast("int"))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n % 2 == 1, odd_mid)
        .otherwise((mid_lo + mid_hi) / 2.0)
    )


def same_name(a: str | Column, b: str | Column) -> Column:
    """Hotel names compared trimmed and case-insensitively."""
    return F.lower(F.trim(col_or(a))) == F.lower(F.trim(col_or(b)))


def normalise_action(c: str | Column) -> Column:
    """Rate-decision action trimmed and lower-cased."""
    return F.lower(F.trim(col_or(c)))


VALID_ACTIONS = ("accept", "override", "ignore")


def calendar_columns(date_col: str, high_months: tuple[int, ...] = (4, 5, 6, 7, 9, 10, 11, 12)) -> dict[str, Column]:
    """Year, month, weekday (Monday 0), ISO week, Friday-Sunday weekend, high season."""
    d = F.col(date_col)
    dow = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": dow,
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.when(dow >= 4, 1).otherwise(0),
        "is_high_season": F.when(F.month(d).isin(*high_months), 1).otherwise(0),
    }


def weekday_name(date_col: str | Column) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(col_or(date_col), "EEEE")


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer, NULL counted as 0."""
    return F.when(cond, 1).otherwise(0)
