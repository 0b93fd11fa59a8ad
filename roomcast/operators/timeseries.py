"""Per-series window operators: gap filling, lags and rolling means.

Every window is partitioned by the series key (a property or a snapshot), so a
series is processed by one task and the work spreads over series. A series is
bounded by the calendar (at most a few thousand nights), not by data volume.

Gap filling never uses a frame that runs from the current row to the end of
the partition (quadratic); the next value comes from a running `last` over the
reversed order instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _neighbours(df: DataFrame, key: list[str], order: str, col: str, with_order_value: bool) -> DataFrame:
    """Attach, for each row, the nearest non-NULL value before/after it and their positions."""
    w_num = Window.partitionBy(*key).orderBy(F.col(order))
    df = df.withColumn(_RN, F.row_number().over(w_num))
    fwd = Window.partitionBy(*key).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    present = F.col(col).isNotNull()
    cols = {
        "__prev_v": F.last(F.col(col), ignorenulls=True).over(fwd),
        "__prev_rn": F.last(F.when(present, F.col(_RN)), ignorenulls=True).over(fwd),
        "__next_v": F.last(F.col(col), ignorenulls=True).over(bwd),
        "__next_rn": F.last(F.when(present, F.col(_RN)), ignorenulls=True).over(bwd),
    }
    if with_order_value:
        cols["__prev_o"] = F.last(F.when(present, F.col(order)), ignorenulls=True).over(fwd)
        cols["__next_o"] = F.last(F.when(present, F.col(order)), ignorenulls=True).over(bwd)
    return df.withColumns(cols)


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def interpolate_time(df: DataFrame, key: list[str], date_col: str, col: str, limit: int = 30, out: str | None = None) -> DataFrame:
    """Fill NULLs of `col` linearly in elapsed days between the nearest values.

    A NULL with a value within `limit` rows on both sides is interpolated; with
    a value within `limit` rows on one side only it copies that value; others
    stay NULL. Absent dates are not created.
    """
    out = out or col
    df = _neighbours(df, key, date_col, col, with_order_value=True)
    rn, prev_rn, next_rn = F.col(_RN), F.col("__prev_rn"), F.col("__next_rn")
    near_prev = prev_rn.isNotNull() & ((rn - prev_rn) <= limit)
    near_next = next_rn.isNotNull() & ((next_rn - rn) <= limit)
    span = F.datediff(F.col("__next_o"), F.col("__prev_o"))
    step = F.datediff(F.col(date_col), F.col("__prev_o"))
    line = F.col("__prev_v") + (F.col("__next_v") - F.col("__prev_v")) * step / span
    filled = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(near_prev & near_next, line)
        .when(near_prev, F.col("__prev_v"))
        .when(near_next, F.col("__next_v"))
    )
    return _drop_helpers(df.withColumn(out, filled))


def interpolate_rows(df: DataFrame, key: list[str], order: str, col: str, limit: int = 7) -> DataFrame:
    """Fill NULLs of `col` linearly by row position, forward only.

    Within a run of NULLs between two values, the first `limit` rows take the
    value on the line between them; later rows stay NULL. Leading NULLs stay
    NULL; trailing NULLs copy the last value for at most `limit` rows.
    """
    df = _neighbours(df, key, order, col, with_order_value=False)
    rn, prev_rn, next_rn = F.col(_RN), F.col("__prev_rn"), F.col("__next_rn")
    k = rn - prev_rn
    line = F.col("__prev_v") + (F.col("__next_v") - F.col("__prev_v")) * k / (next_rn - prev_rn)
    filled = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(prev_rn.isNull() | (k > limit), F.lit(None).cast("double"))
        .when(next_rn.isNotNull(), line)
        .otherwise(F.col("__prev_v"))
    )
    return _drop_helpers(df.withColumn(col, filled))


def fill_forward_back(df: DataFrame, key: list[str], order: str, col: str) -> DataFrame:
    """Carry the previous non-NULL value forward, then the next one backward."""
    fwd = Window.partitionBy(*key).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(
        col,
        F.coalesce(F.last(F.col(col), ignorenulls=True).over(fwd), F.last(F.col(col), ignorenulls=True).over(bwd)),
    )


def add_lags(df: DataFrame, key: list[str], order: str, col: str, lags: tuple[int, ...] = (7, 28), prefix: str = "occ_lag_") -> DataFrame:
    """Value of `col` n rows earlier (rows, not days)."""
    w = Window.partitionBy(*key).orderBy(F.col(order))
    return df.withColumns({f"{prefix}{n}": F.lag(F.col(col), n).over(w) for n in lags})


def rolling_mean(key: list[str], order: str, col: str, rows: int, min_values: int) -> Column:
    """Trailing mean over this and the previous rows-1 rows, if at least min_values are non-NULL."""
    w = Window.partitionBy(*key).orderBy(F.col(order)).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(F.col(col)).over(w) >= min_values, F.avg(F.col(col)).over(w))


def trailing_sum(key: list[str], order: str, col: str, rows: int) -> Column:
    """Sum of non-NULL values over this and the previous rows-1 rows (NULL if all NULL)."""
    w = Window.partitionBy(*key).orderBy(F.col(order)).rowsBetween(-(rows - 1), 0)
    return F.sum(F.col(col)).over(w)


def keep_first(df: DataFrame, partition: list[str], within: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per (partition + within) key by `order`.

    The window is partitioned by `partition` only (a prefix of the key), so a
    later window over the same partition reuses the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*[F.col(c) for c in within], *order)
    is_new = None
    for c in within:
        prev = F.lag(F.col(c)).over(w)
        cond = prev.isNull() | (prev != F.col(c))
        is_new = cond if is_new is None else (is_new | cond)
    first_row = F.row_number().over(w) == 1
    return df.withColumn("__first", first_row | is_new).filter("__first").drop("__first")


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per whole key by `order`.

    A hotel with many repeated exports is spread over its nights here, where
    `keep_first` would sort all its rows in one task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__first", F.row_number().over(w)).filter("__first = 1").drop("__first")
