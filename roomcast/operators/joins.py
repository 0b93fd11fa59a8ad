"""Join helpers for dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension broadcast explicitly, in rows and in bytes of data; bigger ones join by shuffle.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


# Bytes per value of fixed-width types; other fixed-width types count 8.
FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4, T.DecimalType: 16}


def _bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(c))
    else:
        size = F.lit(FIXED_WIDTH.get(type(t), 8))
    return F.coalesce(size, F.lit(0)).cast("long")


def data_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes of data) of `df`, measured in one pass."""
    width = sum((_bytes(f) for f in df.schema.fields), F.lit(0).cast("long"))
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(r["n"]), int(r["b"])


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast `df` when both its row count and its data size are within bounds; otherwise leave it to a shuffle join.

    Used for per-property dimensions joined to fact tables whose rows can
    concentrate on one property: a broadcast join keeps such a hot key from
    landing in a single reducer. The size is measured, not estimated, so the
    broadcast never grows with the data beyond the bound.
    """
    rows, size = data_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
