"""Dimension lookups and the size check that guards every broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only once its row count is known to be below ``max_rows``.

    ``known_rows`` is an upper bound the caller already has (for a dimension,
    the line count of its source file); without it the frame is counted.
    Above the bound the frame is returned unchanged and Spark plans a shuffled
    join (adaptive execution may still switch to broadcast from runtime sizes).
    Streaming frames cannot be counted and are returned unchanged.
    """
    if df.isStreaming:
        return df
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def join_province_lookup(
    records: DataFrame,
    dim: DataFrame,
    code_col: str = "provinceCode",
    max_dim_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Attach ``province`` by exact code match; a miss or null code gives null.

    A left join, so unknown codes stay visible for validation. Codes are
    unique in the dimension, so each record appears once. The dimension is
    broadcast after its size check, keeping the lookup inside the scan stage;
    ``dim_rows`` is a known upper bound on its rows, if any.
    """
    side = dim.select(
        F.col("province_code").alias("_dim_code"), F.col("province").alias("province")
    )
    joined = records.join(
        broadcast_if_small(side, max_dim_rows, dim_rows),
        F.col(code_col) == F.col("_dim_code"),
        "left",
    )
    return joined.drop("_dim_code")
