"""First-row-wins selection.

The warehouse merge inserts rows one at a time and never updates, so the
first row seen for a key survives.  The same result is reached in one
aggregation: per key, the row with the least ordering tuple.  ``min`` over a
struct is a regular aggregate, so Spark combines rows map-side before the
shuffle; a key holding a third of all rows costs one row per map task, not
one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landed order: file path in binary order, then the file's row index.
LOAD_ORDER = ("source_file", "row_idx")

# Up to 200 parts, Spark writes shuffled rows straight to disk; beyond, it gathers them in memory first.
ROW_PARTS = 200


def dealt_out(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` spread by ``columns`` before an aggregation that combines few of them.

    Landed files compress so well that one task reads millions of rows, and would hold nearly all."""
    return rows.repartition(ROW_PARTS, *columns)


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = LOAD_ORDER,
    columns: Sequence[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` tuple is least
    (greatest when ``latest``).

    ``columns`` limits the carried payload (default: all columns).  The order
    columns should identify a row uniquely; rows equal in all of them are
    interchangeable copies.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    # Keys and order columns are there anyway, so the carried row leaves them out.
    # Grouping may change a floating-point key (-0.0), so only plain keys are taken from it.
    plain = {name for name, kind in df.dtypes if kind in ("string", "bigint", "int", "date") or kind.startswith("decimal")}
    held = {o: f"_first._o{i}" for i, o in enumerate(order) if isinstance(o, str)} | {k: f"`{k}`" for k in keys if k in plain}
    packed = F.struct(
        *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns) if c not in held],
    )
    return (
        df.groupBy(*keys)
        .agg((F.max if latest else F.min)(packed).alias("_first"))
        .select(*[F.col(held.get(c, f"_first._c{i}")).alias(c) for i, c in enumerate(columns)])
    )


def first_row_marks(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Per key: the order tuple of its first row and the number of rows."""
    packed = F.struct(*[F.col(o) for o in order])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first"), F.count(F.lit(1)).alias("rows")).select(
        *keys, *[F.col(f"_first.{o}").alias(o) for o in order], "rows"
    )
