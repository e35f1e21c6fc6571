"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs no earlier stage again.
    Writing and reading hold a row group at a time, by default hundreds of rows
    at least.  ``rows_at_once`` limits it, for rows of several megabytes."""
    path = scratch_dir(df.sparkSession, purpose)
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", str(rows_at_once))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def replace_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns; input columns of the same name, in any case, give way."""
    new = {name.lower() for name in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in new]
    return df.select(*kept, *(column.alias(name) for name, column in columns.items()))


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that a slice of several rows holds at most ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column's values as UTF-8 bytes, null as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
