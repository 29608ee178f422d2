"""Adding columns to a table from Python, some rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Rows are handed on together up to so many bytes of text; a longer text comes alone.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in a text column."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def with_columns(
    df: DataFrame, column: str, added: dict[str, str], make: Callable[[pa.RecordBatch], Sequence[pa.Array]]
) -> DataFrame:
    """Keep all rows and columns and add those that ``make`` returns for each run of rows.

    ``added`` names the new columns and their types; columns of the same names are replaced.
    Runs are cut by the bytes in ``column``.
    """
    df = df.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*rows.columns, *make(rows)], [*rows.schema.names, *added])

    kept = (f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, ", ".join([*kept, *(f"{name} {kind}" for name, kind in added.items())]))
