"""Running totals that never fall: the nearest series that only rises or stays.

Reported values that fall are averaged with the ones before them until no fall
is left (pooling adjacent violators).  That is the series with the least sum of
squared differences from the reported one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 1024  # series that are repaired at once


def rising_fit(values: np.ndarray) -> np.ndarray:
    """The never-falling series nearest to ``values`` in squares."""
    if (values[1:] >= values[:-1]).all():
        return values.astype(float)
    sums, counts = [], []
    for value in values.tolist():
        total, n = value, 1
        while sums and sums[-1] * n > total * counts[-1]:
            total, n = total + sums.pop(), n + counts.pop()
        sums.append(total)
        counts.append(n)
    return np.repeat(np.array(sums, float) / counts, counts)


def repair_series(rows: DataFrame, column: str, out: str = "repaired") -> DataFrame:
    """Add ``out``: the running totals in ``column``, an array in order of time, repaired.

    Missing, zero and negative values count as not reported.  They take the
    repaired value before them, and null before the first reported one.  All
    arrays have one length.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                cells = batch.column(column).flatten().fill_null(0).to_numpy().reshape(batch.num_rows, -1)
                reported = cells > 0
                before = reported.cumsum(1) - 1
                fitted = np.zeros(cells.shape)
                for i in np.flatnonzero(reported.any(1)):
                    fitted[i] = rising_fit(cells[i][reported[i]])[np.maximum(before[i], 0)]
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * cells.shape[1]
                series = pa.ListArray.from_arrays(offsets, pa.array(fitted.ravel(), mask=(before < 0).ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, series], names=[*batch.schema.names, out])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(repair, f"{types}, `{out}` array<double>")
