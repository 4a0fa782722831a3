"""Helpers for workers that read texts from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode's white space, as members of a regular expression's character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Bytes of one column that a worker handles at a time; short values count as so many.
SLICE_BYTES = 1 << 20
LEAST_BYTES = 128


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts in which ``column`` holds about ``size`` bytes.

    Spark bounds batches by rows, so a run of long texts can make one very large;
    what a worker derives from them stays small this way. A value longer than
    ``size`` is a part of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(np.maximum(lengths, LEAST_BYTES), dtype=np.int64) // size
        borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(borders, borders[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
