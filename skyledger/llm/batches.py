"""Cutting Arrow batches of texts into parts with bounded working memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def parts(batches: Iterator[pd.DataFrame], column: str = "text", most: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Runs of rows with about `most` characters of text; a longer text is a part of its own."""
    for batch in batches:
        size, first = 0, 0
        for k, text in enumerate(batch[column]):
            n = len(text) if text is not None else 0
            if size and size + n > most:
                yield batch.iloc[first:k]
                size, first = 0, k
            size += n
        if first < len(batch):
            yield batch.iloc[first:]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about `most` bytes of text; a longer text is a run of its own. Values stay as they are."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, before = 0, 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first, before = last, int(ends[last - 1])
