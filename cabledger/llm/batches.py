"""Size-bounded Arrow batches for operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most `BATCH_BYTES` per batch, excluding its first value."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(
                    pc.binary_length(batch[column]).fill_null(0).to_numpy(),
                    dtype=np.int64,
                )
                // BATCH_BYTES
            )
            split_indices = np.flatnonzero(np.diff(chunk_ids)) + 1
            for start, stop in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, stop - start)
