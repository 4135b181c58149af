"""Working through Arrow batches in small steps."""

from collections.abc import Iterator

import pyarrow as pa


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``, so that what is made of one slice at a time stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
