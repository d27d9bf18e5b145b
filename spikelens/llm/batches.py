"""Arrow batches inside tasks: small slices of the input, and rows back to a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text worked on at once. One longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], text_column: str = "text") -> Iterator[dict[str, list]]:
    """The rows of ``batches`` as lists by column, in slices of bounded text size."""
    for batch in batches:
        start, chars = 0, 0
        # Only the slice at hand becomes Python values, not the whole batch.
        part = lambda start, end: batch.slice(start, end - start).to_pydict()
        for i, length in enumerate(pc.utf8_length(batch.column(text_column)).to_pylist()):
            if i > start and chars + length > SLICE_CHARS:
                yield part(start, i)
                start, chars = i, 0
            chars += length
        if start < batch.num_rows:
            yield part(start, batch.num_rows)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of plain values as a batch of ``schema``."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
