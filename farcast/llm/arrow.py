"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of all batches as tuples of the named columns."""
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size=lambda row: 1, limit: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches; a batch ends when the sizes of its rows reach the limit."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield to_batch(held, schema)
            held, total = [], 0
    if held:
        yield to_batch(held, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema
    )


def id_lists(texts: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit ids, one bytes object per row, as an Arrow list column."""
    offsets = [0]
    for text in texts:
        offsets.append(offsets[-1] + len(text) // 4)
    ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(texts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
