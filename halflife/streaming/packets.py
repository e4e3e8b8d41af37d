"""Rows that travel together, as one Arrow stream in one value.

Spark hands a stateful processor one Python object for each row, and calls it for each key. Where
rows are many and small, that takes longer than the work itself; a packet is one object.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 1 << 17


def slices(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """The batches in tables of at least ``least`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def to_packet(records: pa.Table) -> bytes:
    """Records as an Arrow stream."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, records.schema) as stream:
        stream.write_table(records)
    return out.getvalue().to_pybytes()


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of packets."""
    found = (b for batch in batches for packet in batch.column(0) for b in pa.ipc.open_stream(packet.as_buffer()))
    for records in slices(found, SLICE_ROWS):
        yield from records.combine_chunks().to_batches()
