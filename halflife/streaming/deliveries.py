"""Each bus record once, however late it or a copy of it comes.

A bus numbers the records of a partition without gaps, so what has been seen is a few
ranges of offsets, not a list of records. The ranges are Spark state, one short row for
each block of offsets.

Spark hands a stateful processor one Python object for each row. So records go there in
packets, one row for all records of a block in a slice of a task's input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import TimestampType

from halflife.session import ensure_state_store
from halflife.streaming.packets import SLICE_ROWS, slices, to_packet, unpacked

BLOCK_OFFSETS = 1 << 18
PACKET_SCHEMA = "topic string, partition int, _block long, records binary"


class OffsetRanges:
    """Sorted ranges [start, end) of whole numbers that neither meet nor overlap."""

    def __init__(self, starts: list[int] | None = None, ends: list[int] | None = None) -> None:
        self.starts, self.ends = np.array(starts or [], dtype=np.int64), np.array(ends or [], dtype=np.int64)

    def hold(self, offsets: np.ndarray) -> np.ndarray:
        """Which of ``offsets`` lie in a range."""
        place = np.searchsorted(self.starts, offsets, side="right") - 1
        return (place >= 0) & (offsets < np.append(self.ends, 0)[place])

    def add(self, offsets: np.ndarray) -> None:
        """Take in sorted, distinct ``offsets``."""
        breaks = np.flatnonzero(np.diff(offsets) > 1)
        starts = np.concatenate((self.starts, offsets[np.append(0, breaks + 1)]))
        ends = np.concatenate((self.ends, offsets[np.append(breaks, len(offsets) - 1)] + 1))
        order = np.argsort(starts, kind="stable")
        starts, reach = starts[order], np.maximum.accumulate(ends[order])
        fresh = np.append(True, starts[1:] > reach[:-1])
        self.starts, self.ends = starts[fresh], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(reach) - 1)]


def packets(block_offsets: int):
    """A function for ``mapInArrow`` that packs the records of each block of offsets, a slice at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in slices(batches, SLICE_ROWS):
            topics = records["topic"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
            blocks = np.array([topics, records["partition"].to_numpy(), records["offset"].to_numpy() // block_offsets])
            order = np.lexsort(blocks)
            blocks, records = blocks[:, order], records.combine_chunks().take(pa.array(order))
            starts = np.flatnonzero(np.append(True, (np.diff(blocks) != 0).any(axis=0)))
            packed = [to_packet(records.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], len(order)))]
            first = records.select(["topic", "partition"]).take(pa.array(starts)).combine_chunks()
            columns = [first["topic"].combine_chunks(), first["partition"].combine_chunks(), pa.array(blocks[2, starts]), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["topic", "partition", "_block", "records"])

    return pack


class FirstDelivery(StatefulProcessor):
    """Passes on the records of a block of offsets that no earlier call has seen."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("seen", "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen = OffsetRanges(*(self.state.get() or ()))
        for row in rows:
            records = pa.ipc.open_stream(row.records).read_all()
            offsets, first = np.unique(records["offset"].to_numpy(), return_index=True)
            fresh = ~seen.hold(offsets)
            if fresh.any():
                seen.add(offsets[fresh])
                kept = np.sort(first[fresh])
                yield Row(records=row.records if len(kept) == len(records) else to_packet(records.take(pa.array(kept))))
        self.state.update((seen.starts.tolist(), seen.ends.tolist()))

    def close(self) -> None:
        pass


def first_deliveries(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The rows of a stream without copies of a record, by topic, partition and offset.

    No row is too late, and none is dropped for its time. Blocks of offsets are spread over the
    tasks, so a partition that catches up is not one task. Give it all records, not a
    selection: offsets left out make gaps, and each gap makes the state longer.
    """
    ensure_state_store(records.sparkSession)
    times = [f.name for f in records.schema if isinstance(f.dataType, TimestampType)]
    # Times pass through Python as numbers, so no time zone touches them.
    plain = records.withColumns({c: F.unix_micros(c) for c in times}) if times else records
    unique = (
        plain.mapInArrow(packets(block_offsets), PACKET_SCHEMA)
        .groupBy("topic", "partition", "_block")
        .transformWithState(FirstDelivery(), "records binary", "Update", "None")
        .mapInArrow(unpacked, plain.schema)
    )
    return unique.withColumns({c: F.timestamp_micros(c) for c in times}) if times else unique
