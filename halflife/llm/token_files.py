"""Document lengths in flat token files that have no index.

A flat file is nothing but token ids of fixed width, each document closed by an end id.
Files are searched for it in blocks, all at once, and a running maximum over the blocks of
a file carries the last end into the next, however many blocks a document spans. It runs
over one short row for each block, so the ends of a large file stay spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halflife.session import materialize


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _ends(batches: Iterator[pa.RecordBatch], end_id: int, width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The position behind each end id, block by block."""
    for batch in batches:
        for path, length, start in zip(*(batch[c].to_pylist() for c in ("path", "length", "start")), strict=True):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                tokens = np.frombuffer(file.read_at(min(block_bytes, length - start), start), dtype=f"<u{width}")
            ends = np.flatnonzero(tokens == end_id) + 1 + start // width
            last = pa.array([ends[-1] if len(ends) else None], pa.int64())
            yield pa.record_batch({"path": [path], "start": [start], "ends": pa.array([ends], pa.list_(pa.int64())), "last": last, "n_ends": [len(ends)]})


def document_lengths(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = 1 << 25) -> DataFrame:
    """Where each document of each file lies, and its number of tokens.

    ``files`` has ``path`` and ``length`` in bytes, as the ``binaryFile`` source gives them
    without reading the files. Returns ``path``, ``document`` (from 0 in its file), ``start``
    (tokens before it), ``n_tokens`` (without the end id) and ``ended``, false for tokens
    behind a file's last end id. Two end ids in a row enclose an empty document. Ids have
    ``width`` bytes, little-endian; a file's length must be a multiple of that.

    Rows with a null in either column and empty files have no documents; a file that is
    listed twice is read once; other columns are not looked at.
    """
    if block_bytes % width:
        raise ValueError("a block must hold whole tokens")
    files = files.select("path", F.col("length").cast("long").alias("length")).where("path IS NOT NULL AND length > 0").distinct()
    files = files.withColumn("length", F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path"))))
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    n_blocks = files.agg(F.coalesce(F.sum(F.ceil(F.col("length") / block_bytes)), F.lit(1))).first()[0]
    # A task for each block, up to a point: rows are tiny, what they stand for is not.
    spread = blocks.repartition(int(min(n_blocks, 10_000)), "path", "start")
    found = materialize(spread.mapInArrow(lambda batches: _ends(batches, end_id, width, block_bytes), "path string, start long, ends array<long>, last long, n_ends long"), "ends")

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # Only a few numbers of each block are put in order; its ends stay where they are found.
    carried = found.select(
        "path", "start",
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("from"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("number"),
    )
    ended = found.select("path", "start", "ends").join(carried, ["path", "start"]).select("path", "from", "number", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path", (F.col("number") + F.col("i")).alias("document"), F.when(F.col("i") == 0, F.col("from")).otherwise(F.get("ends", F.col("i") - 1)).alias("start"), "end", F.lit(True).alias("ended")
    )
    last = found.groupBy("path").agg(F.coalesce(F.max("last"), F.lit(0)).alias("start"), F.sum("n_ends").alias("document"))
    rest = last.join(files, "path").withColumn("end", (F.col("length") / width).cast("long")).where("start < end")
    rest = rest.select("path", "document", "start", "end", F.lit(False).alias("ended"))
    return ended.unionByName(rest).select("path", "document", "start", (F.col("end") - F.col("start") - F.col("ended").cast("int")).alias("n_tokens"), "ended")
