"""Web archives (WARC): written with repeated payloads stored once, read in parallel splits.

An archive is a row of gzip members, one for each record. A split of a file looks for the
first bytes of a member, takes it for a record only if it unpacks to a WARC header, and owns the
records that start inside the split, reading past its end to finish the last one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halflife.llm.columns import quoted
from halflife.llm.token_files import open_store
from halflife.session import materialize

MAGIC = b"\x1f\x8b\x08"
LONGEST_HEADER = 1 << 16
PIECE = 1 << 20
RECORD_FIELDS = [
    ("path", pa.string()), ("offset", pa.int64()), ("next_offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("complete", pa.bool_()),
]
_SQL_TYPES = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}


# --- writing ---------------------------------------------------------------------------

def _one_line(value: str | None) -> str:
    """A header value; line ends and other control characters would start a new field."""
    return re.sub(r"[\x00-\x1f\x7f]+", " ", value or "").strip()


def _record(kind: str, record_id: str, uri: str | None, digest: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response, or a revisit that keeps only the head of the response, as one gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if kind == "revisit" else http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _one_line(uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join((packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n"), packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()))


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Archives of about ``file_bytes`` each, with names that no other attempt uses."""
    file = None
    for batch in batches:
        for i in range(len(batch)):
            record_id, uri, digest, payload, first = (batch.column(c)[i].as_py() for c in ("record_id", "uri", "digest", "payload", "first"))
            if file is None:
                store, path = open_store(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                file = store.open_output_stream(path, compression=None)
            revisit = first is not None and first != record_id
            file.write(_record("revisit" if revisit else "response", record_id or f"urn:uuid:{uuid.uuid4()}", uri, digest, payload, first if revisit else None))
            if file.tell() >= file_bytes:
                yield _closed(file, folder, path)
                file = None
    if file is not None:
        yield _closed(file, folder, path)


def _closed(file: pa.NativeFile, folder: str, path: str) -> pa.RecordBatch:
    length = file.tell()
    file.close()
    return pa.record_batch({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "length": pa.array([length], pa.int64())})


def with_first_copy(rows: DataFrame, digest: str, ordered_by: Column, eligible: Column, most_broadcast: int = 500_000) -> DataFrame:
    """Add ``first``: the smallest ``ordered_by`` among eligible rows with an equal ``digest``, or
    null where there is no other.

    Only digests that occur more than once are joined. Few are broadcast, so that payloads
    stay where they are. Of many, each of the at most 1,000 most common ones is still
    broadcast, and the others, none of which has a thousandth of the rows, are shuffled.
    """
    copies = rows.where(eligible).groupBy(F.col(digest).alias("_digest")).agg(F.min(ordered_by).alias("first"), F.count("*").alias("_n"))
    copies = materialize(copies.where("_n > 1"), "copies")
    size = copies.agg(F.count("*").alias("groups"), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows")).first()
    key = F.when(eligible, F.col(digest))
    if size.groups <= most_broadcast:
        return rows.join(F.broadcast(copies.drop("_n")), key == F.col("_digest"), "left").drop("_digest")
    common = F.col("_n") * 1000 >= size.rows
    rows = rows.join(F.broadcast(copies.where(common).select("_digest", F.col("first").alias("_common"))), key == F.col("_digest"), "left").drop("_digest")
    # Rows that are done or have nothing to find get keys of their own, so they spread out.
    open_key = F.when(eligible & F.col("_common").isNull(), F.col(digest)).otherwise(F.concat(F.lit("-"), F.uuid()))
    rare = copies.where(~common).drop("_n")
    return rows.withColumn("_key", open_key).join(rare, F.col("_key") == F.col("_digest"), "left").withColumn("first", F.coalesce("_common", "first")).drop("_key", "_common", "_digest")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html", fold_from: int = 100, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for each row and return the files' ``path`` and ``length``.

    Of rows with equal payloads of ``fold_from`` bytes or more, the one with the smallest id
    becomes a response and the others become revisits of it, without a payload of their own. Ids
    must be integers; a record is called ``urn:page:<id>``. Rows without an id get a random name,
    and revisit only rows that have one. Rows that repeat the id of the response are
    responses too. A null payload is an empty one; a null address is left out. The records carry no
    crawl time. No rows, no files.
    """
    payload = F.coalesce(F.col(quoted(payload_column)).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(uri_column)).cast("string").alias("uri"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = with_first_copy(rows, "digest", F.col("id"), F.octet_length("payload") >= fold_from)
    named = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string")).alias("record_id" if c == "id" else c)
    written = rows.select(named("id"), "uri", "digest", "payload", named("first")).mapInArrow(lambda b: _write(b, folder, file_bytes), "path string, length long")
    return materialize(written, "archives")


# --- reading ---------------------------------------------------------------------------

class _Pieces:
    """A file read from any place on, a piece at a time; the last piece is kept."""

    def __init__(self, file: pa.NativeFile, length: int) -> None:
        self.file, self.length = file, length
        self._start, self._piece = 0, b""

    def at(self, place: int) -> memoryview:
        """Some bytes from ``place`` on; none only at the end of the file."""
        if not self._start <= place < self._start + len(self._piece):
            self._start, self._piece = place, self.file.read_at(min(PIECE, self.length - place), place) if place < self.length else b""
        return memoryview(self._piece)[place - self._start :]


def _next_magic(pieces: _Pieces, place: int, end: int) -> int | None:
    """Where the next possible gzip member in [place, end) starts."""
    while place < end:
        piece = bytes(pieces.at(place))
        if len(piece) < len(MAGIC) <= pieces.length - place:
            piece += bytes(pieces.at(place + len(piece)))
        if not piece:
            return None
        found = piece.find(MAGIC)
        if found >= 0:
            return place + found if place + found < end else None
        place += max(1, len(piece) - len(MAGIC) + 1)
    return None


def _unpacked(pieces: _Pieces, place: int, ends: list[int]) -> Iterator[bytes]:
    """The content of the member at ``place``, in bounded pieces; its end goes to ``ends``.
    Broken or cut-off members just end, with nothing in ``ends``."""
    unpacker = zlib.decompressobj(31)
    waiting: bytes | memoryview = b""
    try:
        while not unpacker.eof:
            if not waiting:
                waiting = pieces.at(place)
                if not waiting:
                    return
                place += len(waiting)
            out = unpacker.decompress(waiting, PIECE)
            waiting = unpacker.unconsumed_tail
            if out:
                yield out
    except zlib.error:
        return
    ends.append(place - len(unpacker.unused_data))


@dataclass
class _Head:
    """Collects bytes up to the first empty line, then knows the header fields."""

    raw: bytes = b""
    fields: dict[str, str] = field(default_factory=dict)
    done: bool = False

    def take(self, data: bytes) -> bytes:
        """Take what belongs to the head; give back what is behind it."""
        self.raw += data
        end = self.raw.find(b"\r\n\r\n")
        if end < 0:
            return b""
        lines, rest = self.raw[:end].decode("utf-8", "replace").split("\r\n"), self.raw[end + 4 :]
        self.fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        self.done = True
        return rest


def _read_record(pieces: _Pieces, place: int, with_payload: bool) -> dict | None:
    """The record whose member starts at ``place``, or None if there is none."""
    ends: list[int] = []
    content = _unpacked(pieces, place, ends)
    head = _Head()
    for data in content:
        rest = head.take(data)
        if head.done:
            break
        if not head.raw.startswith(b"WARC/"[: len(head.raw)]) or len(head.raw) > LONGEST_HEADER:
            return None
    if not head.done or not head.raw.startswith(b"WARC/") or not head.fields.get("content-length", "").isdigit():
        return None

    left = int(head.fields["content-length"])
    http = _Head(done=not head.fields.get("content-type", "").startswith("application/http"))
    digest, size, kept = hashlib.sha256(), 0, []
    while True:
        data, left = rest[:left], left - len(rest[:left])
        if not http.done:
            data = http.take(data)
        if http.done:
            digest.update(data)
            size += len(data)
            if with_payload:
                kept.append(data)
        rest = next(content, None)
        if rest is None:
            break
    name = lambda key: head.fields.get(key, "").strip("<>") or None
    payload_digest = digest.hexdigest()
    if head.fields.get("warc-type") == "revisit":
        told, length = head.fields.get("warc-payload-digest", ""), http.fields.get("content-length", "")
        payload_digest = told[7:].lower() if told.lower().startswith("sha256:") else None
        size = int(length) if length.isdigit() else None
    record = {
        "offset": place, "next_offset": ends[0] if ends else pieces.length, "record_id": name("warc-record-id"), "record_type": name("warc-type"), "target_uri": name("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_bytes": size, "payload_digest": payload_digest, "complete": bool(ends) and left == 0,
    }
    return record | {"payload": b"".join(kept)} if with_payload else record


def _read_split(store: fs.FileSystem, name: str, length: int, start: int, end: int, with_payload: bool) -> Iterator[dict]:
    """The records that start in [start, end)."""
    with store.open_input_file(name) as file:
        pieces = _Pieces(file, length)
        place = _next_magic(pieces, start, end)
        while place is not None:
            record = _read_record(pieces, place, with_payload)
            if record is not None:
                yield record
            whole = record is not None and record["complete"]
            place = _next_magic(pieces, record["next_offset"] if whole else place + 1, end)


def _read(batches: Iterator[pa.RecordBatch], split_bytes: int, with_payload: bool) -> Iterator[pa.RecordBatch]:
    fields = RECORD_FIELDS + [("payload", pa.binary())] * with_payload
    schema = pa.schema([*fields, ("split", pa.int64())])
    for batch in batches:
        for path, length, start in zip(*(batch[c].to_pylist() for c in ("path", "length", "start")), strict=True):
            rows, size = [], 0
            for record in _read_split(*open_store(path), length, start, min(length, start + split_bytes), with_payload):
                rows.append(record | {"path": path, "split": start})
                size += len(record.get("payload", b""))
                if len(rows) >= 5000 or size >= 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame, with_payload: bool = False, split_bytes: int = 1 << 26) -> DataFrame:
    """The records of record-by-record gzipped archives, whole or however many splits they span.

    ``files`` has ``path`` and ``length`` in bytes, as the ``binaryFile`` source gives them without
    reading the files. Returns ``path``, ``offset`` (of the record's member), ``next_offset``,
    ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-256) and ``complete``, with ``payload`` if asked for. Of HTTP responses the payload is
    what follows the HTTP header. A revisit has the length and digest that it names, as its payload
    is another record's. A record that is cut off or damaged has ``complete`` false and what
    could be read; the search goes on right behind its start.

    An archive can be stored within a record of another. Records that lie within an earlier one
    are its payload and left out, also where a split begins inside it.

    Rows with a null in either column and empty files have no records; a file listed twice is read
    once; other columns are not looked at.
    """
    files = files.select("path", F.col("length").cast("long").alias("length")).where("path IS NOT NULL AND length > 0").distinct()
    splits = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    n_splits = files.agg(F.coalesce(F.sum(F.ceil(F.col("length") / split_bytes)), F.lit(1))).first()[0]
    # A task for each split, up to a point: rows are tiny, what they stand for is not.
    spread = splits.repartition(int(min(n_splits, 10_000)), "path", "start")
    fields = RECORD_FIELDS + [("payload", pa.binary())] * with_payload
    schema = ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in [*fields, ("split", pa.int64())])
    found = materialize(spread.mapInArrow(lambda batches: _read(batches, split_bytes, with_payload), schema), "records")

    # How far earlier splits' records reach. Only splits that begin within one matter: few rows.
    reach = found.where("complete").groupBy("path", "split").agg(F.max("next_offset").alias("reach"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = splits.select("path", "start").join(reach.withColumnRenamed("split", "start"), ["path", "start"], "left").withColumn("covered", F.max("reach").over(before)).where("covered > start")
    false_start = covered.select("path", F.col("start").alias("split"), "covered")
    return found.join(false_start, ["path", "split"], "left").where("covered IS NULL OR offset >= covered").select(*[name for name, _ in fields])
