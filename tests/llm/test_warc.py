"""Archives read back in splits of any size against the pages they were written from."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from halflife.llm.queries import archived_pages
from halflife.llm.warc import read_archives, with_first_copy, write_archives


def folder_of(files) -> str:
    return files.first().path.rsplit("/", 1)[0]


def archived_by_hand(pages, fold_from=100):
    """{(id, size, digest, type, refers_to)} of (id, payload) rows."""
    first = {}
    for i, payload in pages:
        if len(payload) >= fold_from and i is not None:
            first[payload] = min(i, first.get(payload, i))
    out = []
    for i, payload in pages:
        f = first.get(payload, i) if len(payload) >= fold_from else i
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "response" if f == i else "revisit", None if f == i else f))
    return sorted(out, key=str)


def test_pages_come_back(spark, tmp_path):
    rng = np.random.default_rng(11)
    copy = "<p>é " + "copied " * 40
    rows = [(i, f"http://a/{i}", "<p>" + "".join(map(chr, rng.integers(32, 3000, rng.choice([0, 1, 50, 5000]))))) for i in range(300)]
    rows += [(i, None, copy) for i in range(1000, 1400)] + [(2000, "http://b\r\nWARC-Type: x", None), (2001, "", ""), (2002, "u", "short"), (2003, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str)
    assert got == archived_by_hand([(i, (html or "").encode()) for i, _, html in rows])


@pytest.mark.parametrize("split_bytes", [700, 5_000, 1 << 26])
def test_splits_find_each_record_once(spark, tmp_path, split_bytes):
    rng = np.random.default_rng(5)
    noise = [(i, f"u{i}", rng.bytes(int(rng.choice([10, 900, 4000])))) for i in range(60)]
    schema = "page_id long, url string, html binary"
    inner = write_archives(spark.createDataFrame(noise, schema).coalesce(1), f"{tmp_path}/inner")
    with open(inner.first().path.removeprefix("file:"), "rb") as f:
        archive = f.read()
    # An archive inside a record: its members lie open in the outer file, as they don't compress.
    rows = [*noise, (100, "archive", archive), (101, "last", b"x" * 300)]
    files = write_archives(spark.createDataFrame(rows, schema).coalesce(1), f"{tmp_path}/outer")
    got = read_archives(files, with_payload=True, split_bytes=split_bytes).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == sorted((f"urn:page:{i}", p) for i, _, p in rows)
    assert all(r.complete and r.payload_digest == hashlib.sha256(r.payload).hexdigest() for r in got)
    ends = sorted((r.offset, r.next_offset) for r in got)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_other_and_damaged_records(spark, tmp_path):
    def member(head, block):
        return gzip.compress(b"WARC/1.0\r\n" + head + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")

    info = member(b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\n", b"software: x")
    revisit = member(b"WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Refers-To: <urn:uuid:9>\r\nWARC-Payload-Digest: sha1:ABC\r\n", b"")
    cut = member(b"WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:3>\r\n", np.random.default_rng(1).bytes(3000))[:2000]
    (tmp_path / "a.warc.gz").write_bytes(b"junk" + info + gzip.compress(b"no record") + revisit + cut + info)
    (tmp_path / "b.warc.gz").write_bytes(b"")
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length", F.lit(1).alias("offset"))
    files = files.union(files).union(spark.createDataFrame([(None, 5, 1)], "path string, length long, offset int"))
    got = [(r.record_id[-1], r.record_type, r.refers_to, r.payload_bytes, r.payload_digest is None, r.complete) for r in read_archives(files).orderBy("offset").collect()]
    assert got[:2] == [("1", "warcinfo", None, 11, False, True), ("2", "revisit", "urn:uuid:9", None, True, True)]
    assert got[2][:3] == ("3", "resource", None) and not got[2][5]
    assert got[3] == got[0] and len(got) == 4
    assert read_archives(files.where("path IS NULL")).collect() == []


def test_odd_rows(spark, tmp_path):
    text = "same " * 30
    rows = [(None, "a", text), (None, "a", text), (7, "b", text), (7, "b", text), (9, "c", text), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x")).withColumn("first", F.lit(3))
    got = [(r.record_id.startswith("urn:page:") and r.record_id, r.record_type, r.refers_to) for r in read_archives(write_archives(pages, f"{tmp_path}/w")).collect()]
    assert sorted(got, key=str) == sorted([
        (False, "revisit", "urn:page:7"), (False, "revisit", "urn:page:7"), ("urn:page:7", "response", None), ("urn:page:7", "response", None),
        ("urn:page:9", "revisit", "urn:page:7"), (False, "response", None),
    ], key=str)
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none")).collect() == []


def test_many_copies_are_joined_without_one_large_broadcast(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"d{i % 2000}") for i in range(9000)]
    df = spark.createDataFrame(rows, "id long, digest string")
    few = with_first_copy(df, "digest", F.col("id"), F.col("id") >= 10).select("id", "digest", "first")
    many = with_first_copy(df, "digest", F.col("id"), F.col("id") >= 10, most_broadcast=0).select("id", "digest", "first")
    assert sorted(map(tuple, few.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    assert {r.first for r in few.where("digest = 'hot' AND id >= 10").collect()} == {12}
