"""Document lengths in flat token files against the documents they were written from."""

from __future__ import annotations

import numpy as np
import pytest

from halflife.llm.token_files import document_lengths

END = 7


@pytest.mark.parametrize(("width", "block"), [(2, 64), (4, 64), (2, 1 << 20)])
def test_lengths_across_blocks(spark, tmp_path, width, block):
    rng = np.random.default_rng(width)
    want = set()
    for name, n in (("a", 80), ("b", 1), ("open", 5), ("empty", 0)):
        lengths = rng.choice([0, 1, 30, 31, 32, 33, 500], n)
        tokens = [np.append(rng.integers(10, 60_000, k), END) for k in lengths]
        flat = np.concatenate([*tokens, [9, 9, 9] if name == "open" else []]).astype(f"<u{width}")
        (tmp_path / name).write_bytes(flat.tobytes())
        starts = np.cumsum([0, *(lengths + 1)])
        want |= {(name, i, int(starts[i]), int(k), True) for i, k in enumerate(lengths)}
        if name == "open":
            want.add((name, n, int(starts[-1]), 3, False))
    files = spark.read.format("binaryFile").load(str(tmp_path))
    listed = files.select("path", "length", "modificationTime").union(files.select("path", "length", "modificationTime"))
    got = [(r.path.rsplit("/", 1)[1], r.document, r.start, r.n_tokens, r.ended) for r in document_lengths(listed, END, width, block).collect()]
    assert len(got) == len(want) and set(got) == want


def test_odd_files(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\2\3")
    files = spark.createDataFrame([(f"{tmp_path}/cut", 3), (None, 5)], "path string, length long")
    with pytest.raises(Exception, match="not a whole number of tokens"):
        document_lengths(files, END).collect()
    assert document_lengths(files.where("path IS NULL"), END).collect() == []
    assert document_lengths(files.limit(0), END).collect() == []
