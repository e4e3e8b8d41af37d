"""A serving table keyed by user, kept current from the recommendation changelog.

The table is dealt into buckets by a hash of the user id and kept in versions (see
``sinks.versions``):

- The index names the number of buckets and each bucket's folder. A merge writes new folders
  for the buckets that its changes touch, reads no others, and then switches to the next index.
  A job that dies before that leaves the table as it was.
- Deletes are kept as empty lists, so that an older write arriving later can never bring a deleted
  user back, until ``drop_old_deletes`` removes those beyond the longest replay.

Merging the same changes again leaves the table unchanged. One writer at a time; readers may
be many. Each merge removes the folders that it replaced if they were written in the same run,
but for those of the version before, which may still be read. What earlier runs or a crash left
behind is listed by ``unused_folders``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halflife.operators.serving import CHANGELOG_COLUMNS, latest_per_user
from halflife.sinks.kv import _filesystem
from halflife.sinks.versions import current_version, switch_version

DEFAULT_BUCKETS = 64
ROW_SCHEMA = "user_id string, recs array<struct<product_id: string, title: string, price: double, score: double>>, updated_ms double, batch_id long"

# Folders that this process has written, by table.
_written: dict[str, set[str]] = {}


def _index(path: str) -> tuple[int, dict]:
    """The number and content of the current index; 0 and an empty one without a table."""
    number, index = current_version(path)
    return number, index or {"buckets": None, "folders": {}}


def _rows(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame:
    files = [f"{path}/{f}" for f in folders]
    return spark.read.schema(ROW_SCHEMA).parquet(*files) if files else spark.createDataFrame([], ROW_SCHEMA)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def _replace(spark: SparkSession, path: str, rows: DataFrame, touched: list[int], number: int, old: dict) -> None:
    """Write ``rows`` as the new content of the buckets ``touched`` and switch to it."""
    folder = f"data/{uuid.uuid4().hex}"
    _written.setdefault(path, set()).add(folder)
    rows.select(*CHANGELOG_COLUMNS, _bucket(old["buckets"]).alias("bucket")).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")
    store, root = _filesystem(path)
    from pyarrow import fs

    present = {f.base_name for f in store.get_file_info(fs.FileSelector(f"{root}/{folder}", allow_not_found=True))}
    folders = {b: f for b, f in old["folders"].items() if int(b) not in touched}
    folders |= {str(b): f"{folder}/bucket={b}" for b in touched if f"bucket={b}" in present}
    switch_version(path, number + 1, {"buckets": old["buckets"], "folders": folders})

    needed = {f.rsplit("/", 1)[0] for f in [*folders.values(), *old["folders"].values()]}
    for stale in _written[path] - needed - {folder}:
        store.delete_dir(f"{root}/{stale}")
        _written[path].discard(stale)


def merge_changes(spark: SparkSession, changes: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert the changelog rows ``changes`` into the table at ``path``. ``buckets`` counts for
    a new table only; an old one keeps its number."""
    number, index = _index(path)
    index["buckets"] = index["buckets"] or buckets
    latest = latest_per_user(changes.select(*CHANGELOG_COLUMNS)).persist()
    try:
        touched = [r[0] for r in latest.select(_bucket(index["buckets"])).distinct().collect()]
        if touched:
            kept = _rows(spark, path, (f for b, f in index["folders"].items() if int(b) in touched))
            _replace(spark, path, latest_per_user(kept.unionByName(latest)), touched, number, index)
    finally:
        latest.unpersist()


def drop_old_deletes(spark: SparkSession, path: str, before_ms: float) -> None:
    """Forget deletes written before ``before_ms``. Lists stay, however old. Choose a time before
    which no write can arrive again. Only buckets with such deletes are written anew."""
    number, index = _index(path)
    old = (F.size("recs") == 0) & (F.col("updated_ms") < F.lit(float(before_ms)))
    touched = [r[0] for r in _rows(spark, path, index["folders"].values()).where(old).select(_bucket(index["buckets"] or 1)).distinct().collect()]
    if touched:
        kept = _rows(spark, path, (f for b, f in index["folders"].items() if int(b) in touched)).where(~old)
        _replace(spark, path, kept, touched, number, index)


def read_with_deletes(spark: SparkSession, path: str) -> DataFrame:
    """Every user's latest write, deletes (empty lists) included."""
    return _rows(spark, path, _index(path)[1]["folders"].values())


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    """Live rows: users whose latest write is a non-empty list."""
    return read_with_deletes(spark, path).where(F.size("recs") > 0).select("user_id", "recs", "updated_ms")


def unused_folders(path: str) -> list[str]:
    """Data folders that the current version does not name."""
    from pyarrow import fs

    store, root = _filesystem(path)
    used = {f.split("/")[1] for f in _index(path)[1]["folders"].values()}
    found = store.get_file_info(fs.FileSelector(f"{root}/data", allow_not_found=True))
    return sorted(f"{path}/data/{f.base_name}" for f in found if f.base_name not in used)
