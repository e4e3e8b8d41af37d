"""The corpus operators over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from functools import lru_cache
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halflife.llm.near_dedup import near_duplicates
from halflife.llm.nearest import nearest_neighbours
from halflife.llm.packing import pack_documents
from halflife.llm.pii import pseudonymise
from halflife.llm.quality import fit_grade_model, with_grades
from halflife.llm.secrets import find_secrets, fit_on_known_secrets
from halflife.llm.segmentation import sample_segmentations
from halflife.llm.substring_dedup import remove_repeated_passages
from halflife.llm.vector_dedup import near_duplicate_vectors
from halflife.llm.warc import read_archives, write_archives
from halflife.llm.whitening import complete_vectors, fit_whitening, identity_error, whiten
from halflife.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file that documents are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache
def _key_of_this_run() -> str:
    return token_hex(32)


def pseudonym_key() -> str:
    """The secret key of pseudonyms, from PSEUDONYM_KEY. Without it, each run has a random key of
    its own, so its pseudonyms can't be linked with those of other runs."""
    return os.environ.get("PSEUDONYM_KEY") or _key_of_this_run()


def document_ratings(labels: DataFrame) -> DataFrame:
    """Labels as one rising grade: 0 for poor text, 1 for toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, the chance that it is good, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_grade_model(docs, document_ratings(_table(spark, tables_dir, "labels")))
    graded = with_grades(docs.select("doc_id", "text"), model)
    return graded.select("doc_id", "expected_grade", "best_grade_chance", F.coalesce(F.col("best_grade_chance") >= 0.5, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates on pairs of words, and which one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms."""
    return pseudonymise(_table(spark, tables_dir, "documents"), pseudonym_key())


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near duplicates, their group, and which one to keep."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of these, and all places."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_on_known_secrets(docs)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_pattern = F.filter("secrets", lambda s: s.kind != "tagged")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different SentencePiece segmentations of every document, drawn at random, and whether
    their pieces decode to exactly its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(_table(spark, tables_dir, "documents"), model, with_check=True)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: each page's record, its payload's
    length and digest, and for a revisit the page that has the payload."""
    files = write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's place on the eight main axes of all vectors, in whole steps of 1/1024,
    with the distance from the mean and how well the fit holds."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    vectors = complete_vectors(_table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", steps.alias("x"))
    model = fit_whitening(vectors, "x")
    whitened = whiten(vectors, model, "x")
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    off = F.zip_with("x", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("axis", "whitened")).select(
        "vec_id", (F.col("axis") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, "axis").alias("explained"), F.lit(identity_error(whitened)).alias("identity_error"),
    )
