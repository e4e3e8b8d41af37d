"""From raw documents to packed training sequences, a stage at a time.

Each stage takes a session, the documents that the stage before kept, and the folder of
tables, and returns what it keeps, in the columns it got. The last one returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halflife.llm.columns import broadcast_if_few
from halflife.llm.near_dedup import near_duplicates
from halflife.llm.packing import pack_documents
from halflife.llm.pii import pseudonymise
from halflife.llm.quality import fit_grade_model, good_documents
from halflife.llm.queries import document_ratings, pseudonym_key, word_tokenizer
from halflife.llm.substring_dedup import remove_repeated_passages
from halflife.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones among them, takes for good."""
    ratings = document_ratings(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return good_documents(docs, fit_grade_model(docs, ratings))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    repeated = materialize(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "repeated")
    return docs.join(broadcast_if_few(repeated), "doc_id", "left_anti").select(docs.columns)


def keep_passages_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document has."""
    return remove_repeated_passages(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymise(docs, pseudonym_key())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences. Python workers still hold memory of the stages
    before, so they remember fewer words."""
    return pack_documents(docs, word_tokenizer(), remember=100_000)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", keep_passages_once),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "corpus")
    return docs
