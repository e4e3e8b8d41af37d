"""The product catalog as a dimension keyed by product id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["product_id", "title", "category", "price"]


def _attrs():
    return F.struct(F.col("title"), F.col("category"), F.col("price"))


def load_catalog(products: DataFrame) -> DataFrame:
    """One row per product id with its title, category and price exactly as stored.

    Rows equal in all four columns count once. An id that still has two different
    rows is conflicting and all its rows are rejected (see ``catalog_conflicts``).
    One hash aggregate with map-side partial aggregation: an id is accepted when
    the smallest and largest of its attribute tuples are equal, nulls included.
    """
    g = products.groupBy("product_id").agg(
        F.min(_attrs()).alias("lo"),
        F.max(_attrs()).alias("hi"),
    )
    return g.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "product_id",
        F.col("lo.title").alias("title"),
        F.col("lo.category").alias("category"),
        F.col("lo.price").alias("price"),
    )


def catalog_conflicts(products: DataFrame) -> DataFrame:
    """The rows of ids rejected by ``load_catalog``, for a quarantine table."""
    bad = (
        products.groupBy("product_id")
        .agg(F.min(_attrs()).alias("lo"), F.max(_attrs()).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("product_id")
    )
    return products.join(bad, "product_id", "left_semi").select(*CATALOG_COLUMNS)


def category_index(catalog: DataFrame) -> DataFrame:
    """For each non-null category (compared exactly), its product ids in ascending
    code-point order. The catalog is a bounded dimension, so each list is bounded
    by the catalog's size."""
    return (
        catalog.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    )
