"""Catalogue roll-ups: brands, bullets, colours, and enriched pairs.

The attribute table is entity-attribute-value and is the largest input.
Every roll-up filters names first (pushed into the scan), aggregates per
product before any join, and joins the per-product results to the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRAND_NAME = "MFG Brand Name"
# Attribute names rolled up into the bullet text (Bullet10 and above are not).
BULLET_NAMES = tuple(f"Bullet{i:02d}" for i in range(1, 10))
# Attribute names rolled up into the colour text.
COLOR_NAMES = ("product_color", "Color Family", "Color/Finish", "Color/Finish Family")
# Text standing for a missing attribute value inside a rolled-up string.
MISSING_VALUE = "nan"


def tag_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union judged and unjudged pairs by name, tagged ``split`` train/test.

    Test rows get a NULL ``relevance``; ``split_ord`` (0 train, 1 test) keeps
    the train-before-test order for jobs that number things by first sight.
    """
    t = train.withColumn("split", F.lit("train")).withColumn("split_ord", F.lit(0))
    u = (test.withColumn("relevance", F.lit(None).cast("double"))
         .withColumn("split", F.lit("test")).withColumn("split_ord", F.lit(1)))
    return t.unionByName(u, allowMissingColumns=True)


def attribute_lookup(attrs: DataFrame, name: str, alias: str) -> DataFrame:
    """Rows of one attribute name as ``(product_uid, <alias>)``, not de-duplicated."""
    return (attrs.where((F.col("name") == F.lit(name)) & F.col("product_uid").isNotNull())
            .select("product_uid", F.col("value").alias(alias)))


def brand_lookup(attrs: DataFrame) -> DataFrame:
    """``(product_uid, brand)`` for every brand row; repeats and NULL values kept."""
    return attribute_lookup(attrs, BRAND_NAME, "brand")


def brand_conflicts(attrs: DataFrame) -> DataFrame:
    """Products with two or more brand rows, which would multiply their pairs.

    ``n_distinct`` counts NULL as a value; ``brands`` lists the distinct
    non-NULL values in code-point order, joined with `` | ``.
    """
    b = brand_lookup(attrs)
    return (b.groupBy("product_uid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct("brand")
                  + F.max(F.col("brand").isNull().cast("int"))).cast("bigint").alias("n_distinct"),
                 F.array_join(F.array_sort(F.collect_set("brand")), " | ").alias("brands"))
            .where(F.col("n_rows") >= 2))


def attributes_in_catalog(attrs: DataFrame, descriptions: DataFrame,
                          names: Sequence[str] = BULLET_NAMES) -> DataFrame:
    """Attribute rows of ``names`` for products that have a description row."""
    rows = attrs.where(F.col("name").isin(list(names)))
    described = descriptions.select("product_uid")
    return (rows.join(described, "product_uid", "left_semi")
            .select("product_uid", "name", "value", "attr_seq"))


def concat_bullets(attrs: DataFrame, descriptions: DataFrame,
                   names: Sequence[str] = BULLET_NAMES, order_col: str = "attr_seq",
                   missing: str = MISSING_VALUE) -> DataFrame:
    """Per described product, its bullet values in file order, one lower-case string.

    Values are ordered by ``order_col`` (any orderable column), not by the
    number in the attribute name; a NULL value is written as ``missing``.
    """
    rows = attributes_in_catalog(attrs, descriptions, names)
    parts = F.array_sort(F.collect_list(
        F.struct(F.col(order_col).alias("o"), F.coalesce("value", F.lit(missing)).alias("v"))))
    return (rows.groupBy("product_uid")
            .agg(F.lower(F.array_join(F.transform(parts, lambda p: p["v"]), " ")).alias("bullets")))


def concat_colors(attrs: DataFrame, names: Sequence[str] = COLOR_NAMES,
                  missing: str = MISSING_VALUE) -> DataFrame:
    """Per product, its distinct colour values (case-sensitive) in code-point order."""
    rows = attrs.where(F.col("name").isin(list(names)) & F.col("product_uid").isNotNull())
    # de-duplicate before grouping so a hot product ships each value once
    values = rows.select("product_uid", F.coalesce("value", F.lit(missing)).alias("v")).distinct()
    return (values.groupBy("product_uid")
            .agg(F.array_join(F.array_sort(F.collect_list("v")), " ").alias("color")))


def enrich_pairs(pairs: DataFrame, descriptions: DataFrame, attrs: DataFrame) -> DataFrame:
    """Left-join description, brand rows, bullet text and colour text to pairs.

    Plain join semantics: a product with k brand rows gives k rows per pair.
    Every dimension is one row per product (brands aside) and is built
    before the join, so the joins are on ``product_uid`` only; adaptive
    execution broadcasts a side when its measured size allows and splits
    skewed product partitions otherwise.
    """
    desc = descriptions.select("product_uid", "product_description")
    return (pairs
            .join(desc, "product_uid", "left")
            .join(brand_lookup(attrs), "product_uid", "left")
            .join(concat_bullets(attrs, descriptions), "product_uid", "left")
            .join(concat_colors(attrs), "product_uid", "left"))


ENRICHED_COLUMNS = ("id", "split", "product_uid", "search_term", "product_title", "relevance",
                    "product_description", "brand", "bullets", "color")
