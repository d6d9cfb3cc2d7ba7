"""Per-pair match features between a query and its product's texts.

All features are projections over enriched pairs (no shuffle): token
arrays and substring counts are built-in higher-order functions evaluated
in the JVM.  Matching is literal: a query token has no pattern meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.ranking import global_row_number
from shelfsense.functions.text import (count_tokens, eligible_query_tokens, fill_missing,
                                       hit_count, normalize_text, occurrence_count, ratio)

# Feature name suffix -> enriched column.
HIT_FIELDS = {"title": "product_title", "description": "product_description",
              "brand": "brand", "bullet": "bullets", "color": "color"}
OCCURRENCE_FIELDS = {"title": "product_title", "description": "product_description",
                     "bullet": "bullets"}
LENGTH_FIELDS = {"query": "search_term", "title": "product_title",
                 "description": "product_description", "brand": "brand", "bullet": "bullets"}


def length_columns(fill: str = "null") -> list:
    """Characters of the query and whitespace-token counts of five fields.

    A missing field reads as ``fill`` (4 characters and 1 token for 'null').
    """
    cols = [F.length(fill_missing("search_term", fill)).cast("bigint").alias("len_of_search_term")]
    cols += [count_tokens(fill_missing(c, fill)).alias(f"len_of_{k}") for k, c in LENGTH_FIELDS.items()]
    return cols


def hit_columns(query: str = "search_term", fields=None) -> list:
    toks = eligible_query_tokens(query)
    return [hit_count(toks, c).alias(f"word_in_{k}") for k, c in (fields or HIT_FIELDS).items()]


def occurrence_columns(query: str = "search_term", fields=None) -> list:
    toks = eligible_query_tokens(query)
    return [occurrence_count(toks, F.lower(c)).alias(f"query_in_{k}")
            for k, c in (fields or OCCURRENCE_FIELDS).items()]


def length_features(enriched: DataFrame) -> DataFrame:
    return enriched.select("id", "split", *length_columns())


def term_hit_features(enriched: DataFrame) -> DataFrame:
    return enriched.select("id", "split", *hit_columns())


def term_occurrence_features(enriched: DataFrame) -> DataFrame:
    return enriched.select("id", "split", *occurrence_columns())


def coverage_ratio_features(enriched: DataFrame) -> DataFrame:
    """Hits in title, description and brand over the query's token count.

    The denominator counts every query token, eligible or not; an empty
    query gives NULL ratios.
    """
    base = enriched.select("id", "split", count_tokens(fill_missing("search_term")).alias("q"),
                           *hit_columns(fields={k: HIT_FIELDS[k] for k in ("title", "description", "brand")}))
    return base.select("id", "split", *[ratio(f"word_in_{k}", "q").alias(f"ratio_{k}")
                                        for k in ("title", "description", "brand")])


def extended_ratio_features(enriched: DataFrame) -> DataFrame:
    """Optional ratios over the query's token count (all NULL for an empty query)."""
    base = enriched.select("id", "split", *length_columns(), *hit_columns(), *occurrence_columns())
    q = F.col("len_of_query")
    return base.select(
        "id", "split",
        ratio("len_of_title", q).alias("len_of_query_title"),
        ratio("len_of_description", q).alias("len_of_query_desc"),
        ratio("word_in_bullet", q).alias("ratio_bullet"),
        ratio("query_in_title", q).alias("rate_title"),
        ratio("query_in_description", q).alias("rate_description"),
        ratio("query_in_bullet", q).alias("rate_bullet"))


def query_coverage_features(pairs: DataFrame, descriptions: DataFrame, brands: DataFrame) -> DataFrame:
    """Share of normalised query tokens found in normalised title, description, brand.

    Missing text reads as 'null'; every text goes through the glued-word
    split, unit and dimension rules (no spelling correction or stemming).
    These are costly, so each text is normalised once and then joined to its pairs,
    which multiply with a product's brand rows.
    """
    def normal(texts: DataFrame, col: str) -> DataFrame:
        return texts.withColumn(f"_{col}", normalize_text(fill_missing(col)))

    rows = pairs.select("id", "product_uid", "search_term", "product_title")
    for col in ("search_term", "product_title"):
        texts = normal(rows.select(col).where(F.col(col).isNotNull()).distinct(), col)
        rows = rows.join(texts, col, "left")
    rows = rows.join(normal(descriptions.select("product_uid", "product_description"), "product_description"), "product_uid", "left") \
        .join(normal(brands, "brand"), "product_uid", "left")
    norm = rows.select("id", "product_uid", *[fill_missing(f"_{c}").alias(c) for c in (
        "search_term", "product_title", "product_description", "brand")])
    toks = eligible_query_tokens("search_term")
    q = count_tokens("search_term")
    return norm.select(
        "id", "product_uid",
        ratio(hit_count(toks, "product_title"), q).alias("ratio_title"),
        ratio(hit_count(toks, "product_description"), q).alias("ratio_description"),
        ratio(hit_count(toks, "brand"), q).alias("ratio_brand"))


def caseless_match_features(enriched: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Words of the corrected query found in each text, whatever the case of either."""
    rows = enriched.join(rewrites.select("search_term", "corrected"), "search_term", "left")
    toks = eligible_query_tokens("corrected")
    return rows.select("id", "split", *[hit_count(toks, F.lower(c)).alias(f"word_in_{k}") for k, c in HIT_FIELDS.items()])


def match_features(enriched: DataFrame, keep=("id", "split", "product_uid", "relevance")) -> DataFrame:
    """The raw-text model inputs: lengths, hits, occurrences and ratios (NULL ratio as 0)."""
    base = enriched.select(*keep, *length_columns(), *hit_columns(), *occurrence_columns())
    q = F.col("len_of_query")
    ratios = [F.coalesce(ratio(f"word_in_{k}", q), F.lit(0.0)).alias(f"ratio_{k}")
              for k in ("title", "description", "brand")]
    return base.select("*", *ratios)


def first_seen_codes(rows: DataFrame, value_col: str, order_cols: list[str],
                     code_col: str) -> DataFrame:
    """Number distinct values of ``value_col`` from 1 by first appearance.

    Rows are visited in ``order_cols`` order; values first met on the same
    row are ordered by code point.  Returns ``(value_col, code_col)``.
    """
    first = rows.groupBy(value_col).agg(
        F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first"))
    first = first.select(value_col, *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(order_cols)])
    ranked = global_row_number(first, [*[f"_o{i}" for i in range(len(order_cols))], value_col], code_col)
    return ranked.select(value_col, F.col(code_col).cast("bigint").alias(code_col))


def first_seen_brand_codes(enriched: DataFrame, fill: str = "null") -> DataFrame:
    """Brand codes from 1 by first appearance, train pairs before test, then by id."""
    rows = enriched.select("id", "split_ord", fill_missing("brand", fill).alias("brand"))
    codes = first_seen_codes(rows, "brand", ["split_ord", "id"], "brand_feature")
    return (rows.select("id", "brand").distinct()
            .join(codes, "brand", "left").select("id", "brand", "brand_feature"))
