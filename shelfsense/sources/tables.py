"""Declared schemas of the relevance tables and a parquet reader.

Schemas are declared, never inferred: a scan reads only the columns a job
selects, and a type change in the files fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # judged (query, product) pairs with a mean human grade from 1 to 3
    "judged_pairs": "id BIGINT, product_uid BIGINT, product_title STRING, "
                    "search_term STRING, relevance DOUBLE",
    # pairs to score
    "unjudged_pairs": "id BIGINT, product_uid BIGINT, product_title STRING, "
                      "search_term STRING",
    # hidden grades of the pairs to score; -1 marks a pair that is not scored
    "held_out_grades": "id BIGINT, relevance DOUBLE, usage STRING",
    # one marketing description per product
    "product_texts": "product_uid BIGINT, product_description STRING",
    # entity-attribute-value rows of the catalogue; attr_seq is the file position
    "product_attrs": "product_uid BIGINT, name STRING, value STRING, attr_seq BIGINT",
    # free text for learning word frequencies
    "spelling_corpus": "value STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one relevance table from ``data_dir/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
