"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.catalog import enrich_pairs, tag_pairs
from shelfsense.sources.ingest import valid_pairs
from shelfsense.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid judged and unjudged pairs, tagged with ``split``."""
    pairs = tag_pairs(load(spark, data_dir, "judged_pairs"), load(spark, data_dir, "unjudged_pairs"))
    return valid_pairs(pairs)


def load_raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every judged and unjudged row as stored, tagged with ``split``."""
    return tag_pairs(load(spark, data_dir, "judged_pairs"), load(spark, data_dir, "unjudged_pairs"))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_pairs(load_pairs(spark, data_dir), load(spark, data_dir, "product_texts"),
                        load(spark, data_dir, "product_attrs"))
