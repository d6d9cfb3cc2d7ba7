"""Ingest jobs: validate raw tables, set aside bad rows, write clean tables.

Bad rows are not dropped silently: they go to a quarantine table with the
reason, and their count is reported.  Writes overwrite, so a rerun after a
stop replaces the output instead of appending to it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators.catalog import ENRICHED_COLUMNS, enrich_pairs, tag_pairs
from shelfsense.sources.files import read_catalog_csv, read_pairs_csv

log = logging.getLogger(__name__)

PAIR_COLUMNS = ("id", "product_uid", "product_title", "search_term", "relevance", "split")
GRADE_RANGE = (1.0, 3.0)


@dataclass
class IngestResult:
    """Valid rows, quarantined rows (with ``reason``) and the quarantine count."""

    valid: DataFrame
    quarantine: DataFrame
    n_quarantined: int | None = None


def pair_problem(lo: float = GRADE_RANGE[0], hi: float = GRADE_RANGE[1]) -> Column:
    """Why a tagged pair row is invalid, or NULL if it is valid."""
    r = F.col("relevance")
    bad_grade = r.isNull() | F.isnan(r) | (r < F.lit(lo)) | (r > F.lit(hi))
    return (F.when(F.col("id").isNull(), F.lit("missing id"))
            .when(F.col("product_uid").isNull(), F.lit("missing product_uid"))
            .when((F.col("split") == "train") & bad_grade, F.lit("grade missing or outside 1..3")))


def valid_pairs(tagged: DataFrame) -> DataFrame:
    """Tagged pairs without the rows that ingest would quarantine."""
    return tagged.where(pair_problem().isNull())


def split_pairs(train: DataFrame, test: DataFrame) -> IngestResult:
    tagged = tag_pairs(train, test).withColumn("reason", pair_problem())
    valid = tagged.where(F.col("reason").isNull()).select(*PAIR_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*PAIR_COLUMNS, "reason")
    return IngestResult(valid, bad)


def ingest_pairs(train: DataFrame, test: DataFrame, out_dir: str) -> IngestResult:
    """Write valid pairs partitioned by ``split`` and the quarantine beside them."""
    res = split_pairs(train, test)
    spark = train.sparkSession
    res.valid.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/pairs")
    res.quarantine.write.mode("overwrite").parquet(f"{out_dir}/pairs_quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/pairs_quarantine")
    n = quarantine.count()
    log.info("pairs quarantined: %d", n)
    valid = spark.read.parquet(f"{out_dir}/pairs").select(*PAIR_COLUMNS)
    return IngestResult(valid, quarantine, n)


def ingest_attributes(attrs: DataFrame, out_dir: str, clusters: int | None = None) -> IngestResult:
    """Write attribute rows clustered by product, quarantining blank rows.

    Rows with a NULL ``product_uid`` or ``name`` are blank export lines.  The
    output is range-partitioned on ``(product_uid, attr_seq)`` and sorted, so
    a product's rows sit together in file order, and a product holding a
    large share of rows is spread over several files instead of one.
    """
    spark = attrs.sparkSession
    blank = F.col("product_uid").isNull() | F.col("name").isNull()
    good = attrs.where(~blank).select("product_uid", "name", "value", "attr_seq")
    bad = attrs.where(blank).withColumn("reason", F.lit("blank product_uid or name"))
    parts = [clusters] if clusters else []
    (good.repartitionByRange(*parts, "product_uid", "attr_seq")
     .sortWithinPartitions("product_uid", "attr_seq")
     .write.mode("overwrite").parquet(f"{out_dir}/attributes"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/attributes_quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/attributes_quarantine")
    n = quarantine.count()
    log.info("attribute rows quarantined: %d", n)
    return IngestResult(spark.read.parquet(f"{out_dir}/attributes"), quarantine, n)


def held_out_grades(grades: DataFrame, ignore: float = -1.0) -> IngestResult:
    """Grades with ``scored`` (relevance present and not the ignore marker)."""
    r = F.col("relevance")
    scored = r.isNotNull() & (r != F.lit(ignore))
    valid = grades.where(F.col("id").isNotNull()).select("id", "relevance", scored.alias("scored"))
    bad = grades.where(F.col("id").isNull()).withColumn("reason", F.lit("missing id"))
    return IngestResult(valid, bad)


def ingest_held_out_grades(grades: DataFrame, out_dir: str) -> IngestResult:
    res = held_out_grades(grades)
    spark = grades.sparkSession
    res.valid.write.mode("overwrite").parquet(f"{out_dir}/grades")
    res.quarantine.write.mode("overwrite").parquet(f"{out_dir}/grades_quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/grades_quarantine")
    n = quarantine.count()
    log.info("grade rows quarantined: %d", n)
    return IngestResult(spark.read.parquet(f"{out_dir}/grades"), quarantine, n)


def enrich_exports(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load the CSV exports of a shop and attach the catalogue to every valid pair.

    ``export_dir`` has the folders ``judged_pairs``, ``unjudged_pairs``,
    ``descriptions`` and ``attributes``.  The loaded tables, and the rows set
    aside with their reason, are written to ``out_dir``.
    """
    pairs = ingest_pairs(read_pairs_csv(spark, f"{export_dir}/judged_pairs", labelled=True),
                         read_pairs_csv(spark, f"{export_dir}/unjudged_pairs", labelled=False), out_dir)
    attributes = ingest_attributes(read_catalog_csv(spark, f"{export_dir}/attributes", "attributes"), out_dir)
    read_catalog_csv(spark, f"{export_dir}/descriptions", "descriptions") \
        .write.mode("overwrite").parquet(f"{out_dir}/descriptions")
    descriptions = spark.read.parquet(f"{out_dir}/descriptions")
    return enrich_pairs(pairs.valid, descriptions, attributes.valid).select(*ENRICHED_COLUMNS)
