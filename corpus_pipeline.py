"""Prepare a document corpus for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, works
on all documents that the step before kept and returns a DataFrame; ``run``
writes each result to the shared folder and reads it back for the next step.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm import decontamination, language_id, near_duplicates, passages, sentencepiece_codec
from shelfsense.llm.storage import saved, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are written in none of the corpus's languages.

    The models learn from the ``lang`` labels, so a labelled text is an example of its
    language whatever it holds.  Without any label every document stays.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs
    return language_id.identify(docs, model).where(~F.col("lang_rejected")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    others = near_duplicates.near_duplicates(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that an earlier document has out of the texts; ``n_chars`` follows the text."""
    out = passages.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        changed = F.size("removed_spans") > 0
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark`` table."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    key = unused_name(docs, "doc_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")) \
        .join(leaks.select(F.col("doc_key").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids under the SentencePiece model in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.tokenize(docs, sentencepiece_codec.load_model(path))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda df, stage: saved(stage[1](spark, df, sf_dir), "corpus"), STAGES, docs)
