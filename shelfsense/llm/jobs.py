"""Jobs over a folder of tables: each reads ``<name>.parquet``, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    fill_in_middle,
    language_id,
    licenses,
    near_duplicates,
    passages,
    quality,
    sentencepiece_codec,
    sharding,
    source_divergence,
    vector_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def hash_fold(folds: int) -> Column:
    """A document's fold, from its id alone: stable when documents come and go."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth row of ``embeddings``."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", hash_fold(5) == 0)
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, docs.where(~F.col("held_out")).join(labels, "doc_id"))
    score = quality.score(F.col("text"), model, docs)
    return docs.select("doc_id", "held_out", score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their place in the text."""
    return licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", hash_fold(3) == 1)
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe them by digests, read back from string and loss mask."""
    out = chat_format.format_conversations(turns)
    read = out.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                      chat_format.read_loss(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 24 and a slot in it for every document; the shards' bytes are nearly equal."""
    return sharding.assign_shards(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document; class ids are document ids."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents")).drop("text_key")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    return passages.remove_repeated_passages(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, literally or with other numbers, names or units."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"),
                                           table(spark, folder, "benchmark")).drop("doc_key")


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.

    ``model_path`` is a SentencePiece model; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.tokenize(docs, sentencepiece_codec.load_model(path)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in fill-in-the-middle form, described by digests of the result and of the text rebuilt from it."""
    out = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("fim_text"), F.col("fim_form"))
    return out.select("doc_id", F.col("units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
                      F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def byte_pair_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of byte-level BPE tokens of every document, with digests of the ids and of the text decoded from them.

    ``vocabulary`` is a file of the ``tokenizers`` library; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    codec = byte_pairs.load_codec(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return byte_pairs.tokenize(docs, codec).select("doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"),
                                                   F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ: distances between them, and the terms that mark each one."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
