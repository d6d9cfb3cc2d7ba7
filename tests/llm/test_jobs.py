"""The corpus pipeline and the jobs over folders of tables, on small tables made up for the tests."""

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfsense.llm import jobs

ENGLISH = "the cat sat on a mat and dogs ran to another house with them while it was raining there all day long".split()
GERMAN = "der hund und die katze sind nicht auf dem dach weil es heute wieder schneit und kalt geworden ist".split()
ITEM = "Anna buys 12 apples and gives 5 apples to her brother Paul before she walks 3 km home."


def prose(words, seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "e", "n"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with an unlabelled gibberish text, copies, a repeated line, a leak, nulls, a repeated row and extra columns."""
    docs = [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", "web") for i in range(100)]
    docs += [(100, "qxzvjk wqpfgx zzxqjv vkxwqz " * 20, None, "web"),
             (101, docs[7][1], "en", "web"), (102, docs[9][1].replace(".", " today."), "en", "web"),
             (103, f"Share this page\n{prose(ENGLISH, 103)}", "en", "web"), (104, f"Share this page\n{prose(ENGLISH, 104)}", "en", None),
             (105, f"{prose(ENGLISH, 105)} {ITEM.replace('12', '40').replace('Anna', 'Maria')}", "en", "web"),
             (106, None, None, None), (107, "", "en", "web"), (None, prose(ENGLISH, 108), None, "web")] + docs[3:4]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text")) \
        .withColumns({"doc_key": F.lit(1), "prediction": F.lit("p"), "coded": F.lit(2.0)}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 2), 0) for i in range(0, 100)] + [(106, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = random.Random(1)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(60, None), (80, [0.0] * 8), (61, [None] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "restored"]
    got = {r["doc_id"]: r for r in out.collect()}
    # gibberish, an exact and a near copy, a leak, and texts without a letter
    assert set(range(100)) | {None, 103, 104} == set(got)
    assert got[103]["text"].startswith("Share this page\n") and got[104]["text"] == prose(ENGLISH, 104)
    assert all(r["n_chars"] == len(r["text"]) and r["token_ids"] and r["restored"] for r in got.values())


def test_pipeline_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_language_and_quality_of_held_out_documents(spark, folder):
    lang = {r["doc_id"]: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(lang) == 109 and all(r["held_out"] == (crc32(str(i).encode()) % 3 == 1) for i, r in lang.items() if i is not None)
    assert all(lang[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(100))
    assert {lang[i]["lang_pred"] for i in (106, 107)} == {"und"}
    quality = {r["doc_id"]: r for r in jobs.document_quality(spark, folder).collect()}
    assert len(quality) == 109 and all(r["held_out"] == (crc32(str(i).encode()) % 5 == 0) for i, r in quality.items() if i is not None)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in quality.values())
    right = [quality[i]["predicted"] == i % 2 for i in range(100) if quality[i]["held_out"]]
    assert sum(right) >= 0.9 * len(right)


@pytest.mark.parametrize("job", [
    jobs.document_languages, jobs.document_quality, jobs.document_shards, jobs.documents_without_repeats,
    jobs.near_duplicate_classes, jobs.document_tokens, jobs.rearranged_documents, jobs.byte_pair_tokens])
def test_every_document_gets_a_row(spark, folder, empty, job):
    assert job(spark, folder).count() == 110
    assert job(spark, empty).count() == 0


def test_leaks_licenses_and_neighbours(spark, folder, empty):
    assert [(r["doc_id"], r["item_id"], r["verbatim"]) for r in jobs.benchmark_leaks(spark, folder).collect()] == [(105, 1, False)]
    assert jobs.license_notices(spark, folder).count() == 0
    found = jobs.nearest_vectors(spark, folder).toPandas()
    assert found.groupby("query_id").size().to_dict() == {0: 20, 20: 20, 40: 20}
    for job in (jobs.benchmark_leaks, jobs.license_notices, jobs.nearest_vectors, jobs.source_differences):
        assert job(spark, empty).count() == 0
