"""File sources and sinks: Latin-1 CSV, missing-value markers, quarantine, overwrite."""

from pyspark.sql import functions as F

from shelfsense.sources import ingest


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    train = spark.createDataFrame(
        [(1, 10, "t", "q", 2.0), (2, None, "t", "q", 2.0), (3, 10, "t", None, 4.0),
         (4, 10, "t", "", float("nan")), (None, 10, "t", "q", 1.0)],
        "id bigint, product_uid bigint, product_title string, search_term string, relevance double")
    test = spark.createDataFrame([(1, 10, None, "q"), (5, 11, "", None)],
                                 "id bigint, product_uid bigint, product_title string, search_term string")
    res = ingest.ingest_pairs(train, test, str(tmp_path))
    assert sorted((r.id, r.split) for r in res.valid.collect()) == [(1, "test"), (1, "train"), (5, "test")]
    assert res.n_quarantined == 4
    again = ingest.ingest_pairs(train, test, str(tmp_path))
    assert again.valid.count() == 3


def test_attributes_quarantine_blank_lines(spark, tmp_path):
    attrs = spark.createDataFrame(
        [(1, "Bullet01", "a", 1), (None, None, None, 2), (1, "Bullet01", "a", 3), (2, None, "x", 4)],
        "product_uid bigint, name string, value string, attr_seq bigint")
    res = ingest.ingest_attributes(attrs, str(tmp_path))
    assert sorted(r.attr_seq for r in res.valid.collect()) == [1, 3] and res.n_quarantined == 2
    assert res.valid.where(F.col("value").isNull()).count() == 0
