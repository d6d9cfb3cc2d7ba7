"""Operators on small rows built here, including odd ones (NULLs, repeats, ties)."""

import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfsense.functions.text import whitespace_tokens
from shelfsense.operators import catalog, expansion, phrases, profile
from shelfsense.operators.features import first_seen_codes


def _grams(spark, tokens, fn):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    return df.select(fn(F.col("t")).alias("g")).collect()[0].g


def test_phrase_examples(spark):
    assert _grams(spark, list("abc"), lambda t: phrases.contiguous_grams(t, 2, "_")) == ["a_b", "b_c"]
    assert _grams(spark, list("abc"), lambda t: phrases.contiguous_grams(t, 3, "_")) == ["a_b_c"]
    assert _grams(spark, list("abcd"), lambda t: phrases.contiguous_grams(t, 4, "_")) == ["a_b_c_d"]
    assert _grams(spark, list("ab"), lambda t: phrases.contiguous_grams(t, 3, "_")) == ["a_b"]
    assert _grams(spark, [], lambda t: phrases.contiguous_grams(t, 3, "_")) == []
    assert _grams(spark, list("abcd"), lambda t: phrases.term_combinations(t, 2, "_")) == \
        ["a_b", "a_c", "a_d", "b_c", "b_d", "c_d"]
    assert _grams(spark, list("abcd"), lambda t: phrases.term_combinations(t, 3, "_")) == \
        ["a_b_c", "a_b_d", "a_c_d", "b_c_d"]
    assert _grams(spark, list("abcde"), lambda t: phrases.term_combinations(t, 4, "_")) == \
        ["a_b_c_d", "a_b_c_e", "a_b_d_e", "a_c_d_e", "b_c_d_e"]
    assert _grams(spark, list("abcd"), lambda t: phrases.skip_grams(t, 2, 1, "_")) == \
        ["a_b", "a_c", "b_c", "b_d", "c_d"]
    assert _grams(spark, list("abcde"), lambda t: phrases.skip_grams(t, 3, 1, "_")) == \
        ["a_b_c", "a_b_d", "a_c_d", "a_c_e", "b_c_d", "b_c_e", "b_d_e", "c_d_e"]
    assert _grams(spark, list("ab"), lambda t: phrases.mixed_grams(t, (1, 2, 3), "_")) == ["a", "b", "a_b"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(list("abc")), min_size=0, max_size=7), st.integers(1, 4))
def test_term_combinations_count(spark, tokens, n):
    got = _grams(spark, tokens, lambda t: phrases.term_combinations(t, n, " "))
    if len(tokens) >= n:
        want = [" ".join(c) for c in itertools.combinations(tokens, n)]
    elif tokens:
        want = [" ".join(tokens)]
    else:
        want = []
    assert got == want


def test_bullets_and_colors(spark):
    attrs = spark.createDataFrame(
        [(1, "Bullet02", "Big", 1), (1, "Bullet01", None, 2), (1, "Bullet10", "X", 3),
         (2, "Color Family", "Red", 4), (2, "Color/Finish", "red", 5), (2, "product_color", "Red", 6),
         (2, "Color Family", "Blue", 7), (None, None, None, 8)],
        "product_uid bigint, name string, value string, attr_seq bigint")
    desc = spark.createDataFrame([(1, None)], "product_uid bigint, product_description string")
    assert catalog.concat_bullets(attrs, desc).collect()[0].bullets == "big nan"
    assert catalog.concat_colors(attrs).collect()[0].color == "Blue Red red"


def test_brand_codes_by_first_sight(spark):
    rows = spark.createDataFrame([(1, 0, "b"), (2, 0, "null"), (3, 0, "b"), (4, 1, "a")],
                                 "id bigint, split_ord int, brand string")
    codes = {r.brand: r.code for r in first_seen_codes(rows, "brand", ["split_ord", "id"], "code").collect()}
    assert codes == {"b": 1, "null": 2, "a": 3}


def test_constant_histogram_is_widened(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "relevance double")
    h = profile.label_histogram(df, "relevance", 10).collect()
    assert h[0].lower == 1.5 and h[-1].upper == 2.5 and sum(r.n for r in h) == 2


def test_key_overlap_regions(spark):
    t = spark.createDataFrame([(1,), (2,), (None,)], "product_uid bigint")
    u = spark.createDataFrame([(2,), (3,)], "product_uid bigint")
    a = spark.createDataFrame([(2,), (3,), (4,), (4,)], "product_uid bigint")
    rows = {tuple(r[:3]): r.n_products for r in
            profile.key_overlap([("train", t), ("test", u), ("attributes", a)]).collect()}
    assert rows[(True, False, False)] == 1 and rows[(True, True, True)] == 1
    assert rows[(False, True, True)] == 1 and rows[(False, False, True)] == 1
    assert sum(rows.values()) == 4 and len(rows) == 7


def test_top_query_words(spark):
    pairs = spark.createDataFrame([("The 2x4 T-nut",), ("t-nut for wood",), (None,)], "search_term string")
    rows = profile.top_query_words(pairs, k=10).collect()
    assert [(r.word, r.n) for r in rows] == [("t-nut", 2), ("wood", 1)]


def test_rare_tokens_count(spark):
    assert [expansion.stop_count(v) for v in (10, 11, 100)] == [0, 1, 9]


def test_modal_trigram(spark):
    pairs = spark.createDataFrame([("q", "a b c d"), ("q", "b c d e")], "search_term string, product_title string")
    stops = spark.createDataFrame([], "token string")
    row = expansion.modal_title_trigram(pairs, stops).collect()[0]
    assert (row.alter_query, row.n) == ("b c d", 2)


def _dl(a, b):
    """Unrestricted Damerau-Levenshtein distance (brute force)."""
    inf = len(a) + len(b)
    da = {}
    d = [[inf] * (len(b) + 2) for _ in range(len(a) + 2)]
    for i in range(len(a) + 1):
        d[i + 1][0], d[i + 1][1] = inf, i
    for j in range(len(b) + 1):
        d[0][j + 1], d[1][j + 1] = inf, j
    for i in range(1, len(a) + 1):
        db = 0
        for j in range(1, len(b) + 1):
            i1, j1 = da.get(b[j - 1], 0), db
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost, db = 0, j
            d[i + 1][j + 1] = min(d[i][j] + cost, d[i + 1][j] + 1, d[i][j + 1] + 1,
                                  d[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1))
        da[a[i - 1]] = i
    return d[len(a) + 1][len(b) + 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(1, 12)), max_size=15), min_size=2, max_size=3))
def test_key_overlap_equals_set_regions(spark, tables):
    names = [f"t{i}" for i in range(len(tables))]
    frames = [(n, spark.createDataFrame([(v,) for v in vals], "product_uid bigint"))
              for n, vals in zip(names, tables)]
    got = {tuple(r[:len(names)]): r.n_products for r in profile.key_overlap(frames).collect()}
    sets = [{v for v in vals if v is not None} for vals in tables]
    for members in itertools.product([False, True], repeat=len(names)):
        if not any(members):
            continue
        inside = set.union(*sets)
        for s, m in zip(sets, members):
            inside = inside & s if m else inside - s
        assert got[members] == len(inside)
    assert sum(got.values()) == len(set.union(*sets))


def test_gram_table_survives_repartitioning(spark):
    # titles made up for the test, with repeats, an empty text and a NULL
    rows = [(1, "cordless drill kit"), (2, "drill bit set drill"), (3, ""), (4, None),
            (5, "cordless drill kit"), (6, "x")]
    df = spark.createDataFrame(rows, "product_uid bigint, product_title string")

    def table(d):
        out = phrases.gram_table(d, ["product_uid"], F.split(F.coalesce("product_title", F.lit("")), " +"),
                                 lambda t: phrases.contiguous_grams(t, 2, " "))
        return sorted(tuple(r) for r in out.collect())

    base = table(df)
    assert table(df.repartition(5)) == base
    assert table(df.coalesce(1)) == base


def test_spread_only_repartitions_narrow_inputs(spark):
    from shelfsense.functions.partitioning import spread
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, slots + 2)
    assert spread(narrow).rdd.getNumPartitions() == slots
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))
    keyed = spread(narrow.withColumnRenamed("id", "k"), "k")
    assert keyed.rdd.getNumPartitions() == slots and keyed.count() == 100


def test_grams_are_counted_within_their_text(spark):
    df = spark.createDataFrame([(1, "a b a b"), (1, "a b"), (2, "x"), (3, ""), (None, "a b"), (4, None)], "k int, t string")
    table = phrases.gram_table(df, ["k"], whitespace_tokens("t"), lambda t: phrases.contiguous_grams(t, 2))
    assert {tuple(r) for r in table.collect()} == {(1, "a b", 3), (1, "b a", 1), (2, "x", 1), (None, "a b", 1)}
    # an aggregation by gram would hold all grams of a task at once
    assert not re.search(r"Aggregate \[[^\]]*gram", table._jdf.queryExecution().optimizedPlan().toString())
