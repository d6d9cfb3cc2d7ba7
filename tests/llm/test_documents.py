"""Language, passages, leaks, shards, licenses, quality and tokens on small tables made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelfsense.llm import decontamination, language_id, licenses, passages, quality, sentencepiece_codec, sharding
from shelfsense.llm.license_texts import TEMPLATES

ENGLISH = "the cat sat on the mat and the dog ran to the other house with them while it was raining there".split()
GERMAN = "der hund und die katze sind nicht auf dem dach weil es heute wieder schneit und kalt geworden ist".split()


def prose(words, seed, n=60):
    return " ".join(random.Random(seed).choices(words, k=n)) + "."


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def labelled(spark):
    return frame(spark, [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(60)])


def test_language_of_unseen_texts(spark, labelled):
    model = language_id.fit(labelled)
    odd = [(1, prose(ENGLISH, 901), None), (2, prose(GERMAN, 902), None), (3, None, "en"), (4, "", "en"),
           (5, "12 + 7!", "de"), (6, "qxzvjk wqpfgx zzxqjv vkxwqz " * 20, "en"), (7, prose(ENGLISH, 903, 60_000), None)]
    got = {r["doc_id"]: r for r in language_id.identify(frame(spark, odd), model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert [got[i]["lang_rejected"] for i in range(1, 8)] == [False, False, True, True, True, True, False]
    assert all(0 <= r["lang_score"] <= 1 for r in got.values())


def test_language_probabilities_sum_to_one(labelled):
    for model in language_id.fit(labelled).models.values():
        for context in (" th", "   ", "xyz", "ie "):
            high = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
            total = model.probability(model.levels[0].grams | np.uint64(high)).sum()
            unseen = model.probability(np.array([high | 0xFFFF], dtype=np.uint64))[0]
            # characters that only other languages have share the rest evenly
            assert total + unseen * (model.alphabet - len(model.levels[0].grams)) == pytest.approx(1, abs=1e-5)


def test_language_of_single_letters_and_rare_languages(spark, labelled):
    rare = frame(spark, [(100, "el niño y la niña", "es"), (101, "y el año", "es"), (102, "y", "es"), (103, "a", None)])
    model = language_id.fit(labelled.union(rare))
    assert set(model.typical) == {"de", "en", "es"}
    docs = frame(spark, [(1, "ñ", None), (2, "Y", None), (3, "\u0301", None), (4, "ß", None)]) \
        .select("*", F.lit(1).alias("prediction"), F.lit(2).alias("Prediction_"))
    got = language_id.identify(docs, model)
    assert got.columns == [*docs.columns, "lang_pred", "lang_score", "lang_rejected"]
    assert [r["lang_pred"] for r in got.orderBy("doc_id").collect()][:3] == ["es", "es", "und"]
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_no_labels_no_language(spark):
    docs = frame(spark, [(1, "some text", None)])
    assert language_id.fit(docs) is None
    assert language_id.identify(docs, None).first()["lang_pred"] == "und"


def test_repeated_passage_stays_once(spark):
    passage = "Every morning the old baker opened his door. " + "He sold warm bread to all who came by the river road while " \
              "the mill was still asleep and the first boats went down to the sea in the cold grey light of winter. "
    rows = [(2, "Something new here about other things and " + passage + "\nAnd an end.", "x"),
            (1, "First words. " + passage, "x"), (3, "Short. Short. Short.", "x"), (4, None, "x"), (5, "", "x"), (5, "", "x")]
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert got[1]["text"] == rows[1][1] and got[3]["text"] == rows[2][1] and got[4]["text"] is None
    assert got[2]["text"] == "Something new here about other things and And an end."
    (span,) = got[2]["removed_spans"]
    assert rows[0][1][span["start"]:span["end"]].strip() == passage.strip()


def test_later_copies_of_lines_go_at_any_length(spark):
    rng = random.Random(6)
    lines = ["Share this page", "share  this page!", "", "---", "über uns", "Über Uns", "x", "中文", *(prose(ENGLISH, i, 4) for i in range(9))]
    rows = [(rng.choice([i, i, None]), "\n".join(rng.choices(lines, k=rng.randrange(12))), "x") for i in range(60)]
    docs = frame(spark, rows).select("*", F.lit(1).alias("repeated"), F.lit("a").alias("row"), F.lit(2).alias("doc_key"))
    got = passages.remove_repeated_passages(docs, min_words=10_000)
    assert got.columns == [*docs.columns, "removed_spans"]
    key = {tuple(r)[:2]: r["k"] for r in docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k")).collect()}
    seen, want = set(), {}
    for doc_id, text in sorted(key, key=lambda r: (r[0] is not None, r[0] or 0, key[r])):
        kept = ""
        for line in text.splitlines(keepends=True):
            digest = "".join(c for c in line.lower() if c.isalnum())
            kept += line if digest not in seen or not digest else ""
            seen.add(digest)
        want[doc_id, text] = kept
    originals = {r["k"]: r["text"] for r in docs.select("text", F.xxhash64("doc_id", "text").alias("k")).collect()}
    cut = [(r["doc_id"], r["text"], r["removed_spans"]) for r in got.collect()]
    assert sorted(map(repr, ((d, t) for d, t, _ in cut))) == sorted(map(repr, ((r[0], want[r[0], r[1]]) for r in rows)))
    for doc_id, text, spans in cut:
        assert any(text == "".join(t[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(t)]))
                   for t in originals.values())
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_pieces_join_to_the_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    pieces = docs.select("text", passages.pieces_of(docs["text"]).alias("u")).collect()
    assert all("".join(r["u"]) == r["text"] for r in pieces)


def test_leaks_with_other_numbers_and_names(spark):
    item = "Anna buys 12 apples and gives 5 apples to her brother Paul before she walks 3 km home."
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    other = item.replace("Anna", "Maria").replace("12", "40").replace("5 ", "6 ").replace("Paul", "Otto")
    mixed = "Anna buys 12 apples and gives 12 apples to her brother Anna before she walks 12 km home."
    texts = [f"Some words before it {item} And after.", f"Before {other}", mixed.replace("5", "12"), prose(ENGLISH, 1), None, ""]
    got = decontamination.benchmark_leaks(frame(spark, [(i, t, "x") for i, t in enumerate(texts)]), items).collect()
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in got} == {(0, 7, True), (1, 7, False), (2, 7, False)}


def test_one_value_filled_in_two_ways_is_no_leak(spark):
    item = "Anna buys 12 apples and 5 pears at the market. Then Anna sells 12 apples and eats all of the pears."
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = [item.replace("5", "12"), item.replace("12", "5"), item.replace("Anna", "Maria"),
             item.replace("Anna buys 12", "Maria buys 40").replace("Anna sells 12", "Eva sells 60"), item]
    docs = frame(spark, [(i, t, "x") for i, t in enumerate(texts)])
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert {(r["doc_id"], r["verbatim"], r["coverage"]) for r in got} == {(0, False, 1), (1, False, 1), (2, False, 1), (4, True, 1)}
    assert decontamination.benchmark_leaks(docs.limit(0), items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_leaks_in_any_case_and_with_equal_new_numbers(spark):
    item = "Anna buys 12 apples and gives 5 apples to Paul. Then Maria sells 8 of them to Otto. How many apples has Anna now?"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    # slots outside the matched windows pair up by chance after the inserted words
    longer = item.replace("sells 8", "quickly sells 8")
    texts = [item.lower(), item.upper(), item.replace("12", "7").replace("5", "7"), longer, prose(ENGLISH, 1)]
    got = decontamination.benchmark_leaks(frame(spark, [(i, t, "x") for i, t in enumerate(texts)]), items).collect()
    assert {(r["doc_id"], r["verbatim"]) for r in got} == {(0, True), (1, True), (2, False), (3, True)}


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else prose(ENGLISH, i, 5 + i % 40), "x") for i in range(900)] + [(900, None, "x")]
    out = sharding.assign_shards(frame(spark, rows), 6).toPandas()
    by = out.groupby("shard")
    assert len(out) == 901 and len(by) == 6
    assert by["size"].sum().max() / by["size"].sum().mean() < 1.02
    assert all(sorted(own) == list(range(len(own))) for _, own in by["slot"])
    assert sharding.assign_shards(frame(spark, []), 6).count() == 0


def test_groups_below_a_shard_stay_whole(spark):
    # groups of 1 to 200 copies and one of 900; a shard holds about 500 texts of that length
    sizes = [1] * 300 + [20] * 10 + [90, 150, 200, 200, 240, 900]
    rows = [(i, prose(ENGLISH, g, 12), "x") for i, g in enumerate(g for g, n in enumerate(sizes) for _ in range(n))]
    docs = frame(spark, rows)
    out = docs.join(sharding.assign_shards(docs, 5), "doc_id").toPandas()
    shards, size = out.groupby("text")["shard"].nunique(), out.groupby("text")["size"].sum()
    room = out["size"].sum() / 5
    assert (shards[size <= room] == 1).all() and shards[size > room].tolist() == [int(np.ceil(size.max() / room))]
    assert out.groupby("shard")["size"].sum().max() / room < 1.1
    assert all(sorted(own) == list(range(len(own))) for _, own in out.groupby("shard")["slot"])


def test_license_notice_and_its_place(spark):
    text = "Code. Licensed under the Apache-License, version 2.0! More text."
    rows = [(1, text, "x"), (2, "We apache people like the license of version two.", "x"), (3, None, "x"), (4, "", "x")]
    (got,) = licenses.find_licenses(frame(spark, rows)).collect()
    assert (got["doc_id"], got["license"], text[got["start"]:got["end"]]) == (
        1, "Apache-2.0", "Licensed under the Apache-License, version 2.0")


def test_similar_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by " \
          "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    numbered = {name: text for name, text in TEMPLATES if name.startswith("BSD")}
    texts = {
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("Affero General Public License", 3),
        "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0", "CC-BY-3.0": "licensed under CC-BY 3.0.",
        **{name: text.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
           .replace("Neither the name of the copyright holder", "3. Neither the name of Example Works") for name, text in numbered.items()}}
    rows = [(i, f"Some code (c) 2020. {text} And more text.", name) for i, (name, text) in enumerate(texts.items())]
    rows += [(90, "Licensed under CC BY 2.5", None), (91, gnu.format("General Public License", 1), None), (92, "word " * 50_000, None)]
    docs = frame(spark, rows).select("*", F.lit(1).alias("license"), F.lit(1).alias("n"))
    got = {r["doc_id"]: r for r in licenses.find_licenses(docs).collect()}
    assert {i: r["license"] for i, r in got.items()} == {i: name for i, _, name in rows if name}
    for i, r in got.items():
        if rows[i][2].startswith("BSD"):
            assert rows[i][1][r["start"]:r["end"]] == texts[rows[i][2]].rstrip(".")
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    def doc(i):
        text = prose(ENGLISH, i, 40)
        return text if i % 4 else " ".join(w + "###" for w in text.upper().split())

    rows = spark.createDataFrame([(i, doc(i), int(i % 4 > 0)) for i in range(400)], "doc_id long, text string, label int")
    model = quality.fit(rows, rows.where("doc_id < 300"))
    scored = rows.select("doc_id", "label", quality.score(rows["text"], model, rows).alias("p")).where("doc_id >= 300").toPandas()
    assert ((scored["p"] > 0.5) == (scored["label"] == 1)).mean() > 0.95
    empty = frame(spark, [(1, None, "x"), (2, "", "x")])
    a, b = [r[0] for r in empty.select(quality.score(empty["text"], model, empty)).collect()]
    assert a == b and 0 <= a <= 1


def test_equal_texts_do_not_fill_the_examples(spark):
    rows = [(i, None if i % 3 == 0 else prose(ENGLISH, i, 5), i % 2) for i in range(3000)]
    some = quality.examples(spark.createDataFrame(rows, "doc_id long, text string, label int"), 300).toPandas()
    assert 200 < len(some) < 400 and 0.2 < some["text"].isna().mean() < 0.5


def test_tokens_equal_those_of_sentencepiece(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, original = sentencepiece_codec.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = [r["text"] for r in docs.select("text").collect()] + [
        "", " ", "a  b", "   x\n\n y ", "</s><s>[INST]", "日本語 🎉", "x" * 3000, "\t tab", "12 345"]
    ids = model.encode(texts)
    assert ids == original.encode(texts) and model.decode(ids) == texts
    out = sentencepiece_codec.tokenize(frame(spark, [(1, None, "x"), (2, "", "x"), (3, "One two", "x")]), model).collect()
    assert [r["restored"] for r in out] == [None, True, True] and [r["token_ids"] for r in out][:2] == [None, []]


def test_usual_cross_entropy_comes_from_every_text(spark):
    # words made up for the test
    texts = [f"{'ab' * (i % 7 + 1)} {'cde' * (i % 5 + 1)} {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(5000)]
    frame = spark.createDataFrame([("xx", t) for t in texts], "lang string, text string")
    model = language_id.fit(frame)
    letters = [r.t for r in frame.select(language_id.letters_only(F.col("text")).alias("t")).collect()]
    assert abs(model.typical["xx"][0] - model.score(letters)["cross_entropy"].mean()) < 1e-9
