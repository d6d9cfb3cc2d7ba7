"""Fill-in-the-middle texts, byte-level BPE and word differences of sources, on rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfsense.llm import byte_pairs, fill_in_middle, jobs, source_divergence
from shelfsense.llm.term_transducer import Transducer

ODD = [None, "", "\n", "\n\n\n", "no line end", "ends\n", "é\n中文\r\n🎉 a\n\nlast", "has <S> inside\n", "x" * 70_000 + "\ny",
       "line\n" * 30_000, "12345678\n", "1234567\n8", "\x00\n\x80\n"]
UNIT = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


@pytest.mark.parametrize("unit", sorted(UNIT))
def test_cuts_are_those_of_a_plain_loop(spark, unit):
    rng = random.Random(3)
    rows = [(rng.choice(ODD) if i % 2 else "".join(rng.choices("ab é中🎉\n", k=rng.randrange(40))), rng.randrange(1 << 32),
             rng.randrange(1 << 32)) for i in range(400)]
    df = spark.createDataFrame([(t or "", a, b) for t, a, b in rows], "text string, a long, b long")
    got = df.select("*", fill_in_middle.cut_places(F.col("text"), F.col("a"), F.col("b"), unit).alias("at")).collect()
    for r in got:
        units = re.findall(UNIT[unit], r["text"])
        start, end = (len("".join(units[:k]).encode()) for k in sorted((r["a"] % (len(units) + 1), r["b"] % (len(units) + 1))))
        assert r["at"].asDict() == {"units": len(units), "start": start, "end": end}


def test_rearranged_texts_come_back(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD * 3)] + [(None, "a\nb\n", "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, units string").withColumn("cut", F.lit(1))
    out = fill_in_middle.fill_in_middle(docs, share=80)
    assert out.columns == ["doc_id", "text", "cut", "units", "fim_form", "fim_text", "prefix_chars", "middle_chars"]
    got = out.withColumn("back", fill_in_middle.restored(F.col("fim_text"), F.col("fim_form"))).collect()
    assert len(got) == len(rows) and all(r["back"] == (r["text"] or "") for r in got)
    assert {r["fim_form"] for r in got} == {"plain", "psm", "spm"}
    assert all(r["fim_form"] == "plain" for r in got if not r["text"] or "<S>" in r["text"])
    assert all((r["prefix_chars"] is None) == (r["fim_form"] == "plain") for r in got)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_library(spark, vocabulary):
    codec, library = byte_pairs.load_codec(vocabulary), Tokenizer.from_file(vocabulary)
    rng = random.Random(5)
    signs = "abc'st  \t\n\r\x1c\x85  　Éé中ßा़🎉½²٣٤.,-_<|>"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(2000)] + [
        "<|endoftext|>", "a<|endoftext|> <|endoftext", "we'll don't IT'S", "ab" * 5000, "é" * 900 + " " * 2000 + "z"]
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, n_tokens double")
    out = byte_pairs.tokenize(rows, codec)
    got = out.withColumn("back", byte_pairs.decoded(F.col("packed_ids"), codec)).orderBy("doc_id").collect()
    ids = [np.frombuffer(r["packed_ids"], "<u4").tolist() for r in got[:len(texts)]]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [r["back"] for r in got] == [r["decoded"] for r in got] == [*texts, None, ""]
    assert [r["n_tokens"] for r in got] == [*map(len, ids), None, 0]


def test_scanned_and_heaped_merges_agree(vocabulary):
    codec, rng = byte_pairs.load_codec(vocabulary), random.Random(1)
    for _ in range(500):
        word = bytes(rng.choices(b"aeinrst th", k=rng.randrange(1, 80)))
        assert codec.merged(word) == codec.merged_long(word)


def test_transducer_numbers_sorted_terms():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abé中", k=rng.randint(1, 6))).encode() for _ in range(800)})
    automaton = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    texts = [" ".join(t.decode() for t in rng.sample(terms, 40)).upper().replace("É", "é").encode() + b" unknown aaaaaaaaa" for _ in range(9)]
    text, ordinal = automaton.read([*texts, b""])
    want = [(i, terms.index(w.lower())) for i, t in enumerate(texts) for w in t.split() if w.lower() in terms]
    assert list(zip(text.tolist(), ordinal.tolist())) == want
    assert len(automaton.final) < len({t[:i] for t in terms for i in range(len(t) + 1)})
    assert not len(Transducer.build([]).read([b"a b"])[0])


def compared(rows, min_docs, top):
    """The comparison of sources in plain Python."""
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, text, lang, source in rows]
    docs = [(lang, source, [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in terms]) for lang, source, terms in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        found_in = Counter(t for d in own for t in set(d[2]))
        kept = [t for t, n in found_in.items() if n >= min_docs]

        def shares(terms):
            n = Counter(t for t in terms if t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (n.total() + 5 * len(kept)) for t in kept}, n

        usual, _ = shares(t for d in own for t in d[2])
        by_source = {s: shares(t for d in own if d[1] == s for t in d[2]) for s in {d[1] for d in own}}
        for s, (p, n) in by_source.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, (q, _) in by_source.items() if o != s)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if n[t] and p[t] > usual[t])[:top]
            out |= {(lang, s, part, item.decode(), -v, i) for part, rows in (("pair", pairs), ("term", terms))
                    for i, (v, item) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize("terms_at_a_time", [source_divergence.TERMS, 7])
def test_sources_compared_as_in_plain_python(spark, monkeypatch, terms_at_a_time):
    monkeypatch.setattr(source_divergence, "TERMS", terms_at_a_time)
    monkeypatch.setattr(source_divergence, "COMPARED", 40)
    rng = random.Random(4)
    words = "The the THE éclair Éclair naïve x-ray 中文 a_b c3po über Zoo zoo apple pear plum fig".split()
    rows = [(i, " ".join(rng.choices(words, k=12)), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "é", None]))
            for i in range(80)] + [(90, None, "en", "silent"), (91, "", "fr", "s1"), (92, "rare", "fr", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("rank", F.lit("x"))
    got = source_divergence.source_divergence(docs, 10, 4).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == compared(rows, 10, 4)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_queries_return_one_row_for_each_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, folder, "documents").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).collect()
    want = {r["doc_id"]: r["sha"] for r in docs}
    for query, column in ((jobs.rearranged_documents, "restored_sha256"), (jobs.byte_pair_tokens, "decoded_sha256")):
        assert {r["doc_id"]: r[column] for r in query(spark, folder).collect()} == want
