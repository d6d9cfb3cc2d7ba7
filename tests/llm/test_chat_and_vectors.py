"""Chat round trips and vector search against brute force; all rows are made up for the tests."""

import math

import numpy as np

from shelfsense.llm import chat_format, vector_search


def test_turns_survive_formatting(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_sep|>\\", "\\\\<", "", "a\nb", "<<SYS>> [\\INST]", None]
    rows = [(1, i, ["user", "assistant", "assistant"][i % 3], t) for i, t in enumerate(texts)]
    rows += [(2, None, None, "x"), (2, 1, "assistant", "y"), (2, 1, "assistant", "y"), (None, 0, "us<|im_sep|>er", "z")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r[0]: r[1:] for r in out.select("conv_id", chat_format.read_turns(out["formatted"]),
                                           chat_format.read_loss(out["segments"]), "formatted").collect()}
    for conv, (turns, loss, formatted) in got.items():
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in turns] == want
        assert loss == "".join(t for role, t in want if role == "assistant")
        assert "[INST]" not in formatted and "</s>" not in formatted
    assert got[1][2].count(chat_format.NEXT) == 2


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24)) + 3 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    x[100:160] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5001, None), (5002, []), (5003, [0.0] * 24), (5004, [math.nan] * 24), (5005, [None] * 24), (5006, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = vector_search.search(table, table.where("vec_id % 20 = 0 or vec_id > 5000"), 10, list_size=100, probes=12).toPandas()
    hits = 0
    for q, own in out.groupby("query_id"):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -np.round(scores, 9))) if i != q][:10]
        hits += len(set(order) & set(own["vec_id"]))
        assert sorted(own["rank"]) == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert out["query_id"].nunique() == 150 and hits >= 0.9 * 1500
    assert vector_search.search(table.where("vec_id > 5006"), table, 10).count() == 0


def test_search_finds_the_nearest_among_many_lists(spark):
    x = np.random.default_rng(4).normal(size=(6000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = vector_search.search(table, table.where("vec_id % 20 = 0"), 10, list_size=20).toPandas()
    hits = 0
    for q, own in out.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(own["vec_id"]))
    assert out["query_id"].nunique() == 300 and hits >= 0.9 * 3000
