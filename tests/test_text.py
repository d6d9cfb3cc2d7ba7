"""Text normalisation, matching and stemming on hand-worked examples."""

import pytest
from pyspark.sql import functions as F
from shelfsense.functions.text import (eligible_query_tokens, hit_count, normalize_text,
                                       occurrence_count, split_glued_words)

NORMALIZED = [
    ("DeWalt", "de walt"), ("LED", "l ed"), ("end.Next", "end next"), ("12 inches", "12in."),
    ("1/2 in.", "1/2in."), ("5'", "5in."), ("5''", "5in. '"), ("3 inserts", "3in. serts"),
    ("10 square feet", "10sq.ft."), ("2 lbs 3 ounces 4 cm 5 mm", "2lb. 3oz. 4cm. 5mm."),
    ("10 sq. ft.", "10 sq. ft."), ("5 millimeters", "5 millimeters"), ("18-Volt", "18-volt"),
    ("2X4", "2 xby 4"), ("4 ft. x 8 ft.", "4ft. xby 8ft."), ("3*5", "3 xby 5"),
    ("box12", "bo xby 12"), ("side by side", "side xby side"), ("4 galvanized", "4gal. vanized"),
    ("90 degrees 12 volts 60 watts 15 amps", "90deg. 12volt. 60watt. 15amp."),
]


def test_normalisation_examples(spark):
    df = spark.createDataFrame(NORMALIZED, "raw string, want string")
    rows = df.select("want", F.trim(normalize_text("raw")).alias("got")).collect()
    assert [(r.got) for r in rows] == [r.want for r in rows]


def test_glued_words_keep_null(spark):
    df = spark.createDataFrame([(None,), ("patioMulch",)], "t string")
    assert [r[0] for r in df.select(split_glued_words("t")).collect()] == [None, "patio mulch"]


MATCHES = [
    ("red bolt", "red bolt bolt", 2, 3), ("a 4 rod", "a 14 product", 2, 2), ("rod rod", "rod", 2, 2),
    ("aa", "aaaaa", 1, 2), ("red", "Red", 0, 1), ("ll", "null", 1, 1), ("", "abc", 0, 0),
    ("2in.", "2inx", 0, 0), ("(ab", "x (ab", 1, 1), (None, "abc", 0, 0), ("abc", None, 0, 0),
]


def test_match_counts(spark):
    df = spark.createDataFrame(MATCHES, "q string, f string, hits int, occ int")
    toks = eligible_query_tokens("q")
    rows = df.select("hits", "occ", hit_count(toks, "f").alias("h"),
                     occurrence_count(toks, F.lower("f")).alias("o")).collect()
    assert [(r.h, r.o) for r in rows] == [(r.hits, r.occ) for r in rows]


# Examples from the published description of the algorithm (Porter, 1980).
STEMS = dict(
    caresses="caress", ponies="poni", ties="ti", caress="caress", cats="cat", feed="feed",
    agreed="agre", plastered="plaster", bled="bled", motoring="motor", sing="sing",
    conflated="conflat", troubled="troubl", sized="size", hopping="hop", tanned="tan",
    falling="fall", hissing="hiss", fizzed="fizz", failing="fail", filing="file", happy="happi",
    sky="sky", relational="relat", conditional="condit", rational="ration", valenci="valenc",
    hesitanci="hesit", digitizer="digit", conformabli="conform", radicalli="radic",
    differentli="differ", vileli="vile", analogousli="analog", vietnamization="vietnam",
    predication="predic", operator="oper", feudalism="feudal", decisiveness="decis",
    hopefulness="hope", callousness="callous", formaliti="formal", sensitiviti="sensit",
    sensibiliti="sensibl", triplicate="triplic", formative="form", formalize="formal",
    electriciti="electr", electrical="electr", hopeful="hope", goodness="good", revival="reviv",
    allowance="allow", inference="infer", airliner="airlin", gyroscopic="gyroscop",
    adjustable="adjust", defensible="defens", irritant="irrit", replacement="replac",
    adjustment="adjust", dependent="depend", adoption="adopt", homologou="homolog",
    communism="commun", activate="activ", angulariti="angular", homologous="homolog",
    effective="effect", bowdlerize="bowdler", probate="probat", rate="rate", cease="ceas",
    controll="control", roll="roll", generalizations="gener", oscillators="oscil",
    be="be", syzygy="syzygi", xby="xby",
)


@pytest.mark.parametrize("text,want", [
    ("U.S.A steelDoor end.Next", "u s.a steel door end next"),
    ("12in x 3.5 FT.", "12in. xby 3.5 f t."), ("5'' 7sq ft", "5in. ' 7sq.ft. "), ("2*4 by 6", "2 xby 4 xby 6")])
def test_rules_side_by_side(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(normalize_text("t").alias("n")).first().n
    assert got == want
