"""How the sources of a language differ in their words.

A language's vocabulary are the terms found in enough of its documents.  The
sorted terms become minimal transducers, through which all texts run once more to
count each term in each source.  Sources are then compared by their smoothed
term shares, in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.ranking import global_row_number
from shelfsense.llm.storage import prepare_python, saved
from shelfsense.llm.term_transducer import Transducer

#: What lies between two terms.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Terms of one transducer (tens of MB at most).  A larger vocabulary has several, each with its own pass over the texts.
TERMS = 500_000
#: Found terms that a task gathers before it counts them and passes the counts on.
GATHERED = 4_000_000
#: Shares (sources x terms) that are compared at a time.
COMPARED = 40_000
#: Shares are counted in billionths, with so many occurrences added to every term.
SCALE, ADDED = 1_000_000_000, 5


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Rows ``(lang, term)`` for the terms in at least ``min_docs`` documents of a language."""
    terms = F.array_distinct(F.split(F.translate("text", UPPER, LOWER), BETWEEN))
    return docs.select("lang", F.explode(terms).alias("term")).where(F.col("term") != "") \
        .groupBy("lang", "term").count().where(F.col("count") >= min_docs).select("lang", "term")


def build_transducers(vocabulary: DataFrame) -> DataFrame:
    """Rows ``(part, automaton)`` for a table ``(term, ordinal)``; part n starts at ordinal n * ``TERMS``."""
    def build(terms: pd.DataFrame) -> pd.DataFrame:
        automaton = Transducer.build(sorted(t.encode() for t in terms["term"]))
        return pd.DataFrame({"part": terms["part"].iloc[:1], "automaton": [automaton.to_bytes()]})

    parts = vocabulary.withColumn("part", F.floor(F.col("ordinal") / TERMS))
    return parts.groupBy("part").applyInPandas(build, "part long, automaton binary")


def count_terms(docs: DataFrame, automaton: bytes, first: int) -> DataFrame:
    """Partial counts ``(lang, source, ordinal, n)`` of a transducer's terms, whose ordinals start at ``first``."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = Transducer.from_bytes(shared.value)
        groups: dict[tuple[str, str], int] = {}
        hits: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            keys, n = np.unique(np.concatenate(hits), return_counts=True)
            names = np.array([*groups], dtype=object).reshape(-1, 2)[keys // TERMS]
            hits.clear()
            return pd.DataFrame({"lang": names[:, 0], "source": names[:, 1], "ordinal": first + keys % TERMS, "n": n})

        for batch in batches:
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(batch["lang"], batch["source"])], dtype=np.int64)
            text, ordinal = transducer.read(list(batch["text"]))
            hits.append(group[text] * TERMS + ordinal)
            if sum(map(len, hits)) > GATHERED:
                yield counted()
        if hits:
            yield counted()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")) \
        .mapInPandas(count, "lang string, source string, ordinal long, n long")


def term_share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + ADDED) / (total + ADDED * terms)), exact for counts of any size."""
    above = (n + ADDED).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + ADDED * terms).cast("decimal(19,0)")
    return F.call_function("div", above, below) + 1


def distances(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows ``(lang, source, item, value)``: how far the term shares of two sources lie apart in all.

    ``counts`` has ``(lang, source, ordinal, share)`` for terms that a source has, ``sources`` has
    ``(lang, source, rest)`` with the share of all others.  A task compares the sources of a
    language over a block of terms, whose width falls with the number of sources.
    """
    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(COMPARED // most, 1)
    blocks = counts.withColumn("block", F.floor(F.col("ordinal") / width))
    everywhere = blocks.select("lang", "block").distinct().join(sources, "lang")         .select("lang", "source", F.lit(-1).cast("long").alias("ordinal"), F.col("rest").alias("share"), "block")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        source, names = pd.factorize(rows["source"])
        term, terms = pd.factorize(rows["ordinal"])
        rest = (rows["ordinal"] == -1).to_numpy()
        share = np.zeros((len(names), len(terms)), dtype=np.int64)
        share[source[rest]] = rows["share"].to_numpy()[rest, None]
        share[source[~rest], term[~rest]] = rows["share"][~rest]
        share[:, terms == -1] = 0
        apart = np.stack([np.abs(share - own).sum(axis=1) for own in share])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other],
                             "value": apart[one, other]})

    parts = blocks.unionByName(everywhere).groupBy("lang", "block") \
        .applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Rows ``(lang, source, part, item, value, rank)`` that compare the sources of every language.

    Terms are runs of ASCII letters, lower-cased, and of all characters beyond ASCII; those in at least
    ``min_docs`` documents of a language are kept.  A term's share in a group is its smoothed part
    of all kept terms there, in billionths.  Part ``pair`` ranks all other sources of the language by
    the sum of share differences over the kept terms.  Part ``term`` has the ``top_terms``
    terms that the source has more of than its language.  Ties go to the smaller item.
    Null texts, languages and sources count as empty, repeated rows as documents of their own;
    a language without kept terms has distances of zero.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = saved(frequent_terms(docs, min_docs), "frequent_terms")
    numbered = global_row_number(kept.select("term").distinct(), ["term"], "number")
    vocabulary = saved(numbered.select("term", (F.col("number") - 1).alias("ordinal")), "vocabulary")
    automata = saved(build_transducers(vocabulary), "transducers")
    kept = kept.join(vocabulary, "term").select("lang", "ordinal")
    partial = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    for part in range(-(-vocabulary.count() // TERMS)):
        automaton = automata.where(F.col("part") == part).first()["automaton"]
        partial = partial.union(count_terms(docs, bytes(automaton), part * TERMS))
    found = saved(partial.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
                  .join(kept, ["lang", "ordinal"], "left_semi"), "term_counts")

    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("ordinal").alias("terms"))
    sources = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms"), "sources")
    counts = found.join(sources, ["lang", "source"]) \
        .withColumn("share", term_share(F.col("n"), F.col("total"), F.col("terms")))
    rest = sources.where(F.col("terms").isNotNull()) \
        .select("lang", "source", term_share(F.lit(0), F.col("total"), F.col("terms")).alias("rest"))
    apart = distances(counts.select("lang", "source", "ordinal", "share"), rest)
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang") \
        .where(F.col("source") != F.col("item")).join(apart, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    by_source = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item")))

    whole = found.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")) \
        .join(sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang") \
        .select("lang", "ordinal", term_share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    more = counts.join(whole, ["lang", "ordinal"]).where(F.col("share") > F.col("usual")) \
        .select("lang", "source", "ordinal", (F.col("share") - F.col("usual")).alias("value")) \
        .withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "ordinal"))) \
        .where(F.col("rank") <= top_terms)
    terms = more.join(vocabulary, "ordinal") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.union(terms)
