"""License notices inside documents.

Each template's word windows are hashed and winnowed, and the fingerprints form
a small inverted index.  A document whose windows hit the index is aligned with
the template in a band around the hit; the alignment gives the share of the
template that was found and its place in the text.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.license_texts import TEMPLATES
from shelfsense.llm.storage import prepare_python

WINDOW, GUARANTEE, BAND = 3, 4, 6
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def _hashes(words: list[str]) -> list[int]:
    return [xxhash.xxh64_intdigest(" ".join(words[i: i + WINDOW])) for i in range(max(0, len(words) - WINDOW + 1))]


def winnowed(hashes: list[int]) -> set[int]:
    """Places of the fingerprints: the least hash of each ``GUARANTEE`` neighbouring ones, the last on ties."""
    spans = range(max(1, len(hashes) - GUARANTEE + 1)) if hashes else range(0)
    return {min(range(i, min(i + GUARANTEE, len(hashes))), key=lambda j: (hashes[j], -j)) for i in spans}


def align(template: list[str], words: list[str], shift: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order near the diagonal ``shift``, and the first and last place used.

    Word ``i`` of the template may stand up to ``BAND`` places off ``shift + i``.  Of equally
    good alignments the one that ends first and starts last is taken.
    """
    # best alignment so far by the last place used: (words matched, -length, first place)
    best: dict[int, tuple[int, int, int]] = {}
    # of the alignments that end before the band: the one to continue, and the one to report with its last place
    before, result = (0, 0, 0), (0, 0, 0, 0)
    for i in range(len(template) + 1):
        low = shift + i - BAND if i < len(template) else len(words)
        for at in [k for k in best if k < low]:
            value = best.pop(at)
            before = max(before, value, key=lambda v: (v[0], v[2]))
            result = max(result, (*value, at), key=lambda v: (v[0], v[1], -v[3]))
        new = {}
        for at in range(max(0, low), min(len(words), shift + i + BAND + 1)):
            if i < len(template) and words[at] == template[i]:
                n, _, start = max((before, *(v for k, v in best.items() if k < at)), key=lambda v: (v[0], v[2]))
                start = start if n else at
                new[at] = (n + 1, start - at, start)
        for at, value in new.items():
            best[at] = max(value, best.get(at, value))
    n, _, start, last = result
    return n, start, last


def _one_of(texts: list[str]) -> str:
    """A pattern for texts that begin with one of ``texts``; common beginnings are tried once."""
    if len(texts) == 1 or "" in texts:
        return min(texts)
    return "(?:" + "|".join(letter + _one_of([t[1:] for t in own])
                            for letter, own in groupby(sorted(texts), key=lambda t: t[0])) + ")"


def numbers(words: list[str]) -> Counter[str]:
    return Counter(w for w in words if w.isdecimal())


def scan(text: str, index: dict[int, list[tuple[int, int]]], templates: list[tuple[str, list[str]]],
         min_coverage: float) -> list[dict[str, object]]:
    """The notices of a text; of overlapping ones the longest match with the fewest foreign words counts.

    Numbers tell versions apart, so a notice must hold all those of its template.
    """
    spots = list(_WORD.finditer(text))
    words = [m.group().lower() for m in spots]
    tried, found = set(), []
    for at, code in enumerate(_hashes(words)):
        for number, place in index.get(code, ()):
            if (number, (at - place) // BAND) in tried:
                continue
            tried.add((number, (at - place) // BAND))
            name, template = templates[number]
            n, start, last = align(template, words, at - place)
            if n / len(template) >= min_coverage and numbers(template) <= numbers(words[start: last + 1]):
                foreign = last + 1 - start - n
                found.append((n - foreign, n / len(template), -start, last, name))
    out: list[dict[str, object]] = []
    taken: list[tuple[int, int]] = []
    for _, share, start, last, name in sorted(found, reverse=True):
        if all(last < a or -start > b for a, b in taken):
            taken.append((-start, last))
            out.append({"license": name, "coverage": share, "start": spots[-start].start(), "end": spots[last].end()})
    return sorted(out, key=lambda x: x["start"])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """One row ``(doc_id, license, coverage, start, end)`` for each notice in each row of ``docs``.

    ``start`` and ``end`` are character offsets.  A notice counts from ``min_coverage`` of its template's words on.
    Null and empty texts have none, and repeated rows repeat their results.
    """
    prepare_python(docs.sparkSession)
    known = [(name, _WORD.findall(text.lower())) for name, text in templates or TEMPLATES]
    index: dict[int, list[tuple[int, int]]] = {}
    for number, (_, words) in enumerate(known):
        codes = _hashes(words)
        for place in sorted(winnowed(codes)):
            index.setdefault(codes[place], []).append((number, place))
    # a text without any indexed window cannot hold a notice; this spares most texts the scan
    windows = sorted({" ".join(words[p: p + WINDOW]) for _, words in known for p in winnowed(_hashes(words))})
    plain = F.regexp_replace(F.concat(F.lit(" "), F.lower("text")), r"[^\p{L}\p{M}\p{N}]+", " ")
    possible = plain.rlike(f" {_one_of(windows)}")

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def notices(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t, index, known, min_coverage) for t in texts])

    return docs.where(possible).select("doc_id", F.explode(notices("text")).alias("n")).select("doc_id", "n.*")
