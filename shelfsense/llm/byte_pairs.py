"""Byte-level BPE: encoding and decoding of text columns.

A text is cut into words, and each word starts as single bytes.  The parts of a word
and the merge ranks at their boundaries stand in two contiguous arrays.  The
smallest rank is found by scanning, its boundary goes, and the ranks on both
sides are looked up anew.  That is quadratic in the word's length but quick for
short words; long ones keep their ranks in a heap and get the same parts.
"""

from __future__ import annotations

import heapq
import itertools
import json
from array import array

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import prepare_python

#: How a text is cut into words: letters, digits, contractions, other signs, white space.
WORDS = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]+" \
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Words of more bytes are merged with a heap.
SHORT = 400
#: Words that a task keeps with their ids (about 50 MB).
REMEMBERED = 300_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words(dict[str, bytes]):
    """The packed ids of words, found when first asked for."""

    def __init__(self, codec: Codec) -> None:
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        short = len(raw) <= SHORT
        parts = self.codec.merged(raw) if short else self.codec.merged_long(raw)
        ids = array("I", parts).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if short:
            self[word] = ids
        return ids


class Codec:
    """A byte-level BPE vocabulary.

    ``tokens`` has the bytes of every id and ``merges`` the pairs of ids that may join, by rank, each with the
    id that they form.  Texts in ``special`` stand for one id each.
    """

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int, int]], special: dict[str, int]) -> None:
        self.tokens, self.merges, self.special = tokens, merges, special
        self.rank = {left << 32 | right: i for i, (left, right, _) in enumerate(merges)}
        self.joined = [whole for *_, whole in merges]
        self.single = {t[0]: i for i, t in tokens.items() if len(t) == 1}
        self.words = Words(self)
        self.pattern = regex.compile(WORDS)
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

    def __reduce__(self) -> tuple[type[Codec], tuple[dict[int, bytes], list[tuple[int, int, int]], dict[str, int]]]:
        return Codec, (self.tokens, self.merges, self.special)

    def merged(self, word: bytes) -> list[int]:
        """The ids of a short word: its parts and their ranks stand in two arrays, and the least rank is scanned for."""
        rank, never = self.rank.get, len(self.merges)
        parts = [self.single[b] for b in word]
        ranks = [rank(a << 32 | b, never) for a, b in itertools.pairwise(parts)]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i] = self.joined[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 32 | parts[i + 1], never)
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | parts[i], never)
        return parts

    def merged_long(self, word: bytes) -> list[int]:
        """The same for a word of any length: a heap of ranks over linked parts."""
        parts, n = [self.single[b] for b in word], len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < n:
                rank = self.rank.get(parts[a] << 32 | parts[b])
                if rank is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(n):
            offer(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] == left and b < n and parts[b] == right:
                parts[a], parts[b] = self.joined[rank], -1
                after[a] = after[b]
                before[after[a]] = a
                offer(before[a])
                offer(a)
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        out = []
        for i, piece in enumerate(self.around.split(text) if self.special else [text]):
            if i % 2:
                out.append(array("I", [self.special[piece]]).tobytes())
            else:
                out.extend(map(self.words.__getitem__, self.pattern.findall(piece)))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, array("I", packed))).decode("utf-8", "replace")


def load_codec(path: str) -> Codec:
    """Read a byte-level BPE vocabulary, a JSON file of the ``tokenizers`` library on the driver.

    Files whose settings would change the ids in ways not rebuilt here are refused.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, cutter = spec["model"], spec["pre_tokenizer"] or {}
    known = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if model.get("type", "BPE") != "BPE" or spec["normalizer"] or any(cutter.get(k) != v for k, v in known.items()):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    alphabet = byte_alphabet()

    def raw(token: str) -> bytes:
        return bytes(alphabet[c] for c in token)

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = {token: i for token, i in model["vocab"].items() if token not in special}
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    tokens = {i: raw(token) for token, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    return Codec(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in merges], special)


def decoded(packed: Column, codec: Codec) -> Column:
    """The texts of packed token ids; null stays null."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(codec.decode, na_action="ignore")

    return decode(packed)


def tokenize(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``packed_ids``, ``n_tokens`` and ``decoded`` to documents.

    The ids are packed as little-endian 32-bit integers, the form in which training jobs map token
    files into memory; ``decoded`` is the text that they stand for.  Null texts give null,
    empty ones no ids.  Input columns with the names of added ones are replaced.
    """
    prepare_python(docs.sparkSession)

    @F.pandas_udf("packed_ids binary, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        packed = texts.map(codec.encode, na_action="ignore")
        return pd.DataFrame({"packed_ids": packed, "decoded": packed.map(codec.decode, na_action="ignore")})

    added = ["packed_ids", "n_tokens", "decoded"]
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"), encode("text").alias("coded"))
    return rows.select("row.*", "coded.packed_ids", (F.octet_length("coded.packed_ids") / 4).cast("long").alias("n_tokens"),
                       "coded.decoded")
