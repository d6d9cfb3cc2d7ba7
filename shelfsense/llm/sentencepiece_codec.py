"""SentencePiece models on the ``tokenizers`` library: encoding and decoding of text columns.

The model file is read once by the driver.  Its normaliser, white-space marker,
pieces with their scores and byte fallback are rebuilt as a ``tokenizers``
pipeline, which travels to the tasks as JSON and encodes each batch with
several threads.  Both unigram and BPE models are supported.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers

from shelfsense.llm.storage import prepare_python, unused_name

MARK = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
#: Words that a Python process keeps with their ids (about 30 MB).
REMEMBERED = 100_000
_LINES = 64
_WORD = re.compile(rf"\n|[ {MARK}]*[^ {MARK}\n]+|[ {MARK}]+")


def _merges(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces to a third, best result first."""
    found = [(-scores[whole], pieces[whole[:i]], pieces[whole[i:]], whole[:i], whole[i:])
             for whole in scores for i in range(1, len(whole)) if whole[:i] in scores and whole[i:] in scores]
    return [(left, right) for *_, left, right in sorted(found)]


def load_model(path: str) -> Codec:
    """Rebuild the SentencePiece model file at ``path`` (a local file of the driver)."""
    spec = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        spec.ParseFromString(f.read())
    kind, fallback = spec.trainer_spec.model_type, spec.trainer_spec.byte_fallback
    ids = {p.piece: i for i, p in enumerate(spec.pieces)}
    unknown = next(i for i, p in enumerate(spec.pieces) if p.type == _UNKNOWN)
    if kind == _UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in spec.pieces], unknown, fallback)
    elif kind == _BPE:
        scores = {p.piece: p.score for p in spec.pieces if p.type == _NORMAL}
        model = models.BPE(ids, _merges(ids, scores), unk_token=spec.pieces[unknown].piece, fuse_unk=True,
                           byte_fallback=fallback)
    else:
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    out = Tokenizer(model)
    rules = spec.normalizer_spec
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    # a piece that crosses the border of two words or lines would need the whole text
    apart = not steps and not any(MARK in p.piece.lstrip(MARK) or "\n" in p.piece for p in spec.pieces)
    if rules.add_dummy_prefix and not apart:
        steps.append(normalizers.Prepend(MARK))
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    surface = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode()
               for p in spec.pieces]
    return Codec(out.to_str(), surface, rules.add_dummy_prefix, apart)


@functools.lru_cache(maxsize=2)
def _rebuilt(json: str) -> tuple[Tokenizer, dict[str, tuple[int, ...]]]:
    """The tokenizer and the words encoded so far, one of each for a Python process."""
    out = Tokenizer.from_str(json)
    out.encode_special_tokens = True
    return out, {}


@dataclass(frozen=True)
class Codec:
    """``apart``: words can be encoded one by one, and common ones remembered."""
    json: str
    surface: list[bytes]
    prefix: bool
    apart: bool

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each whole text; strings such as ``</s>`` are ordinary text."""
        tokenizer, known = _rebuilt(self.json)

        def batch(values: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(values, add_special_tokens=False)]

        if not self.apart:
            return batch(texts)
        if "\n" not in known:
            known["\n"] = tuple(*batch(["\n"]))
        line, = known["\n"]
        split = [_WORD.findall(" " + t if self.prefix and t else t) for t in texts]
        found = [list(map(known.get, words)) for words in split]
        new = list({w for words, ids in zip(split, found, strict=True) if None in ids
                    for w, one in zip(words, ids, strict=True) if one is None})
        # a call for each word would cost more than the word, so they travel as lines
        lines = batch(["\n".join(new[i: i + _LINES]) for i in range(0, len(new), _LINES)])
        ids = itertools.chain.from_iterable([*one, line] for one in lines)
        coded = {w: tuple(itertools.takewhile(line.__ne__, ids)) for w in new}
        known.update(itertools.islice(coded.items(), max(0, REMEMBERED - len(known))))
        return [list(itertools.chain.from_iterable(
            coded[w] if one is None else one for w, one in zip(words, ids, strict=True)))
            for words, ids in zip(split, found, strict=True)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts of token ids; bytes that are no UTF-8 become U+FFFD."""
        texts = (b"".join([self.surface[i] for i in one]).decode("utf-8", "replace") for one in ids)
        return [t.removeprefix(" ") if self.prefix else t for t in texts]


def tokenize(docs: DataFrame, model: Codec) -> DataFrame:
    """Add ``token_ids`` and ``restored``: whether decoding the ids gives back the text.

    Whole texts are encoded; strings such as ``</s>`` in a text are ordinary text.  A null text
    has null in both columns, an empty one no ids.  Columns of these names are replaced.
    """
    prepare_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("restored", T.BooleanType()))
    def coded(texts: pd.Series) -> pd.DataFrame:
        given = texts.fillna("").tolist()
        ids = shared.value.encode(given)
        back = shared.value.decode(ids)
        return pd.DataFrame({"ids": ids, "restored": [a == b for a, b in zip(given, back, strict=True)]})

    name, known = unused_name(docs, "coded"), F.col("text").isNotNull()
    return docs.withColumn(name, coded("text")).withColumns({
        "token_ids": F.when(known, F.col(name)["ids"]),
        "restored": F.when(known, F.col(name)["restored"])}).drop(name)
