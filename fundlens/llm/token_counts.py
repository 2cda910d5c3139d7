"""Token counts of whole texts for a SentencePiece BPE vocabulary.

A BPE merge needs its result in the vocabulary, and no piece of these
vocabularies has a blank after another character.  So no merge crosses the
start of a run of blanks, and a text's count is the sum over its pre-tokens: a
run of blanks with the characters up to the next blank.  Most pre-tokens are
single vocabulary pieces.  Which ones is settled once, ahead of the scan, by
encoding every candidate alone; only the others are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import text_of

MARK = "▁"  # how the vocabulary writes a blank
_PRE_TOKEN = re.compile(" *[^ ]+| +$")


def whole_tokens(model: bytes) -> list[str]:
    """The pre-tokens, without their first blank, that encode alone as one token."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    crossing = [p for p in pieces if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces that join words can't be counted by pre-token, such as {crossing[0]!r}")
    words = [p[1:].replace(MARK, " ") for p in pieces if p.startswith(MARK) and len(p) > 1]
    return [w for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1]


class PreTokenCounts:
    """Token counts of texts: known pre-tokens by look-up, all others by merging.

    At most about ``kept`` merged counts are remembered at a time, and texts
    are taken in groups of about ``characters``, which bounds the memory."""

    def __init__(self, model: bytes, whole: list[str], kept: int = 500_000, characters: int = 2_000_000):
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._whole = dict.fromkeys(["", *whole], 1)  # "": a single blank at the end of a text
        self._known = dict(self._whole)
        self._kept, self._characters = kept, characters

    def count(self, texts: Iterable[str]) -> list[int]:
        counts, group, size = [], [], 0
        for text in texts:
            group.append(_pre_tokens(text))
            size += len(text)
            if size > self._characters:
                counts += self._count_group(group)
                group, size = [], 0
        return counts + self._count_group(group)

    def _count_group(self, texts: list[list[str]]) -> list[int]:
        if len(self._known) > len(self._whole) + self._kept:
            self._known = dict(self._whole)
        new = list(set().union(*texts).difference(self._known))
        self._known.update(zip(new, map(len, self._encode(new, num_threads=1))))
        return [sum(map(self._known.__getitem__, words)) for words in texts]


def _pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first blank."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    words = text.split(" ")
    if "" in words:  # runs of blanks
        words = [w[1:] for w in _PRE_TOKEN.findall(" " + text)]
    return words


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    ``model_path`` is a SentencePiece BPE model with a leading blank and no text
    normalisation.  Counts equal the library's, without begin or end tokens.
    Null texts count as empty: 0 bytes, 0 tokens.  Columns of the same names are
    replaced; all rows stay, repeated ones too."""
    with open(model_path, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PreTokenCounts(*shared.value)
        for texts in batches:
            yield pd.Series(counts.count(texts), dtype="int64")

    return docs.withColumns({"n_bytes": F.octet_length(text_of(text)).cast("long"), "n_tokens": tokens(text_of(text))}
                            ).withColumn("over_limit", F.col("n_tokens") > limit)
