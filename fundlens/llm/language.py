"""Names the language of texts by a linear model of their letters.

A text is read as the runs of one to four characters in it, letters in lower case and all
else as single blanks, counted in a fixed number of hash buckets and weighted by how few
documents have them.  A multinomial logistic regression on these counts gives each language
a probability.  It is trained example by example with the follow-the-regularised-leader
rule, whose L1 part leaves most weights at zero.  A temperature, chosen on examples that
were kept out of the training, turns its scores into probabilities that hold.

Document frequencies come from all labelled documents.  The weights come from a bounded
sample of them, which is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LONGEST = 4  # characters of the longest runs
UNKNOWN = "und"
_PIECE = 1 << 20  # characters of a text taken at once


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """How often each bucket's character runs occur in ``text``; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, 0)
    after = np.append(True, is_letter[:-1])
    codes = np.concatenate(([0], codes[is_letter | after], [0])).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), _PIECE):
        piece, runs, found = codes[start:start + _PIECE + LONGEST - 1], None, []
        for n in range(LONGEST):
            rest = piece[n:]
            runs = rest if runs is None else runs[:len(rest)] * np.uint32(0x01000193) ^ rest
            found.append((runs[:_PIECE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    return counts


def features(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Counts weighted by rarity, at length 1."""
    weighted = counts * rarity
    return weighted / np.sqrt(weighted @ weighted)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 1.0, l1: float = 0.02,
          l2: float = 0.001, passes: int = 3) -> np.ndarray:
    """Weights, BUCKETS by ``classes``, from (buckets, values, class) examples.

    Every coordinate has its own step size, which falls with the gradients it has seen."""
    total, squares = np.zeros((2, BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            z, n = total[at], squares[at]
            w = weights(z, n)
            error = softmax(values @ w)
            error[label] -= 1
            slope = values[:, None] * error
            grown = n + slope ** 2
            total[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[at] = grown
    return weights(total, squares)


def best_temperature(scores: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> float:
    """The divisor of ``scores`` that makes the labels most likely."""
    def loss(log_t: float) -> float:
        right = softmax(scores / np.exp(log_t))[np.arange(len(labels)), labels]
        return -float(importance @ np.log(np.maximum(right, 1e-300)))

    low, high = -5.0, 5.0
    while high - low > 1e-3:
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


@dataclass(frozen=True)
class LanguageModel:
    """A score is a text's features times ``weights`` plus ``prior``; ``languages`` names the columns."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    prior: np.ndarray
    temperature: float


def _document_frequencies(docs: DataFrame, letters) -> tuple[np.ndarray, int]:
    """Number of documents that have each bucket, and of documents with a letter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = gram_counts(text.as_py(), letters.value)
                if counts is not None:
                    found[:BUCKETS] += counts > 0
                    found[BUCKETS] += 1
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found[buckets])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(BUCKETS + 1, np.int64)
    found[rows.bucket] = rows.n
    return found[:BUCKETS], int(found[BUCKETS])


def _sample(docs: DataFrame, languages: pd.DataFrame, most: int, letters) -> pd.DataFrame:
    """(lang, buckets, counts) of about ``most`` documents, as many of each language as there are or fit."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = gram_counts(text, letters.value)
                if counts is not None:
                    at = np.flatnonzero(counts)
                    rows.append((lang, at.astype(np.uint16).tobytes(), counts[at].astype(np.float32).tobytes()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.binary()))],
                                             names=["lang", "buckets", "counts"])

    share = (most / len(languages) / languages.n).clip(upper=1)
    shares = docs.sparkSession.createDataFrame(list(zip(languages.lang, share)), "wanted string, share double")
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30)
    # Copies of a text would teach nothing new, however many there are.
    chosen = docs.join(F.broadcast(shares), F.col("lang") == F.col("wanted")).where(draw < F.col("share")).select(
        "lang", "text").distinct()
    rows = chosen.mapInArrow(read, "lang string, buckets binary, counts binary")
    return rows.toArrow().to_pandas().sort_values(["lang", "buckets", "counts"], ignore_index=True)


def fit_languages(docs: DataFrame, learnable: Column | None = None, key: str = "doc_id", most: int = 10_000,
                  most_languages: int = 200) -> LanguageModel | None:
    """A model of the languages named in ``docs`` (key, text, lang), or None if there is nothing to learn.

    Only rows where ``learnable`` holds and neither text nor lang is null are used.  About
    ``most`` documents, chosen by a hash, train the weights and the temperature; the
    ``most_languages`` most frequent languages are learned."""
    rows = docs.where((F.lit(True) if learnable is None else learnable) & F.col("lang").isNotNull()).select(
        F.col(key).alias("id"), "text", "lang")
    languages = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(
        most_languages).toPandas()
    rows = rows.where(F.col("text").isNotNull())
    letters = docs.sparkSession.sparkContext.broadcast(letter_table())
    sample = _sample(rows, languages, most, letters) if len(languages) else languages
    if not len(sample):
        return None
    having, documents = _document_frequencies(rows, letters)
    rarity = np.log((1 + documents) / (1 + having)) + 1

    names = sorted(set(sample.lang))
    labels = sample.lang.map(names.index).to_numpy()
    examples = []
    for at, counts, label in zip(sample.buckets, sample.counts, labels):
        at = np.frombuffer(at, np.uint16).astype(int)
        values = np.frombuffer(counts, np.float32) * rarity[at]
        examples.append((at, values / np.sqrt(values @ values), label))
    kept_out = np.random.default_rng(1).random(len(examples)) < 0.2
    weights = train([e for e, out in zip(examples, kept_out) if not out], len(names))

    # The sample evens languages out; the prior gives them their shares back.
    importance = (languages.set_index("lang").n[names] / np.bincount(labels, minlength=len(names))).to_numpy()
    prior = np.log(importance / importance.mean())
    temperature = 1.0
    if kept_out.any():
        held = [e for e, out in zip(examples, kept_out) if out]
        scores = np.array([values @ weights[at] for at, values, _ in held]) + prior
        temperature = best_temperature(scores, labels[kept_out], importance[labels[kept_out]])
    return LanguageModel(names, rarity, weights, prior, temperature)


def name_languages(docs: DataFrame, model: LanguageModel | None, column: str = "language") -> DataFrame:
    """``docs`` with one more column, a struct: lang_pred and score (0 to 1) of each row's ``text``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything without a ``model``.  All rows stay, repeated ones too."""
    if model is None:
        return docs.withColumn(column, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))
    parts = docs.sparkSession.sparkContext.broadcast(
        (letter_table(), model.languages, model.rarity, model.weights, model.prior, model.temperature))

    @F.pandas_udf("lang_pred string, score double")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, languages, rarity, weights, prior, temperature = parts.value
        for texts in batches:
            yield pd.DataFrame(_named(texts, letters, languages, rarity, weights, prior, temperature),
                               columns=["lang_pred", "score"])
    return docs.withColumn(column, name("text"))


def _named(texts: Iterable[str | None], letters, languages, rarity, weights, prior, temperature) -> list[tuple[str, float]]:
    out = []
    for text in texts:
        counts = gram_counts(text, letters)
        if counts is None:
            out.append((UNKNOWN, 0.0))
            continue
        at = np.flatnonzero(counts)
        chances = softmax((features(counts[at], rarity[at]) @ weights[at] + prior) / temperature)
        best = int(chances.argmax())
        out.append((languages[best], float(chances[best])))
    return out
