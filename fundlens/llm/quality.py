"""Document quality rules whose cutoffs carry a guarantee.

A rule rejects a document whose signal exceeds a cutoff.  Cutoffs come from
labelled documents kept apart for it: an exact binomial test has to show that a
cutoff rejects less than a set share of the good documents.  The test is made
for each rule and language, at a level divided by their number.  Within one, it
goes from the mildest cutoff on and stops at the first failure, so trying many
cutoffs costs no further correction.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import discard, materialised, text_of

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_TO_BLANK = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
SIGNALS = ("symbols", "capitals", "harmful")
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SIGNALS = ", ".join(f"{s} double" for s in SIGNALS)


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(_TO_BLANK).split()


def measure(text: str, harmful: frozenset[bytes] = frozenset()) -> tuple:
    """The five counts and three signals of a text.

    Words end at ASCII blanks.  n_repeat_words counts the words inside three-word
    windows that occur twice or more, n_dup_lines the lines with a word that equal
    an earlier line.  Signals are the shares of symbols and of capitals among
    the bytes, and the number of different harmful words."""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    size = max(1, len(raw))
    hits = len(harmful.intersection(plain_words(text))) if harmful else 0
    return (len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), repeated,
            symbols / size, (len(raw) - len(raw.translate(None, CAPITALS))) / size, float(hits))


def harmful_words(labelled: DataFrame) -> frozenset[bytes]:
    """Words that mark documents labelled toxic: at least 20 times as common there.

    ``labelled`` has text and toxic.  A word needs 2% of the toxic documents and
    five of them at least, so there are at most 50 times as many as a document has words."""
    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(plain_words(t))))

    docs = labelled.select(text_of().alias("text"), (F.col("toxic") == 1).cast("long").alias("toxic"))
    totals = docs.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals.toxic or 0, totals.n - (totals.toxic or 0)
    found = docs.select("toxic", F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("n")).where(
        (F.col("hits") >= max(5, 0.02 * toxic))
        & (F.col("hits") * max(1, clean) >= 20 * max(1, toxic) * (F.col("n") - F.col("hits") + 0.5)))
    return frozenset(bytes(r.word) for r in found.select("word").collect())


def rejects_few(rejected: int, good: int, share: float, level: float) -> bool:
    """Whether ``rejected`` of ``good`` documents show, at ``level``, a rejection rate below ``share``."""
    log = [math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1)
           + i * math.log(share) + (good - i) * math.log1p(-share) for i in range(rejected + 1)]
    return sum(map(math.exp, log)) <= level


def choose_cutoff(good: list[float], bad: list[float], share: float, level: float) -> float | None:
    """The proven cutoff that rejects the most bad documents for few good ones, or None.

    Lies midway between the values it separates."""
    values = sorted(set(good) | set(bad), reverse=True)
    good, bad = sorted(good, reverse=True), sorted(bad, reverse=True)
    best, chosen, g, b = 0.0, None, 0, 0
    for value, below in zip(values, values[1:]):
        while g < len(good) and good[g] >= value:
            g += 1
        while b < len(bad) and bad[b] >= value:
            b += 1
        if not rejects_few(g, len(good), share, level):
            break
        gain = b / max(1, len(bad)) - 10 * g / max(1, len(good))
        if gain > best:
            best, chosen = gain, (value + below) / 2
    return chosen


@dataclass(frozen=True)
class QualityRules:
    """Cutoffs by (language, signal) and the harmful words; language None holds for the rest."""

    harmful: frozenset[bytes] = frozenset()
    languages: frozenset[str] = frozenset()
    cutoffs: dict = field(default_factory=dict)

    def rejects(self, language: str | None, signals: tuple[float, ...]) -> bool:
        stratum = language if language in self.languages else None
        return any(value > self.cutoffs.get((stratum, name), math.inf) for name, value in zip(SIGNALS, signals))


def most_rejected(good: int, share: float, level: float) -> int:
    """The most of ``good`` documents that may be rejected for ``rejects_few`` to hold; -1 if none may."""
    if not rejects_few(0, good, share, level):
        return -1
    low, high = 0, 1  # rejects_few holds for low; it fails for high once the search narrows
    while high < good and rejects_few(high, good, share, level):
        low, high = high, 2 * high
    high = min(high, good + 1)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if rejects_few(middle, good, share, level) else (low, middle)
    return low


def best_cutoffs(values: DataFrame, allowed: list[int]) -> dict[tuple[int, int], float]:
    """What ``choose_cutoff`` finds in each group, for groups of any size: {(stratum, signal): cutoff}.

    ``values`` has stratum, signal (int), value and good, one row per document and signal.
    ``allowed`` holds for each stratum how many good documents a cutoff may reject.  The
    values are ranged over tasks in descending order; only the counts of each task are added up."""
    group = ["stratum", "signal"]
    counted = values.groupBy(*group, "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ranged = materialised(counted.repartitionByRange(*group, F.desc("value")).withColumn("task", F.spark_partition_id()))
    everything = Window.partitionBy(*group)
    tasks = everything.orderBy("task")
    earlier = tasks.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group, "task").agg(*[F.sum(c).alias(c) for c in ("good", "bad")], F.max("value").alias("top")).select(
        *group, "task", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("good", "bad")],
        *[F.greatest(F.sum(c).over(everything), F.lit(1)).alias(f"{c}_all") for c in ("good", "bad")],
        F.lead("top").over(tasks).alias("next_top"))
    inside = Window.partitionBy(*group, "task").orderBy(F.desc("value"))
    rejected = ranged.join(totals, [*group, "task"]).select(
        *group, "value", F.coalesce(F.lead("value").over(inside), "next_top").alias("below"),
        *[(F.sum(c).over(inside) + F.col(f"{c}_before")).alias(c) for c in ("good", "bad")], "good_all", "bad_all")
    gain = F.col("bad") / F.col("bad_all") - 10 * F.col("good") / F.col("good_all")
    best = rejected.where(F.col("good") <= F.get(F.array(*map(F.lit, allowed)), "stratum")).withColumn("gain", gain).where(
        "below is not null and gain > 0").groupBy(*group).agg(F.max(F.struct("gain", "value", "below")).alias("best"))
    cutoffs = {(r.stratum, r.signal): (r.best.value + r.best.below) / 2 for r in best.collect()}
    discard(ranged)
    return cutoffs


def fit_rules(docs: DataFrame, labels: DataFrame, share: float = 0.05, level: float = 0.05) -> QualityRules:
    """Learn harmful words on three tenths of the labelled documents and cutoffs on all others.

    ``labels`` has doc_id, quality and toxic (1: yes); quality 1 and toxic 0 is
    good.  All rules together reject at most ``share`` of the good documents of a
    language, with probability 1 - ``level``.  Every labelled document counts.  Languages too
    small to prove anything are taken together; where that is not enough, no rule applies."""
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        "doc_id", "quality", "toxic").dropDuplicates(["doc_id"])
    # There are labels in proportion to the documents, too many to broadcast.
    labelled = docs.select("doc_id", text_of().alias("text"), "lang").join(known.hint("merge"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10))
    harmful = harmful_words(labelled.where(part < 3))
    held = materialised(labelled.where(part >= 3).select(
        "lang", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"),
        _measures(harmful)("text").alias("m")).select("lang", "good", *[f"m.{s}" for s in SIGNALS]))

    counts = {r.lang: r["count"] for r in held.where("good").groupBy("lang").count().collect()}
    tests = len(SIGNALS) * (1 + len(counts))
    limits = share / len(SIGNALS), level / tests
    large = sorted(l for l, n in counts.items() if l is not None and rejects_few(0, n, *limits))
    strata = [None, *large]
    rest = sum(n for l, n in counts.items() if l not in large)
    allowed = [most_rejected(n, *limits) for n in (rest, *map(counts.get, large))]
    stratum = F.coalesce(F.array_position(F.array(*map(F.lit, large)).cast("array<string>"), F.col("lang")), F.lit(0))
    values = held.select(stratum.cast("int").alias("stratum"), "good", F.posexplode(F.array(*SIGNALS)).alias("signal", "value"))
    cutoffs = {(strata[s], SIGNALS[i]): cutoff for (s, i), cutoff in best_cutoffs(values, allowed).items()}
    discard(held)
    return QualityRules(harmful, frozenset(large), cutoffs)


def _measures(harmful: frozenset[bytes]):
    @F.pandas_udf(f"{_COUNTS}, {_SIGNALS}")
    def measures(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in f"{_COUNTS}, {_SIGNALS}".split(", ")]
        return pd.DataFrame([measure(t, harmful) for t in texts], columns=names)
    return measures


def quality(rules: QualityRules, text: Column, language: Column) -> Column:
    """A struct of the five counts, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of them repeated.  kept:
    neither that nor a rule speaks against the text, which must not be null."""
    @F.pandas_udf(f"{_COUNTS}, base_failed boolean, kept boolean")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _COUNTS.split(", ")]
        for texts, languages in batches:
            rows = []
            for t, lang in zip(texts, languages):
                m = measure(t, rules.harmful)
                failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
                rows.append((*m[:5], failed, not failed and not rules.rejects(lang, m[5:])))
            yield pd.DataFrame(rows, columns=[*names, "base_failed", "kept"])
    return judge(text, language)


def judge_documents(docs: DataFrame, rules: QualityRules, column: str = "quality") -> DataFrame:
    """``docs`` with one more column, a struct: the counts, base_failed and kept of each row.

    Null texts are read as empty and so fail; a null language belongs to the rest."""
    return docs.withColumn(column, quality(rules, text_of(), F.col("lang")))
