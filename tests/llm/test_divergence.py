"""The comparison of sources against sums over all terms in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fundlens.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, n string, share string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
UNIT = 10**9


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, min_docs, top):
    times, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        times[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    out = []
    for lang, found in having.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        sources = [s for l, s in times if l == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return [1 + UNIT * (counts[t] + 2) // total for t in kept]

        own = {s: shares(times[lang, s]) for s in sources}
        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        for source in sources:
            pairs = [(-sum(map(difference, own[source], own[s])), s.encode()) for s in sources if s != source]
            terms = [(-difference(p, q), t.encode()) for t, p, q in zip(kept, own[source], whole)
                     if times[lang, source][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


def made_rows():
    """Made-up documents whose sources prefer different words, odd ones included."""
    r = random.Random(4)
    words = [a + b + c for a in ["b", "D", "é", "ß", "ж"] for b in "aeiou" for c in ("", "n", "RT", "st")]
    rows = []
    for i in range(500):
        source = r.randint(0, 11)
        text = " ".join(r.choice(words[source * 5:] if r.random() < 0.6 else words) + r.choice(["", ".", "1", "\n"])
                        for _ in range(r.randint(0, 30)))
        rows.append((i, text, r.choice(["en", "de", None]), f"s{source}" if source else None, None, None))
    rows += [(900, None, "xx", "a", "", ""), (901, "...", "xx", "b", "", ""), (902, "few words", "yy", "a", "", ""),
             (903, "a " * 50_000, "en", "s3", "", ""), (None, "ba " * 9, "en", "", "", "")]
    return rows + [rows[3]] * 4


def test_equals_sums_over_all_terms(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in divergence.compare_sources(docs, 10, 5).collect())
    assert got == expected(rows, 10, 5)


def test_tiles_skip_only_what_is_empty_on_both_sides():
    r = np.random.default_rng(1)
    n, width = divergence.TILE, divergence.TILE - 3
    full = r.random((2, n, n)) < np.array([0.0005, 0.01])[:, None, None]
    full[:, :, width:] = False
    absent = r.integers(1, 50, (2, n))
    shares = np.where(full, r.integers(1, 1000, full.shape), absent[:, :, None])
    shares[:, :, width:] = 1
    value, visited = divergence.compare_rows(shares[0], shares[1], full[0], full[1], width, False)
    assert visited.min() < width / 2
    whole = value + (width - visited) * difference(absent[0][:, None], absent[1])
    for a in range(0, n, 17):
        assert (whole[a] == difference(shares[0][a], shares[1])[:, :width].sum(1)).all()


def test_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
