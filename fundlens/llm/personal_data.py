"""Finds personal data in whole texts.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  A
semi-Markov conditional random field adds what they miss: it scores whole
segments, not single characters, so a feature can ask whether a span is a valid
card number or stands after the word "token".  Dynamic programming over segments
of bounded length picks boundaries and types together.  The model is trained
here, on generated examples whose labels are known by construction.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import text_of

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]++", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# A match can only start where a run of its characters starts, or right after the last match.
_EMAIL_AT, _EMAIL = re.compile(_LOCAL + _DOMAIN), re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL + _DOMAIN)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def has_digit(text: str) -> bool:
    return any(d in text for d in "0123456789")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def valid_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in text.split("."))


def valid_card(text: str) -> bool:
    return 14 <= len(digits := digits_of(text)) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, (kind, start, end) in code points, by start and kind."""
    found, at = [], 0
    while "@" in text and (m := _EMAIL_AT.match(text, at) or _EMAIL.search(text, at)):
        found.append(("email", *m.span()))
        at = m.end()
    if not has_digit(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if valid_ip(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if valid_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# -- the segment model -------------------------------------------------------

_TOKEN = re.compile(r"[^\W_]+|[\W_]")
_HINT = re.compile(r"[0-9@]+|[\[(]at[\])]")
LONGEST = 16  # tokens in one segment
_REACH = 48  # characters of context that a hint brings in on either side


def _shape(text: str) -> str:
    shape = re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", text))
    return re.sub(r"(?:0a|a0)[0a]*", "x", shape)


def _features(text: str, start: int, end: int) -> list[str]:
    """What the model knows of a whole segment and its surroundings."""
    span, before = text[start:end], text[max(0, start - 24):start]
    digits = digits_of(span)
    words = re.findall(r"[^\W\d_]+", before)
    shape = _shape(span)
    return ["any", "shape " + shape[:24], f"digits {min(len(digits), 20)}",
            f"card {valid_card(span)}" if len(digits) > 12 else "short",
            f"ip {valid_ip(span)}" if shape == "0.0.0.0" else "no ip",
            f"long mixed {len(span) >= 16 and shape == 'x'}",
            "left " + _shape(text[start - 1:start]), "right " + _shape(text[end:end + 1]),
            "after " + (words[-1].lower() if words else "")]


def _segments(text: str) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
    """Token boundaries, and each candidate segment (first token, end token, features)."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    edge = [text[a].isalnum() or text[a] in "+([" for a, _ in tokens]
    candidates = []
    for i, (start, _) in enumerate(tokens):
        blanks = 0
        for j in range(i, min(len(tokens), i + LONGEST) if edge[i] else i):
            blanks += text[tokens[j][0]].isspace()
            if blanks > 3 or text[tokens[j][0]] == "\n":
                break
            if text[tokens[j][1] - 1].isalnum() and any(c.isdigit() or c in "@[(" for c in text[start:tokens[j][1]]):
                candidates.append((i, j + 1, _features(text, start, tokens[j][1])))
    return [a for a, _ in tokens] + [len(text)], candidates


class SegmentModel:
    """Weights of a semi-Markov CRF; a token outside all segments scores 0."""

    def __init__(self) -> None:
        self.ids: dict[str, int] = {}
        self.weights = np.zeros((0, len(KINDS)))

    def _scores(self, candidates: list) -> np.ndarray:
        known = [[self.ids[f] for f in features if f in self.ids] for _, _, features in candidates]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(-1, len(KINDS))

    def fit(self, examples: list[tuple[str, set[Span]]], rounds: int = 12, rate: float = 0.3) -> SegmentModel:
        """Raise the likelihood of the true segmentations by gradient steps (AdaGrad)."""
        data = []
        for text, truth in examples:
            _, candidates = _segments(text)
            tokens = [m.span() for m in _TOKEN.finditer(text)]
            gold = np.array([[(k, tokens[i][0], tokens[j - 1][1]) in truth for k in KINDS] for i, j, _ in candidates],
                            dtype=float).reshape(-1, len(KINDS))
            ids = [[self.ids.setdefault(f, len(self.ids)) for f in fs] for _, _, fs in candidates]
            if candidates:
                data.append((len(tokens), [(i, j) for i, j, _ in candidates], np.array(ids), gold))
        self.weights = np.zeros((len(self.ids), len(KINDS)))
        seen = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            for n, spans, ids, gold in data:
                step = gold - _marginals(n, spans, self.weights[ids].sum(axis=1))
                gradient = np.zeros_like(self.weights)
                np.add.at(gradient, ids.ravel(), np.repeat(step, ids.shape[1], axis=0))
                gradient -= 1e-4 * self.weights
                seen += gradient ** 2
                self.weights += rate * gradient / np.sqrt(seen)
        return self

    def decode(self, text: str) -> list[Span]:
        """The best segmentation's spans."""
        starts, candidates = _segments(text)
        scores = self._scores(candidates)
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j, _), row in zip(candidates, scores):
            if (top := float(row.max())) > 0:
                ending.setdefault(j, []).append((i, top, int(row.argmax())))
        best, back = [0.0] * len(starts), [None] * len(starts)
        for j in range(1, len(starts)):
            best[j] = best[j - 1]
            for i, score, kind in ending.get(j, ()):
                if best[i] + score > best[j]:
                    best[j], back[j] = best[i] + score, (i, kind)
        spans, j = [], len(starts) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                spans.append((KINDS[kind], starts[i], starts[j - 1] + len(_TOKEN.match(text, starts[j - 1])[0])))
                j = i
            else:
                j -= 1
        return in_order(spans)


def _marginals(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each segment and kind, over all segmentations of ``n`` tokens."""
    total = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.zeros(n + 1), np.zeros(n + 1)
    by_end: list[list[int]] = [[] for _ in range(n + 1)]
    by_start: list[list[int]] = [[] for _ in range(n + 1)]
    for s, (i, j) in enumerate(spans):
        by_end[j].append(s)
        by_start[i].append(s)
    for j in range(1, n + 1):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[spans[s][0]] + total[s] for s in by_end[j])])
    for i in range(n - 1, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[spans[s][1]] + total[s] for s in by_start[i])])
    ends = np.array([forward[i] + backward[j] for i, j in spans]) - forward[n]
    return np.exp(scores + ends[:, None])


def generated_examples(n: int, seed: int = 7) -> list[tuple[str, set[Span]]]:
    """``n`` made-up lines with known personal data between other numbers and words."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    word = lambda: "".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9)))

    def email() -> str:
        at = r.choice(["@", "@", " (at) ", " [at] "])
        return f"{word()}{r.choice(['', '.', '_'])}{r.choice([word(), number(2)])}{at}{word()}{r.choice(['', number(1)])}.{word()}{r.choice(['', '.com'])}"

    def card() -> str:
        body = r.choice("3456") + number(14)
        digits = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
        return r.choice(["", " ", "-"]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        return r.choice([f"+{number(2)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}",
                         f"+{number(2)} {number(3)} {number(3)} {number(4)}"])

    def secret() -> str:
        return "".join(r.choice("0123456789abcdef") for _ in range(r.choice([24, 32, 40])))

    make = {"email": email, "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)), "card": card,
            "phone": phone, "secret": secret}
    other = [lambda: number(r.randint(1, 8)), lambda: f"{number(1)}.{number(1)}", lambda: f"{number(1)}.{number(1)}.{number(2)}",
             lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(3)},{number(3)}", lambda: f"{word()}{number(2)}",
             lambda: ".".join(str(r.randint(256, 999)) for _ in range(4)), lambda: f"({number(4)})", lambda: f"{number(2)}:{number(2)}",
             lambda: next(d for _ in iter(int, 1) if not passes_luhn(d := number(16)))]
    examples = []
    for _ in range(n):
        text, truth = "", set()
        for _ in range(r.randint(1, 3)):
            text += " ".join(word() for _ in range(r.randint(1, 3))) + " "
            if r.random() < 0.4:
                text += r.choice(other)()
            else:
                kind = r.choice(KINDS)
                opening = r.choice(['token = "', 'key: "', "secret=", 'password = "']) if kind == "secret" else ""
                span = make[kind]()
                text += opening
                truth.add((kind, len(text), len(text) + len(span)))
                text += span + ('"' if opening.endswith('"') else "")
            text += r.choice([" ", ". ", ", ", "### ", "\n"])
        examples.append((text, truth))
    return examples


@functools.cache
def trained_model(examples: int = 500) -> SegmentModel:
    return SegmentModel().fit(generated_examples(examples))


def model_spans(text: str, model: SegmentModel, known: list[Span] = ()) -> list[Span]:
    """Spans the model finds around digits, at-signs and their spellings outside ``known`` spans."""
    regions: list[list[int]] = []
    if not (has_digit(text) or "@" in text or "(at)" in text or "[at]" in text):
        return []
    covered, i = sorted((a, b) for _, a, b in known), 0
    for m in _HINT.finditer(text):
        while i < len(covered) and covered[i][1] <= m.start():
            i += 1
        if i < len(covered) and covered[i][0] <= m.start():
            continue
        if regions and m.start() <= regions[-1][1]:
            regions[-1][1] = m.end() + _REACH
        else:
            regions.append([max(0, m.start() - _REACH), m.end() + _REACH])
    return [(kind, a + start, b + start) for start, end in regions for kind, a, b in model.decode(text[start:end])]


def personal_data(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The fixed patterns' spans, and all spans: the model's join where they overlap none of those."""
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    added, i = [], 0
    for span in model_spans(text, model, base):
        while i < len(taken) and taken[i][1] <= span[1]:
            i += 1
        if i == len(taken) or taken[i][0] >= span[2]:
            added.append(span)
    return base, in_order(base + added)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column personal_data, a struct.

    n_email, n_ip, n_card and n_phone count the fixed patterns' spans, base_sha256
    hashes them, and spans lists all, as kind:start:end in code points.  Null texts
    are read as empty: no spans.  All rows stay, repeated ones too."""
    model = trained_model()
    counted = KINDS[:4]
    fields = [*(f"n_{k}" for k in counted), "base_sha256", "spans"]

    @F.pandas_udf(", ".join(f"{f} {'long' if f.startswith('n_') else 'string'}" for f in fields))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        joined = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        for texts in batches:
            rows = []
            for t in texts:
                base, spans = personal_data(t, model)
                kinds = [k for k, _, _ in base]
                rows.append((*map(kinds.count, counted), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=fields)

    return docs.withColumn("personal_data", find(text_of(text)))
