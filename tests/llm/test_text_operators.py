"""Text operators against brute force on small made-up rows, odd ones included."""

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from fundlens.llm import (decontamination, mixing, paragraphs, personal_data, quality, repeated_bytes, ring,
                          simhash, token_counts)
from fundlens.llm.common import checkpoint_folder
from fundlens.llm.graph import connected_components, sharing_buckets

DOCS = "doc_id bigint, text string, lang string, source string, size string, key string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "st", "l")]


def sentence(r, n=12):
    return " ".join(r.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, nulls, repeats and extremes."""
    r = random.Random(5)
    texts = ["\n".join(sentence(r, r.randint(5, 30)) for _ in range(r.randint(1, 8))) for _ in range(40)]
    texts += texts[:5] + [t.replace("an", "en", 1) for t in texts[5:12]] + [texts[1] + " " + texts[2] + "\n" + texts[3]]
    texts += [None, "", " ", "\n\n", "é" * 250, "a" * 400, "word", "\x00 x", " ".join(r.choice(WORDS) for _ in range(20000))]
    out = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "b", None]), "s", "k") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[4], None, None, None, None), (7, "another text of the same id", "en", "a", "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_connected_components(spark):
    links = [(1, 2), (2, 3), (3, 1), (9, 8), (8, 7), (7, 6), (6, 5), (4, 4), (-5, 10)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5, -5: -5, 10: -5}


def test_near_duplicates(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = [(r[0], simhash.fingerprint(r[1] or "")) for r in rows]
    assert sorted((r.doc_id or -1, r.fingerprint) for r in got) == sorted((k or -1, f) for k, f in prints)
    group = {f: f for _, f in prints}
    for _ in group:
        for a in group:
            near = [b for b in group if bin((a ^ b) & (2**64 - 1)).count("1") <= 3]
            least = min(group[b] for b in near)
            for b in near:
                group[b] = least
    first = {}
    for k, f in prints:
        if k is not None:
            first[group[f]] = min(k, first.get(group[f], k))
    assert all(r.component_id == first[group[r.fingerprint]] for r in got)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert len(simhash.near_duplicates(empty).collect()) == 0


def test_repeated_bytes(docs, rows, empty):
    by_id = {}
    for k, t, *_ in rows:
        if k is not None and k != 7:
            by_id[k] = (t or "").encode()
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated(docs.where("doc_id is not null and doc_id != 7")).collect()}
    seen = set()
    for k in sorted(by_id):
        data = by_id[k]
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                removed[i:i + 100] = True
            seen.add(data[i:i + 100])
        runs = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(data), int(removed.sum()), runs), k
    assert len(repeated_bytes.remove_repeated(docs).collect()) == len(rows)
    assert repeated_bytes.remove_repeated(empty).collect() == []


def test_repeated_strings_are_the_same_when_buckets_are_shuffled(docs):
    texts = docs.selectExpr("doc_id as key", "0L as version", "coalesce(text, '') as text").where("key is not null and key != 7")
    small, large = ({r.key: {tuple(s) for s in r.strings} for r in repeated_bytes.repeated_strings(texts, most_broadcast=n).collect()}
                    for n in (1000000, 0))
    assert small == large and small


def test_later_strings_are_found_in_one_shuffle(spark, capsys):
    strings = spark.createDataFrame([(2, 0, 5, 7), (1, 9, 3, 7), (1, 9, 3, 7), (1, 9, 4, 7), (1, 0, 0, 8), (1, 0, 0, 8)],
                                    "key long, version long, start int, string long")
    later = repeated_bytes.later_strings(strings)
    later.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, later.collect())) == [(1, 9, 4), (2, 0, 5)]


def test_token_counts_equal_the_library(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    got = token_counts.count_tokens(docs, model).collect()
    assert len(got) == len(rows) and all(r.n_tokens == len(encode(r.text or "")) for r in got)
    assert token_counts.count_tokens(empty, model).count() == 0
    odd = ["a ", "  a  b ", "▁a▁▁", "<s>", " ", "   \n x ", "\t"]
    with open(model, "rb") as f:
        data = f.read()
    assert token_counts.PreTokenCounts(data, token_counts.whole_tokens(data)).count(odd) == [len(encode(t)) for t in odd]


def test_shards_are_full_and_gapless(docs, rows, empty):
    got = ring.assign_shards(docs, 4).toPandas()
    assert sorted(got.text_crc32) == sorted(zlib.crc32((r[1] or "").encode()) for r in rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = dict(enumerate([7] * 4000))
    loads = np.bincount([s for s in ring.place_cells(sizes, 16).values()], minlength=16)
    assert loads.max() - loads.min() <= 5
    assert ring.assign_shards(empty).count() == 0


def test_mix_meets_its_targets(spark, empty):
    r = random.Random(3)
    made = [(i, sentence(r, r.randint(1, 40)), "en", s, "", "") for i in range(900)
            for s in [["big", "mid", None][0 if i % 9 else 1 + i // 9 % 2]]]
    got = mixing.mix_sources(spark.createDataFrame(made, DOCS)).toPandas()
    total = got.mix_size.sum()
    for _, one in got.groupby("source", dropna=False):
        target = one.mix_target.iloc[0]
        assert target <= 3 * one.mix_size.sum() + 1e-6
        assert abs((one.mix_size * one.mix_copies).sum() - target) <= 80
    assert abs(got.groupby("source", dropna=False).mix_target.first().sum() - total) < 1e-3
    assert got.mix_copies.max() <= 3 and len(mixing.mix_sources(empty).collect()) == 0


def test_mix_takes_a_long_document_where_that_comes_nearer_to_the_target(spark):
    """Made-up sources of short documents, some with one that holds most of their words."""
    r = random.Random(8)
    made = [(i * 1000 + j, "word " * (3000 if j == 0 and i % 2 else r.randint(1, 60)), "en", f"s{i}", "", "")
            for i in range(8) for j in range(100)]
    got = mixing.mix_sources(spark.createDataFrame(made, DOCS)).toPandas()
    longest = got.groupby("source").mix_size.max()
    for source, one in got.groupby("source"):
        taken, target = (one.mix_size * one.mix_copies).sum(), one.mix_target.iloc[0]
        # Half a document of its own, and its share of what all sources are off together.
        assert abs(taken - target) <= longest[source] / 2 + longest.sum() / 2 * target / got.mix_size.sum()


def test_near_fingerprints_meet(spark):
    """All pairs up to three bits apart are linked, wherever the bits lie."""
    r = random.Random(9)
    centres = [r.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for c in centres for _ in range(4)} | set(centres)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = simhash.fingerprint_classes(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    component = {row.fingerprint: row.component for row in found}
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3]
    assert len(near) > 200 and all(component[a] == component[b] for a, b in near)
    assert len(set(component.values())) == len(centres)


def test_personal_data_patterns():
    naive = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda s: True, "ip": personal_data.valid_ip, "card": personal_data.valid_card,
             "phone": lambda s: 10 <= len(personal_data.digits_of(s)) <= 15}
    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choice("a@.b-1+2 (3)_%") for _ in range(r.randint(0, 40)))
        expected = [(k, *m.span()) for k, p in naive.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert personal_data.pattern_spans(text) == personal_data.in_order(expected), text


def test_segment_model_on_held_out_examples(docs, empty):
    model, right, wrong, missed = personal_data.trained_model(), 0, 0, 0
    for text, truth in personal_data.generated_examples(200, seed=99):
        found = set(model.decode(text))
        right, wrong, missed = right + len(found & truth), wrong + len(found - truth), missed + len(truth - found)
    assert right >= 9 * wrong and right >= 9 * missed
    assert len(personal_data.find_personal_data(docs).collect()) == docs.count()
    assert personal_data.find_personal_data(empty).collect() == []


def test_benchmark_items_are_found_with_other_values(spark, docs, empty):
    item = "how many kg does Anna carry when Anna takes 12 bags of 3 kg each up the hill today"
    other = item.replace("Anna", "Bob").replace("12", "7")
    mixed = other.replace("Bob takes", "Carl takes")
    held = spark.createDataFrame([(1, f"before that {item} after", "", "", "", ""), (2, f"x y {other} z", "", "", "", ""),
                                  (3, mixed, "", "", "", ""), (4, None, "", "", "", ""), (5, item[:30], "", "", "", "")], DOCS)
    items = spark.createDataFrame([(10, item), (11, None), (12, "short one")], "item_id bigint, text string")
    got = {r.doc_id: r.verbatim for r in decontamination.find_benchmark_items(held, items).collect()}
    assert got == {1: True, 2: False}
    assert decontamination.find_benchmark_items(docs, items).count() == 0
    assert decontamination.find_benchmark_items(empty, items).count() == 0


def test_quality_counts_and_cutoffs(spark, docs, empty):
    assert quality.measure("a b c a b c\nx\n x\nx\n\n")[:5] == (9, 9, 0, 1, 6)
    assert quality.measure("")[:5] == (0, 0, 0, 0, 0)
    assert quality.choose_cutoff([0.0] * 50, [1.0] * 50, 0.01, 0.05) is None        # too few to prove anything
    assert quality.choose_cutoff([0.0] * 900, [1.0] * 50, 0.01, 0.05) == 0.5
    assert quality.rejects_few(0, 299, 0.01, 0.05) and not quality.rejects_few(0, 298, 0.01, 0.05)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, 1), (3, None, 0)], "doc_id bigint, quality int, toxic int")
    rules = quality.fit_rules(docs, labels)
    assert rules.cutoffs == {} and len(quality.judge_documents(docs, rules).collect()) == docs.count()
    assert quality.fit_rules(empty, labels).cutoffs == {} and len(quality.judge_documents(empty, rules).collect()) == 0


def test_cutoffs_use_every_value(spark):
    """Made-up signals of two strata, spread over many tasks, against the choice from whole lists."""
    r = random.Random(8)
    rows = [(s, i, round(r.random() ** 3 + 0.3 * (not good), 3), good)
            for s in (0, 1) for i in (0, 1) for good in (True, False) for _ in range(2000 if good else 300)]
    values = spark.createDataFrame(rows, "stratum int, signal int, value double, good boolean").repartition(5)
    allowed = quality.most_rejected(2000, 0.05, 0.01)
    assert quality.rejects_few(allowed, 2000, 0.05, 0.01) and not quality.rejects_few(allowed + 1, 2000, 0.05, 0.01)
    want = {(s, i): quality.choose_cutoff(*[[v for a, b, v, g in rows if (a, b, g) == (s, i, good)] for good in (True, False)],
                                          0.05, 0.01) for s in (0, 1) for i in (0, 1)}
    assert None not in want.values() and quality.best_cutoffs(values, [allowed, allowed]) == want
    assert quality.best_cutoffs(values, [-1, allowed]).keys() == {(1, 0), (1, 1)}


def test_rules_learn_from_all_labelled_documents(spark):
    """Made-up texts: the few bad ones are full of symbols, and 50,000 labels make no difference to their weight."""
    docs = spark.range(50_000).selectExpr("id as doc_id", "if(id % 1000 = 7, '## ## word', 'some plain word') as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 1000 != 7) as quality", "0 as toxic")
    read = []
    choose = quality.best_cutoffs
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "best_cutoffs", lambda values, allowed: read.append(values.count()) or choose(values, allowed))
        rules = quality.fit_rules(docs, labels)
    held = docs.where("pmod(xxhash64(doc_id, 1), 10) >= 3").count()
    assert read == [held * len(quality.SIGNALS)]
    assert rules.rejects("en", (0.4, 0.0, 0.0)) and not rules.rejects("en", (0.0, 0.0, 0.0))


def test_edited_paragraphs_are_grouped_like_all_pairs(spark):
    """Many edited copies of few made-up paragraphs, which resemble their original more than each other."""
    r = random.Random(4)
    texts = []
    for n in (20, 35, 60):
        words = sentence(r, n)[:-1].split()
        texts += [" ".join(words)] * 3
        for _ in range(40):
            edited = list(words)
            for _ in range(r.randint(1, 2)):
                edited[r.randrange(n)] = r.choice(WORDS) + "x"
            texts.append(" ".join(edited))
    sets = [paragraphs.shingles(t.lower().encode().split()) for t in texts]
    bands = [set(b.tolist()) for b in paragraphs.band_keys(sets)]
    sets, group = [set(s.tolist()) for s in sets], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if bands[a] & bands[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id for r in paragraphs.repeated_paragraphs(docs).collect() if r.n_spans}
    assert 10 < len(set(group)) < len(texts) - 10
    assert got == {i for i, g in enumerate(group) if g in group[:i]}


def test_only_members_of_shared_buckets_are_stored(spark):
    rows = [(b, n) for n in range(40) for b in (n, -1 - n // 2, 1000 + n % 39)]
    stored = sharing_buckets(spark.createDataFrame(rows, "bucket bigint, node bigint"))
    assert sorted(map(tuple, stored.collect())) == sorted([(-1 - n // 2, n) for n in range(40)] + [(1000, 0), (1000, 39)])


def test_benchmark_items_with_names_first_equal_values_and_several_variants(spark):
    """Made-up questions: names that begin sentences, values that coincide, and a variant before the item itself."""
    tom = "Tom has 12 apples. Tom buys 3 more apples and gives 5 to his sister today."
    bags = "how many kg does Anna carry when Anna takes 12 bags of 3 kg each up the hill today"
    broken = bags.replace("Anna takes", "Carl takes")
    docs = spark.createDataFrame([
        (1, tom.replace("Tom", "Anna")), (2, tom.lower()), (3, tom.replace("Tom", "Anna", 1)),
        (4, bags.replace("12", "4").replace("3", "4")), (5, f"{broken} and then {bags}"), (6, broken)],
        "doc_id bigint, text string")
    items = spark.createDataFrame([(10, tom), (11, bags)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert got == {(1, 10): False, (2, 10): True, (3, 10): False, (4, 11): False, (5, 11): True}


def test_passages_of_short_sentences_are_removed(spark):
    """Made-up passages of short sentences, which stand after other short sentences in each document."""
    r = random.Random(9)
    passage = " ".join(sentence(r, n) for n in (4, 6, 3, 7, 5, 2))
    before, other, listed = sentence(r, 5), sentence(r, 9), "\n".join(r.sample(WORDS, 40))
    docs = spark.createDataFrame([(1, f"{before} {passage}"), (2, f"{other} {passage}"), (3, listed)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert [got[i].n_removed for i in (1, 2, 3)] == [0, len(passage) + 1, 0]
    assert [tuple(s) for s in got[2].spans] == [(len(other), len(other) + 1 + len(passage))]


def test_repeated_paragraphs_delete_their_search_tables(spark):
    r = random.Random(10)
    folder, passage = Path(checkpoint_folder(spark).removeprefix("file:")), sentence(r, 30)
    before = set(folder.glob("table-*"))
    docs = spark.createDataFrame([(i, f"{sentence(r, 20)} {passage}") for i in range(3)], "doc_id bigint, text string")
    assert [row.n_spans for row in paragraphs.repeated_paragraphs(docs).orderBy("doc_id").collect()] == [0, 1, 1]
    left = [spark.read.parquet(str(table)).columns for table in set(folder.glob("table-*")) - before]
    assert left and not any("bands" in columns or "word" in columns for columns in left)
