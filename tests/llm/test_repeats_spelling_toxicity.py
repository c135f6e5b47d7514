"""Periodic runs, spelling variants and toxicity against plain versions, on texts that the tests make up."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from vaxflow.llm import periodic_runs, spelling_variants, toxicity

# Extra columns bear names that the operators use inside.
SCHEMA = "doc_id long, text string, runs string, word string, n string, score string"


def _docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "x", "x", "x", "x") for i, text in zip(ids, texts, strict=True)], SCHEMA)


def _plain_runs(words):
    """Runs of six words or more that hold their smallest period four times or more."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            run = words[start - q:i]
            if len(run) >= max(6, 4 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start - q, len(run), q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def repeating_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "a b " * 3 + "a", "a b\tA B\na b a b a b a b", "x " * 50_000]
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))]
        place, unit = rng.randrange(len(words) + 1), [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 14))]
        texts.append(" ".join(words[:place] + unit * rng.randrange(8) + unit[:rng.randrange(len(unit))] + words[place:]))
    return texts


def test_periodic_runs_equal_a_plain_search(spark, repeating_texts):
    rows = periodic_runs.find_runs(_docs(spark, repeating_texts).repartition(3)).collect()
    assert len(rows) == len(repeating_texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", repeating_texts[row.doc_id] or "")
        if len(words) > 10_000:
            assert [tuple(run) for run in row.runs] == [(0, len(words), 1)] and row.collapsed == "x"
            continue
        runs = _plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_run_summary_takes_the_longest_then_the_first(spark):
    found = periodic_runs.find_runs(_docs(spark, ["a a a a a a b c c c c c c", "no run", "a b a b a b a b a"], [7, None, 7]))
    rows = {row.collapsed: row.asDict() for row in found.collect()}
    assert set(rows) == {"a b c", "no run", "a b"}
    summary = sorted((r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.summarize_runs(found).collect() if r.n_runs)
    assert summary == [(1, 0, 9, 2, 4500), (2, 0, 6, 1, 6000)]
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(_docs(spark, []))).count() == 0


def _plain_variants(texts, min_length=7, min_count=2, ratio=10):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = collections.Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    merged = collections.Counter()
    for word, n in counts.items():
        merged[word.translate(lower)] += n
    n = {word: count for word, count in merged.items() if len(word) >= min_length and count >= min_count}

    def is_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {word: [other for other in n if is_near(word, other)] for word in n}
    best = {word: min(found, key=lambda other: (-n[other], other), default=None) for word, found in near.items()}
    form = {word: other if other and n[other] >= ratio * n[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}


@pytest.mark.parametrize("segment", [1, 3])
def test_spelling_variants_equal_all_comparisons(spark, monkeypatch, segment):
    monkeypatch.setattr(spelling_variants, "SEGMENT", segment)
    rng = random.Random(6)
    stems = ["vaccine", "syringe", "patientes", "élèvesê", "aaaaaaa", "abababab", "n" * 40]
    words = [None, "", "short words only", "12 34", *["vaqquine"] * 2, *["vacquine"] * 28]  # rare, then less rare
    words += ["vaccuine"] * 290
    for stem in stems:
        words += [stem.upper() if stem.isascii() else stem] * 300
        for _ in range(40):
            place, letter, copies = rng.randrange(len(stem) + 1), rng.choice("abnê"), rng.choice([1, 2, 3, 25])
            for kind in (stem[:place] + letter + stem[place:], stem[:place] + stem[place + 1:], stem[:place] + letter + stem[place + 1:]):
                words += [kind] * copies
    rows = spelling_variants.spelling_variants(_docs(spark, words).repartition(4)).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) and got == _plain_variants(words)
    assert any(root not in (word, form) for word, (form, root, *_) in got.items())  # some lead over another form


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants.spelling_variants(_docs(spark, [None, "few words"])).count() == 0


def test_toxicity_is_learnt(spark):
    """Insults here are made-up stems that take made-up endings; half the texts are of another language."""
    rng = random.Random(7)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    stems = {0: ["zuxa", "woqi"], 1: ["éxç", "ùqà"]}

    def text(toxic, language):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) + "é" * language for _ in range(rng.randrange(30, 200))]
        for _ in range(toxic * (1 + len(words) // 40)):
            words[rng.randrange(len(words))] = rng.choice(stems[language]) + rng.choice(syllables)
        return " ".join(words)

    toxic = [int(rng.random() < 0.2) for _ in range(1000)]
    texts = [text(label, i % 2) for i, label in enumerate(toxic)]
    odd = [None, "", "!!", "zuxaba " * 50_000]
    docs = _docs(spark, texts + odd)
    labels = spark.createDataFrame([*enumerate(toxic), (0, toxic[0]), (5, None), (None, 1), (10 ** 9, 1)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels)).collect()}
    held_out = [i for i in range(1000) if rows[i].held_out]
    assert 150 < len(held_out) < 250
    assert np.mean([rows[i].predicted == toxic[i] for i in held_out]) > 0.97
    assert np.mean([rows[i].predicted for i in held_out if toxic[i]]) > 0.9
    assert [rows[1000 + i].predicted for i in range(4)] == [0, 0, 0, 1]


@pytest.mark.parametrize("labels,score", [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.0)])
def test_toxicity_without_both_kinds_of_labels(spark, labels, score):
    docs = _docs(spark, ["a b c", "d e f", None, "g"])
    model = toxicity.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [round(r.score, 3) for r in toxicity.score_toxicity(docs, model).collect()] == [score] * 4
