"""The text operators against plain versions, on small tables that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vaxflow.llm import (benchmark_overlap, domain_scores, license_notices, line_dedup, main_text, near_duplicates,
                         private_data, quality_classifier, quality_rules, sequence_packing)
from vaxflow.plans.output import write_and_read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, start string"
WORDS = [a + b for a in "ka lo mi ru te".split() for b in "na ber dol fin gar hus jek".split()]


def _docs(spark, texts):
    """Documents with a column that clashes with a name the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "web", None, "x") for i, t in enumerate(texts)], SCHEMA)


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = _prose(rng, 120).split(" ")
    texts = [None, "", "   \n\t", "one", "one two three", " ".join(base), " ".join(base), _prose(rng, 30_000)]
    for edits in [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6] * 3:  # near copies around the border of a link
        copy = list(base)
        for place in rng.sample(range(len(copy)), edits):
            copy[place] = f"edit{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    return texts + [_prose(rng, rng.randrange(5, 90)) for _ in range(20)]


def test_repeated_lines_stay_in_the_largest_document(spark):
    shared = "This very line stands in many documents"
    texts = [f"{shared}\nown a", f"own b\n  {shared.upper()}\t", f"{shared}\n{shared}\nown c", "short\nx", "short\ny",
             "short\nz", None, "", "a line that only two documents hold", "a line that only two documents hold"]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(_docs(spark, texts), batches=3, fanout=2).collect()}
    assert [rows[i].text for i in range(10)] == ["own a", "own b", texts[2], *texts[3:]]
    assert (rows[1].n_lines, rows[1].n_dropped, rows[2].n_dropped, rows[6].n_lines) == (2, 1, 0, 1)
    assert rows[1].kept_sha256 == hashlib.sha256(b"own b").hexdigest() and rows[0].start == "x"


@pytest.fixture(scope="module")
def large_group():
    """Copies of one text with edits of their own, most of them just too far apart to link."""
    rng = random.Random(8)
    base = _prose(rng, 150).split(" ")
    return [" ".join(f"edit{rng.randrange(10 ** 6)}" if place in edits else word for place, word in enumerate(base))
            for edits in (rng.sample(range(150), rng.choice([1, 3, 4, 4, 5, 5, 5])) for _ in range(300))]


@pytest.mark.parametrize("group", ["odd_texts", "large_group"])
def test_near_duplicates_equal_the_full_join(spark, request, group):
    texts = request.getfixturevalue(group)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicates(_docs(spark, texts).repartition(5)).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    home = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    assert got == {i: (len(s), home[i]) for i, s in enumerate(sets)}


def test_benchmark_windows_equal_a_plain_search(spark, odd_texts):
    rng = random.Random(4)
    items = [_prose(rng, 25), "Short, item here", _prose(rng, 10), None, "!!", "Short, item here"]
    texts = [*odd_texts, f"{_prose(rng, 9)} {items[0]}, {items[2].upper()}", "a SHORT item: here b", " ".join(items[0].split()[3:12]),
             " ".join(items[0].split()[3:13])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = collections.defaultdict(set)
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for item, text in enumerate(items):
        words = cut(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    for row in benchmark_overlap.find_overlaps(_docs(spark, texts), benchmark).collect():
        words, hit, found = cut(texts[row.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(map(str, found)))


def test_license_notices(spark):
    texts = ["Released under the MIT License.", "x under the MIT licence y", "under the ISC license", None,
             "Apache License, Version 2.0 ... Apache License, Version 2", "Apache License, Version 3", "CC BY-NC 4.0"]
    rows = {r.doc_id: r for r in license_notices.find_notices(_docs(spark, texts)).collect()}
    assert [rows[i].base_labels for i in range(7)] == ["mit", "", "", "", "apache-2", "", "cc-by-nc"]
    assert [rows[i].labels for i in range(7)] == ["mit", "mit", "", "", "apache-2", "", "cc-by-nc"]
    assert (rows[4].n_base, rows[4].first_word, rows[4].last_word) == (2, 0, 5)
    match = rows[1].matches[0]
    assert (match.first_word, match.n_words, match.text) == (1, 4, "under the mit licence") and 0 < rows[1].score < 1


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts, "ΑΣ x\x1cy İstanbul naïve don't I'LL ½ １２ <|endoftext|> 中文"]  # made up to be hard to cut
    rows = sequence_packing.pack_documents(_docs(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id])
        ids[row.doc_id] += row.ids
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    ends = collections.defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1


@pytest.mark.parametrize("counts", [
    {**{length: 3000 for length in range(20, 140)}, **{length: 500 for length in range(2450, 2550)}},  # short ones fill gaps
    {4096 // 2 + 1: 600, 4096 // 4 + 2: 600, 4096 // 4 + 1: 600, 4096 // 4 - 2: 1200},  # longest first wastes room
    {length: 1 + length % 3 for length in range(1, 4097)},
])
def test_packing_needs_hardly_more_sequences_than_the_lower_bound(counts):
    plan = sequence_packing.plan_sequences(counts)
    placed = collections.Counter()
    for inside, number in plan:
        assert sum(inside) <= 4096
        for length in inside:
            placed[length] += number
    assert placed == counts
    assert sum(number for _, number in plan) <= 1.005 * sequence_packing.fewest_sequences(counts, 4096) + 1


def test_classifier_on_texts_held_out_from_fitting():
    rng = random.Random(6)
    make = lambda good: (_prose(rng, 60) if good else " ".join(w + "###" for w in _prose(rng, 60).split())).encode()
    labels = np.array([i % 2 for i in range(160)], dtype=float)
    network = quality_classifier.fit_network([make(label) for label in labels], labels, epochs=6)
    fresh = [(label, network.score(make(label))) for label in [0, 1] * 20]
    assert sum((score >= 0.5) == bool(label) for label, score in fresh) >= 38
    assert 0 <= network.score(b"") <= 1 and 0 <= network.score(b"word " * 500_000) <= 1
    # A sign of bad quality counts wherever it stands.
    assert network.score(make(1) * 3000 + b" a### b### c### d### " * 9) < network.score(make(1) * 3000)


def test_classifier_is_fitted_to_whole_texts(spark, monkeypatch):
    texts = ["fine words " * 2000 + "### end"] * 6
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    monkeypatch.setattr(quality_classifier, "fit_network", lambda read, quality: read)
    read = quality_classifier.fit_on_labels(_docs(spark, texts), labels)
    assert read and set(read) == {texts[0].encode()}


def test_quality_rules_follow_each_source(spark):
    rng = random.Random(8)
    texts = [_prose(rng, 80) for _ in range(60)] + [" ".join(w + "###" for w in _prose(rng, 80).split()), "few words", None]
    rows = {r.doc_id: r for r in quality_rules.judge(_docs(spark, texts)).collect()}
    assert {i for i in rows if not rows[i].kept} == {60, 61, 62}
    assert not rows[60].base_failed and rows[61].base_failed and rows[62].n_words == 0
    assert dict(zip(quality_rules.COUNTS, quality_rules.text_counts("é# b c\nd b c\né# b c".encode()), strict=True)) == {
        "n_words": 9, "word_chars": 11, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6, "n_capitals": 0, "n_lines": 3}


def test_quality_rules_hold_small_and_spoilt_sources_against_the_rest(spark):
    rng = random.Random(12)
    bad = lambda: " ".join(w + "###" for w in _prose(rng, 80).split())
    rows = [(i, _prose(rng, 80), "en", "web") for i in range(300)] + [(300, bad(), "en", "rare"), (301, bad(), "xx", None)]
    rows += [(400 + i, _prose(rng, 80) if i % 2 else bad(), "en", "spoilt") for i in range(120)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {300, 301, *range(400, 520, 2)}


def test_quality_fences_differ_between_sources_of_different_habits(spark):
    """Shell notes are full of symbols and fine; the same share in a source of prose is a fault."""
    rng = random.Random(14)
    notes = lambda: " ".join(w + ("$" if rng.random() < 0.5 else "") for w in _prose(rng, 80).split())
    rows = [(i, _prose(rng, 80), "en", "prose", i) for i in range(300)] + [(300 + i, notes(), "en", "notes", i) for i in range(300)]
    rows += [(700, notes(), "en", "prose", 7)]
    kinds = "doc_id long, text string, lang string, source string, "
    judged = quality_rules.judge(spark.createDataFrame(rows, kinds + "n_words long")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {700}
    assert {r.doc_id: r.n_words_given for r in judged} == {row[0]: row[4] for row in rows}
    for name in ("_lang", "symbol_rate_fence", "column_0", "n_lines", "kept"):
        assert quality_rules.judge(spark.createDataFrame(rows[-9:], kinds + f"{name} long")).count() == 9


def test_pipeline_keeps_clean_rows_without_an_id_of_their_own(spark, tmp_path):
    rng = random.Random(13)
    clean, leaked, copied = [_prose(rng, 80) for _ in range(4)], _prose(rng, 80), _prose(rng, 80)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(None, clean[0]), (None, clean[1]), (None, leaked), (7, clean[2]), (7, clean[3]), (7, leaked + " end"),
             (None, copied), (None, copied), (3, copied)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        docs = write_and_read(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{number}")
    assert sorted((r.text, r.doc_id or 0) for r in docs.collect()) == sorted(
        [(clean[0], 0), (clean[1], 0), (clean[2], 7), (clean[3], 7), (copied, 3)])


def test_surrogates_are_consistent_and_distinct(spark):
    # All personal data here is made up for the test.
    texts = ["Mail ann.lee7@corp.example.org or call +1 (212) 555-0147.", "ANN.LEE7@corp.example.org, host 10.1.2.3",
             "Card 4111 1111 1111 1111 of Frau Berta Klein; Frau Berta Klein", None, 'token = "0a1b2c3d4e5f60718293a4b5"',
             *(f"at 10.0.{i}.7" for i in range(50))]
    rows = {r.doc_id: r for r in private_data.replace_private_data(_docs(spark, texts), b"test key").collect()}
    originals = ["ann.lee7@", "555-0147", "10.1.2.3", "4111 1111 1111 1111", "Berta Klein", "0a1b2c3d4e5f"]
    assert not any(o.lower() in (r.text or "").lower() for o in originals for r in rows.values())
    mails = [re.search(r"\S+@[\w.]+\w", rows[i].text).group().lower() for i in (0, 1)]
    assert mails[0] == mails[1] and rows[3].text is None
    card, names = re.search(r"Card (\d{4} \d{4} \d{4} \d{4})", rows[2].text), re.findall(r"Frau (\w+ \w+)", rows[2].text)
    assert card and names[0] == names[1] and names[0].split()[0] in private_data.GIVEN["f"]
    assert len({rows[i].text for i in range(5, 55)}) == 50


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies on this long and wordy page of ours</div>
    <article><h1>A &amp; B</h1><p><b>First  line<br>goes on<p>Second.<script>var x="</p>"</script><ul><li>Item</ul>
    <div class="ad">Buy now</div><form>Name <input></form><section id=comments><p>I think that this is great</p></section>
    <p>Last &eacute;</article><aside>More</aside><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "v", "", 0)], "page_id long, url string, html string, text int")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert rows[1].text == "A & B\nFirst line goes on\nSecond.\nItem\nLast é" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == rows[3].text == ""


PROSE = [f"This made-up paragraph number {i} is long enough to be read as the prose of an article by anyone." for i in range(3)]
SHORT = ["It rained again.", "Nobody came to the town hall.", "The vote was put off."]


@pytest.mark.parametrize("before,after,paragraphs", [
    ("<div class='content has-sidebar'>", "</div>", PROSE), ("<div class='main no-comments'>", "</div>", PROSE),
    ("<div class='post with-header'>", "</div>", PROSE), ("<div class='page has-sidebar'><article>", "</article></div>", PROSE),
    ("<form action='/'><article>", "</article></form>", PROSE), ("<nav><a href=x>Home</a><article>", "</article>", PROSE),
    ("<div>", "</div>", SHORT), ("<article>", "</article><section id=comments><article><p>I think so too</article></section>", SHORT)])
def test_wrappers_do_not_hide_the_article(before, after, paragraphs):
    page = f"<body><nav><a href=x>Menu</a></nav>{before}{''.join(f'<p>{p}</p>' for p in paragraphs)}{after}<footer>About us</footer>"
    assert main_text.main_text(page) == "\n".join(paragraphs)


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(11)
    for _ in range(200):
        blocks = [main_text.Block("x", 0, rng.randrange(3), False, False) for _ in range(rng.randrange(1, 10))]
        edges, odds = main_text.block_edges(blocks), [rng.uniform(-1.5, 1.5) for _ in blocks]

        def cost(label):
            return (sum(-odd for odd, chosen in zip(odds, label) if chosen)
                    + sum(price for i, costs in enumerate(edges) for j, price in costs.items() if i < j and label[i] != label[j]))

        best = min(cost([bool(number >> i & 1) for i in range(len(blocks))]) for number in range(1 << len(blocks)))
        assert cost(main_text.minimum_cut(odds, edges)) == pytest.approx(best)
    blocks = [main_text.Block("some words here", 0, i % 7, False, False) for i in range(50_000)]
    assert all(main_text.cut_content(blocks))


def test_domain_scores_prefer_texts_like_the_target(spark):
    rng = random.Random(9)
    texts = [_prose(rng, 60) if i % 2 else "".join(rng.choice("xyzqw ") for _ in range(400)) for i in range(40)] + [None]
    target = spark.createDataFrame([(i,) for i in range(1, 30, 2)] + [(None,)], "doc_id long")
    rows = {r.doc_id: r for r in domain_scores.score_domains(_docs(spark, texts), target).collect()}
    assert max(rows[i].score for i in range(1, 40, 2)) < min(rows[i].score for i in range(0, 40, 2))
    assert rows[40].n_tokens == 0 and rows[40].score == 0


def test_domain_scores_follow_words_and_their_order(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "RANGE", 300)  # many ranges
    # All words begin and end alike, so only whole words in their order tell the two sides apart.
    words = [f"x{a}{b}x" for a in "abcdef" for b in "abcdef"]
    texts = [" ".join((words[i % 7:] + words[:i % 7])[::1 if i % 2 else -1]) for i in range(20)]
    target = spark.createDataFrame([(i,) for i in range(1, 16, 2)], "doc_id long")
    rows = {r.doc_id: r for r in domain_scores.score_domains(_docs(spark, texts), target).collect()}
    assert max(rows[i].score for i in range(1, 16, 2)) < min(rows[i].score for i in range(0, 20, 2)) - 0.2

    streams = [["", *text.split(), ""] for text in texts]
    vocabulary = len({word for stream in streams for word in stream})
    for doc in (1, 4, 17):
        for name, side in (("target_loss", True), ("background_loss", False)):
            others = [s for i, s in enumerate(streams) if i != doc and (i % 2 == 1 and i < 16) == side]
            single = collections.Counter(word for s in others for word in s[1:])
            pairs = collections.Counter(pair for s in others for pair in zip(s, s[1:]))
            odds = [(pairs[a, b] + 20 * (single[b] + 1) / (single.total() + vocabulary)) / (single[a] + 20)
                    for a, b in zip(streams[doc], streams[doc][1:])]
            assert rows[doc][name] == pytest.approx(-np.log2(odds).mean())


def test_counts_of_words_take_less_room_than_their_hashes(spark):
    blocks = domain_scores.in_blocks(_docs(spark, [" ".join(f"w{i}" for i in range(60_000))]))
    rows = domain_scores.gram_counts(blocks.selectExpr("*", "array(false) AS targets"), 20).collect()
    grams = sum(len(row.grams) for row in rows) / 8
    room = sum(len(pa.compress(bytes(row[name]), "lz4", asbytes=True)) for row in rows for name in ("grams", "target", "background"))
    assert grams == 120_002 and room < 7 * grams


def test_targets_are_marked_in_the_order_of_their_texts(spark):
    blocks = spark.createDataFrame([(1, [5, None, 7, 5]), (2, [9]), (3, [7, 8])], "block long, doc_ids array<long>")
    targets = spark.createDataFrame([(5,), (8,), (8,), (None,)], "doc_id long")
    assert {r.block: r.targets for r in domain_scores.target_marks(blocks, targets).collect()} == {
        1: [True, False, False, True], 2: [False], 3: [False, True]}


def test_packed_numbers_come_back():
    numbers, lengths = np.array([0, 1, 255, 256, 2 ** 40, 2 ** 62, 7]), np.array([0, 3, 0, 4, 0])
    rows = pa.chunked_array([domain_scores.packed(numbers, lengths)[:2], domain_scores.packed(numbers, lengths)[2:]])
    found, sizes = domain_scores.unpacked(rows, np.int64)
    assert found.tolist() == numbers.tolist() and sizes.tolist() == lengths.tolist()


def test_empty_tables(spark):
    docs = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [line_dedup.dedup_lines(docs), near_duplicates.near_duplicates(docs), license_notices.find_notices(docs),
               benchmark_overlap.find_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")),
               sequence_packing.pack_documents(docs, path), quality_rules.judge(docs), domain_scores.score_domains(docs, labels),
               quality_classifier.score_quality(docs, quality_classifier.fit_on_labels(docs, labels)),
               private_data.replace_private_data(docs, b"test key")]
    assert [result.count() for result in results] == [0] * len(results)


def test_texts_that_only_share_a_passage_are_told_apart_by_sketches(spark, monkeypatch):
    rng = random.Random(8)
    passage = _prose(rng, 5)
    texts = [f"{_prose(rng, 150)} {passage} {_prose(rng, 150)}" for _ in range(12)]
    sets = [near_duplicates.shingle_set(text.encode()) for text in texts]
    sketches = [np.frombuffer(near_duplicates.sketch(s), dtype=np.uint8) for s in [*sets, sets[0][:50]]]
    assert near_duplicates.least_apart(sketches[0], sketches[-1]) <= len(sets[0]) - 50
    assert all(len(sets[0]) < near_duplicates.least_apart(sketches[0], s) <= 2 * len(sets[0]) for s in sketches[1:-1])
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    copy = texts[3].replace(passage, f"{passage} again")
    rows = near_duplicates.near_duplicates(_docs(spark, [*texts, copy])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**{i: i for i in range(12)}, 12: 3}
    assert sum(compared) <= 2


def test_a_large_group_needs_few_comparisons_for_each_copy(spark, monkeypatch, large_group):
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    monkeypatch.setattr(near_duplicates, "BLOCK", 32, raising=False)  # lists of this group take several blocks
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(_docs(spark, large_group)).collect()}
    sets = [near_duplicates.shingle_set(text.encode()) for text in large_group]
    home = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if home[i] != home[j] and 7 * len(np.setxor1d(x, y, assume_unique=True)) <= len(x) + len(y):
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    assert got == dict(enumerate(home))
    assert len(compared) <= 3 and sum(compared) <= 8 * len(sets), compared
