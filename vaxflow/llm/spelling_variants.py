"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two words are near each other exactly if their common prefix and common suffix together reach the
longer one's length less one. Words are put into matrices of code points, padded to one length, and
tiles of the matrix are compared whole, every word of one tile with every word of another.

Only words that can be near each other meet in a tile. The place of the edit lies in one of a few
segments of the longer word, and all outside that segment is the same in both. So each word stands in
one block for each segment, named by what lies outside it, once as the longer and once as the shorter
word. A pair is counted in the block of the segment in which its common prefix ends, thus once. A
segment has ``SEGMENT`` letters, or an eighth of a word that is very long. That bounds a block by the
number of ways to fill one segment, however many texts and words there are.

A word's form is its most frequent near word, if that is ``ratio`` times as frequent. Forms of forms
lead to the root, in few steps, as each is so much more frequent than the last.

Defined results: NULL texts have no words; words stay as they are but for A-Z, which are lower-cased;
ties between near words go to the first in code-point order; words without near words are their own
root; empty tables give an empty result; other columns and ids are ignored, and repeated rows count
each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.llm.words import cut_by_size
from vaxflow.plans.output import fresh_output_dir, write_and_read

LETTERS = re.compile("[a-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SEGMENT = 3
TILE = 32  # words in a tile
CELLS = 1 << 22  # code points compared at once


def letter_runs(text: str) -> list[str]:
    """Runs of the letters A-Z, lower-cased, and of those from U+00C0 to U+00FF."""
    return LETTERS.findall(text.translate(LOWER))


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each word of ``min_length`` letters or more occurs, from ``min_count`` times on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, 16 << 20):
            found: Counter[str] = Counter()
            for text in batch.column("text"):
                found.update(letter_runs(text.as_py() or ""))
            words = [word for word in found if len(word) >= min_length]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def in_blocks(words: DataFrame) -> DataFrame:
    """``longer, first, last, block, word, n``: each word in the blocks in which near words can stand.

    ``longer`` is the length of the longer word of a pair, and its letters from ``first`` up to
    ``last`` may differ.
    """
    size = F.length("word")
    width = F.greatest(F.lit(SEGMENT), F.ceil(F.col("longer") / 8).cast("int"))
    by_length = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer")).withColumn("width", width)
    by_segment = by_length.select("word", "n", "longer", "width", F.explode(
        F.sequence(F.lit(0), F.col("longer") - 1, F.col("width"))).alias("first"))
    last = F.least(F.col("first") + F.col("width"), F.col("longer"))
    after = F.col("longer") - F.col("last")  # letters behind the segment
    return by_segment.withColumn("last", last).select(
        "longer", "first", "last",
        F.xxhash64("longer", "first", F.substring("word", F.lit(1), F.col("first")),
                   F.substring("word", size - after + 1, after)).alias("block"), "word", "n")


def near_in_tiles(words: list[str], longer: int, first: np.ndarray, last: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words``, sorted by block, whose words are near each other.

    All words have ``longer`` letters or one less.
    """
    count = -(-len(words) // TILE) * TILE
    left = np.zeros((count, longer), dtype=np.uint32)
    left[:len(words)] = np.array(words, dtype=f"U{longer}").view(np.uint32).reshape(-1, longer)
    full = left[:, -1] != 0
    right = np.where(full[:, None], left, np.roll(left, 1, axis=1))
    ends = np.searchsorted(block, block, side="right")  # of each word's block
    reach = (ends[np.minimum(np.arange(TILE - 1, count, TILE), len(words) - 1)] - 1) // TILE  # last tile with words of this one's blocks
    left, right, full = (part.reshape(-1, TILE, *part.shape[1:]) for part in (left, right, full))
    block, first, last = (np.pad(part, (0, count - len(words))).reshape(-1, TILE) for part in (block, first, last))
    real = (np.arange(count) < len(words)).reshape(-1, TILE)
    own = np.arange(len(reach))
    a = np.repeat(own, reach - own + 1)
    b = a + np.arange(len(a)) - np.repeat(np.cumsum(reach - own + 1) - (reach - own + 1), reach - own + 1)
    pairs = [np.empty((2, 0), dtype=np.int64)]
    step = max(1, CELLS // (TILE * TILE * longer))
    for at in range(0, len(a), step):
        x, y = a[at:at + step], b[at:at + step]
        prefix = (left[x][:, :, None] == left[y][:, None]).argmin(axis=3)
        suffix = (right[x][:, :, None, ::-1] == right[y][:, None, :, ::-1]).argmin(axis=3)
        near = ((prefix + suffix >= longer - 1) & (block[x][:, :, None] == block[y][:, None]) & real[x][:, :, None] & real[y][:, None]
                & (full[x][:, :, None] | full[y][:, None]) & (prefix >= first[x][:, :, None]) & (prefix < last[x][:, :, None]))
        tile, i, j = np.nonzero(near)
        i, j = x[tile] * TILE + i, y[tile] * TILE + j
        pairs.append(np.stack([i, j])[:, i < j])
    i, j = np.concatenate(pairs, axis=1)
    return i, j


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all near words of each word, with their counts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_blocks(batches):
            sizes = part.column("longer").to_numpy()
            starts = np.flatnonzero(np.diff(sizes, prepend=-1))
            for start, end in pairwise([*starts.tolist(), len(sizes)]):
                rows = part.slice(start, end - start)
                i, j = near_in_tiles(rows.column("word").to_pylist(), int(sizes[start]),
                                     *(rows.column(name).to_numpy() for name in ("first", "last", "block")))
                one, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("word").take(one), rows.column("word").take(other), rows.column("n").take(other)],
                    ["word", "near", "near_n"])

    return (in_blocks(words).repartition("block").sortWithinPartitions("longer", "block")
            .mapInArrow(compare, "word string, near string, near_n long"))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows between batches so that no block is split, without blocks of one word."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block = batch.column("block").to_numpy()
        other = np.flatnonzero(block != block[-1])
        start = int(other[-1]) + 1 if len(other) else 0
        if waiting and (start or waiting[-1].column("block")[0].as_py() != block[0]):
            yield _shared([*waiting, batch.slice(0, start)])
            waiting = []
        elif start:
            yield _shared([batch.slice(0, start)])
        waiting.append(batch.slice(start))
    if waiting:
        yield _shared(waiting)


def _shared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(parts)
    block = rows.column("block").to_numpy()
    same = np.diff(block) == 0
    return rows.filter(pa.array(np.append(same, False) | np.insert(same, 0, False)))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs`` that is long and frequent enough."""
    root = fresh_output_dir(docs.sparkSession, "spelling-variants")
    words = write_and_read(word_counts(docs, min_length, min_count), f"{root}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = write_and_read(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), f"{root}/forms")
    # Each turn doubles the steps that a link takes towards the root.
    links, turn = formed.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = write_and_read(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{root}/roots-{turn}")
        if links.where("moved").isEmpty():
            break
        links, turn = links.drop("moved"), turn + 1
    return formed.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
