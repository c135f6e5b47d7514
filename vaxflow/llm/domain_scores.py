"""Score documents by how much more a target model expects them than a background model.

Both models are interpolated word-pair models with one vocabulary, all words of the corpus,
and the same smoothing. The target model counts the documents named as target, the background
model all others. A document's score is its mean loss in bits a word under the target model
less that under the background model: the lower, the closer to the target. A document's own
words are taken out of the counts before it is scored, or its rare words would always speak
for the model that it belongs to.

The counts grow with the corpus, so no task and not the driver ever holds all of them.
Documents are put into blocks of a few megabytes, which count their own words and pairs. The
counts are added up by ranges of hashes, and each block gets back the totals of just the words
and pairs it holds. Numbers are exchanged as bytes, with those of one place next to each other:
hashes as steps from one to the next and small counts are then mostly runs of zeros, which
compression takes out.

Defined results: texts without words have no tokens and score 0; with no other target
documents, or none besides them, that model falls back to equal odds for all words; repeated
rows count each time; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import alnum_words, gram_hashes, texts_of, word_hashes
from vaxflow.plans.output import fresh_output_dir, write_and_read

EDGE = word_hashes([b" "])  # ends each text and stands before the next; no word is a blank
BLOCK = 4 << 20  # bytes of text in a block
RANGE = 8 << 20  # bytes of text whose words and pairs one range of hashes has about room for
PAIR = np.uint64(1)  # the last bit of a hash tells pairs from words


def in_blocks(docs: DataFrame) -> DataFrame:
    """Rows ``block, size, doc_ids, texts``, each with the documents of one block."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK, prepend=-1))
            for start, end in pairwise([*starts.tolist(), len(sizes)]):
                lists = [pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), column.slice(start, end - start))
                         for column in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([int(sizes[start:end].sum())], pa.int64()), *lists],
                    ["block", "size", "doc_ids", "texts"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        gather, "block long, size long, doc_ids array<long>, texts array<string>")


def target_marks(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``block, targets``: for each document of a block, in their order, whether it is a target.

    Only ids are exchanged. The marks take a bit for each document, so Spark can usually send them to the texts.
    """
    wanted = target_ids.select(F.col("doc_id").cast("long").alias("id"), F.lit(True).alias("wanted")).where("id is not null").distinct()
    marked = F.struct("place", F.col("wanted").isNotNull().alias("is_target"))
    return (blocks.select("block", F.posexplode("doc_ids").alias("place", "id")).join(wanted, "id", "left")
            .groupBy("block").agg(F.array_sort(F.collect_list(marked))["is_target"].alias("targets")))


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens each text has, and each token's hash alone and with the token before it.

    Tokens are the words and, in texts that have any, the end of the text.
    """
    hashed = [word_hashes(alnum_words(text)) for text in texts]
    lengths = np.array([len(words) + 1 if len(words) else 0 for words in hashed], dtype=np.int64)
    words = np.concatenate([EDGE, *(part for words in hashed if len(words) for part in (words, EDGE))])
    return lengths, words[1:] & ~PAIR, gram_hashes(words, 2) | PAIR


def packed(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the next ``lengths[i]`` numbers: first all their lowest bytes, then all second ones."""
    width, ends = numbers.itemsize, np.cumsum(lengths)
    place = np.arange(len(numbers)) + np.repeat((width - 1) * (ends - lengths), lengths)
    step, data = np.repeat(lengths, lengths), np.empty(width * len(numbers), dtype=np.uint8)
    for column in numbers.view(np.uint8).reshape(-1, width).T:
        data[place] = column
        place += step
    offsets = np.append(0, width * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpacked(rows: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a ``packed`` column, and how many each row has."""
    width = np.dtype(kind).itemsize
    lengths = pc.binary_length(rows).to_numpy().astype(np.int64) // width
    data = np.concatenate([np.empty(0, np.uint8), *(_bytes_of(chunk) for chunk in rows.chunks)])
    place = np.arange(lengths.sum()) + np.repeat((width - 1) * (np.cumsum(lengths) - lengths), lengths)
    step, numbers = np.repeat(lengths, lengths), np.empty((len(place), width), dtype=np.uint8)
    for i in range(width):
        numbers[:, i] = data[place]
        place += step
    return numbers.reshape(-1).view(kind), lengths


def _bytes_of(rows: pa.BinaryArray) -> np.ndarray:
    if not len(rows):
        return np.empty(0, np.uint8)
    offsets = np.frombuffer(rows.buffers()[1], dtype=np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]


def gram_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Counts of the words and pairs of each block: ``range, block, grams, target, background``.

    The last three are ``packed``; ``grams`` has the first hash of a row and the steps to the next ones.
    """
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, words, pairs = tokens_of(texts_of(batch.column("texts")[row].values))
                grams, which = np.unique(np.concatenate([words, pairs]), return_inverse=True)
                target = np.tile(np.repeat(np.array(batch.column("targets")[row].as_py(), dtype=bool), lengths), 2)
                sides = [np.bincount(which[side], minlength=len(grams)) for side in (target, ~target)]
                sizes = np.diff([0, *np.searchsorted(grams, bounds), len(grams)])
                steps, starts = np.diff(grams, prepend=np.uint64(0)), (np.cumsum(sizes) - sizes)[sizes > 0]
                steps[starts] = grams[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(ranges, dtype=np.int32)), pa.array([batch.column("block")[row].as_py()] * ranges),
                     packed(steps, sizes), *(packed(side.astype(np.int32), sizes) for side in sides)],
                    ["range", "block", "grams", "target", "background"])

    return blocks.select("block", "texts", "targets").mapInArrow(
        count, "range int, block long, grams binary, target binary, background binary").where("length(grams) > 0")


def gram_totals(counts: DataFrame) -> DataFrame:
    """For each row of ``counts`` the ``packed`` totals over all blocks, in the order of its grams.

    One row of each range also tells how many different words the range has (``vocabulary``),
    and how often they occur in either model.
    """

    def add_up(group: pa.Table) -> pa.Table:
        steps, sizes = unpacked(group.column("grams"), np.uint64)
        sums = np.cumsum(steps)  # wraps around, as the differences below do
        starts = np.cumsum(sizes) - sizes
        grams, which = np.unique(sums - np.repeat(sums[starts] - steps[starts], sizes), return_inverse=True)
        totals = [np.bincount(which, unpacked(group.column(name), np.int32)[0], len(grams)).astype(np.int64)
                  for name in ("target", "background")]
        words = grams & 1 == 0
        once = np.zeros((3, len(sizes)), dtype=np.int64)
        once[:, 0] = words.sum(), totals[0][words].sum(), totals[1][words].sum()
        return pa.table([group.column("range"), group.column("block"),
                         *(packed(total[which], sizes) for total in totals), *map(pa.array, once)],
                        ["range", "block", "target", "background", "vocabulary", "target_words", "background_words"])

    return counts.groupBy("range").applyInArrow(
        add_up, "range int, block long, target binary, background binary, "
                "vocabulary long, target_words long, background_words long")


def score_domains(docs: DataFrame, target_ids: DataFrame, prior: float = 20.0) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` for each document.

    ``target_ids`` has the ``doc_id`` of the documents that stand for the target. Pairs are
    smoothed towards single words with ``prior`` virtual counts.
    """
    root = fresh_output_dir(docs.sparkSession, "domain-scores")
    blocks = write_and_read(in_blocks(docs), f"{root}/blocks")
    blocks = blocks.join(write_and_read(target_marks(blocks, target_ids), f"{root}/marks"), "block")
    ranges = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // RANGE
    totals = write_and_read(gram_totals(gram_counts(blocks, ranges)), f"{root}/totals")
    vocabulary, *occurrences = (n or 0 for n in totals.agg(
        F.sum("vocabulary"), F.sum("target_words"), F.sum("background_words")).first())

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts, targets = (block.column(name).combine_chunks().flatten() for name in ("doc_ids", "texts", "targets"))
        lengths, words, pairs = tokens_of(texts_of(texts))
        result = np.zeros((2, len(lengths)))
        if len(words):
            grams, which = np.unique(np.concatenate([words, pairs]), return_inverse=True)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            _, place, times = np.unique(np.tile(doc, 2) * len(grams) + which, return_inverse=True, return_counts=True)
            own_word, own_pair = np.split(times[place], 2)  # within the token's document
            ends = np.cumsum(lengths[lengths > 0])
            found = found.sort_by("range")
            is_target = targets.to_numpy(zero_copy_only=False).astype(bool)
            for side, name in enumerate(("target", "background")):
                word, pair = np.split(unpacked(found.column(name), np.int64)[0][which], 2)
                inside = is_target[doc] == (side == 0)
                word, pair = word - own_word * inside, pair - own_pair * inside
                before = np.roll(word, 1)
                before[ends - lengths[lengths > 0]] = word[ends - 1]  # an edge stands before a text as well as after it
                single = (word + 1) / (occurrences[side] - lengths[doc] * inside + vocabulary)
                bits = -np.log2((pair + prior * single) / (before + prior))
                result[side] = np.bincount(doc, bits, len(lengths)) / np.maximum(lengths, 1)
        return pa.table([ids, pa.array(lengths), *map(pa.array, result), pa.array(result[0] - result[1])],
                        ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def domain_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's loss under a model of good documents against one of all others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_domains(docs, labels.where("quality = 1 and toxic = 0"))
