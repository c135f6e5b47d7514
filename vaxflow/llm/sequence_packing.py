"""Pack tokenised documents into as few training sequences as possible.

Documents become token ids plus an end id; only those longer than a sequence are cut.
Which lengths share a sequence is decided on the histogram of piece lengths, which has at
most ``capacity`` bins however many documents there are. Pieces are placed best-fit, longest first,
and the number of sequences is held against a lower bound. Where it is not close, the
configuration linear program (one variable for each way to fill a sequence) is solved by column
generation: a knapsack dynamic program finds the best filling at the current prices of the
lengths, until none is worth clearly more than a sequence. The solution is rounded down to whole
sequences, and what remains is placed best-fit. Spark then numbers the pieces of each length and
looks up their places.

Defined results: a NULL or empty text is one piece that holds only the end id; each row is
packed, also with a repeated or NULL ``doc_id``; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.llm.words import list_column
from vaxflow.plans.output import fresh_output_dir, write_and_read

CAPACITY = 4096
END_ID = 1
GAP = 0.001  # share of sequences above the lower bound from which a better plan is looked for
CACHE_WORDS = 1_000_000  # words a worker process remembers, about 250 bytes each

# Byte-level vocabularies write each byte as a character: printable ones as themselves, the
# others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

# The tokenizer's own rule for cutting normalised text, with white space left out.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids of whole texts by a word-level BPE file, encoding each different word once.

    The file's model never joins across words, so the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts with special tokens, or with control characters that only Python takes for white
        # space, go to the tokenizer whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.separators = re.compile(r"[\x1c-\x1f]")
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special) or self.separators.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        # Letter by letter, as the file's normaliser does it: no special form for a final sigma.
        words = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        try:
            return np.frombuffer(b"".join([self.words[word] for word in words]), dtype="<u4")
        except KeyError:
            self._learn(words)
            return np.frombuffer(b"".join([self.words[word] for word in words]), dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        for word in words:
            if word not in self.words:
                pieces = [word] if word.isalpha() else PIECES.findall(word)
                self.words[word] = b"".join([self.words.get(piece) or self._encode_piece(piece) for piece in pieces])

    def _encode_piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        tokens = self.tokenizer.model.tokenize(
            piece if plain else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        self.words[piece] = ids
        return ids


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs, with the words it knows."""
    return WordTokenizer(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row for each piece, numbered within its task and length: ``task, rank``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        tokenizer = shared_tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([END_ID], dtype="<u4")
        for batch in batches:
            rows, ids = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.concatenate([tokenizer.encode(text or ""), end])
                for piece, start in enumerate(range(0, len(tokens), capacity)):
                    own = tokens[start:start + capacity]
                    rows.append((row, piece, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)]))
                    seen[len(own)] += 1
                    ids.append(own)
            table = np.array(rows, dtype=np.int64).reshape(-1, 7)
            columns = [batch.column("doc_id").take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                       *(pa.array(table[:, i]) for i in range(2, 5)), pa.array(table[:, 5].astype(np.int32)),
                       pa.array(table[:, 6])]
            if with_ids:
                flat = np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32)
                columns.append(list_column(flat, [len(own) for own in ids], pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
             + (", ids array<int>" if with_ids else ""))


def best_filling(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """How often each length stands in the best-priced filling of one sequence (a knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    shortest = int(lengths[0])
    for start in range(shortest, capacity + 1, shortest):  # rooms that differ by less don't depend on each other
        rooms = np.arange(start, min(start + shortest, capacity + 1))
        usable = lengths[:np.searchsorted(lengths, rooms[-1], side="right")]
        rest = rooms[:, None] - usable
        values = np.where(rest >= 0, best[rest] + prices[:len(usable)], -np.inf)
        top = values.argmax(axis=1)
        reached = np.maximum.accumulate(np.concatenate([best[start - 1:start], values.max(axis=1)]))
        best[rooms] = reached[1:]
        choice[rooms] = np.where(reached[1:] > reached[:-1], top, -1)
    filling: dict[int, int] = {}
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
            continue
        length = int(lengths[choice[room]])
        filling[length] = filling.get(length, 0) + 1
        room -= length
    return filling


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound for the number of sequences.

    For each ``small`` up to half a sequence: pieces that leave less room than ``small`` need a
    sequence each, which no piece of at least ``small`` can share; those between fill whole ones at best.
    """
    number = np.zeros(capacity + 1, dtype=np.int64)
    number[list(counts)] = list(counts.values())
    pieces, tokens = (np.concatenate([[0], np.cumsum(n)]) for n in (number, number * np.arange(capacity + 1)))
    small = np.arange(capacity // 2 + 1)
    large = capacity - small + 1
    return int((pieces[-1] - pieces[large] - (tokens[small] - tokens[large]) // capacity).max())


def solve_fillings(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings with the whole number of sequences that use each, never more than the pieces allow.

    The simplex method on the configuration linear program. It starts with sequences of one length
    each, and ends when the worth of a best filling has shown that the solution is within ``GAP`` of
    the optimum.
    """
    lengths = np.array(sorted(counts))
    place = {length: i for i, length in enumerate(lengths.tolist())}
    fillings = [{length: capacity // length} for length in lengths.tolist()]
    inverse = np.diag(1 / (capacity // lengths))
    # Slightly different demands keep the method from going in circles between equal solutions.
    amounts = inverse @ (np.array([counts[length] for length in lengths.tolist()]) + 1e-6 * np.arange(1, len(lengths) + 1))
    bound = 0.0
    while True:
        prices = inverse.sum(axis=0)
        filling = best_filling(lengths, prices, capacity)
        column = np.zeros(len(lengths))
        for length, times in filling.items():
            column[place[length]] = times
        bound = max(bound, amounts.sum() / (prices @ column))
        if amounts.sum() <= (1 + GAP) * bound:
            break
        change = inverse @ column
        steps = np.divide(amounts, change, out=np.full(len(lengths), np.inf), where=change > 1e-9)
        out = int(np.argmin(steps))
        amounts = np.maximum(amounts - steps[out] * change, 0)
        amounts[out] = steps[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        fillings[out] = filling
    left = dict(counts)
    whole = []
    for filling, amount in zip(fillings, amounts.tolist(), strict=True):
        number = min(int(amount + 1e-3), *(left[length] // times for length, times in filling.items()))
        if number:
            whole.append((filling, number))
            for length, times in filling.items():
                left[length] -= number * times
    return whole


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Groups of equal sequences: the lengths inside, in order, and how many there are.

    Works on counts of lengths, so its cost depends on ``capacity`` and not on the number of pieces.
    """
    if not counts:
        return []
    size = lambda plan: sum(number for _, number in plan)
    plan = best_fit(counts, [], capacity)
    if size(plan) > 1 + (1 + GAP) * fewest_sequences(counts, capacity):
        plan = min(plan, best_fit(counts, solve_fillings(counts, capacity), capacity), key=size)
    return plan


def best_fit(counts: dict[int, int], fillings: list[tuple[dict[int, int], int]], capacity: int) -> list[tuple[list[int], int]]:
    """The sequences of ``fillings``, with all other pieces placed where they leave the least room, longest first."""
    left = dict(counts)
    by_room: dict[int, list[tuple[list[int], int]]] = {}

    def put(inside: list[int], number: int) -> None:
        by_room.setdefault(capacity - sum(inside), []).append((inside, number))

    for filling, number in fillings:
        put([length for length, times in sorted(filling.items(), reverse=True) for _ in range(times)], number)
        for length, times in filling.items():
            left[length] -= number * times
    for length in sorted(left, reverse=True):
        while left[length]:
            room = min((room for room, groups in by_room.items() if room >= length and groups), default=None)
            if room is None:
                fits = capacity // length
                number, rest = divmod(left[length], fits)
                if number:
                    put([length] * fits, number)
                if rest:
                    put([length] * rest, 1)
                left[length] = 0
                continue
            inside, number = by_room[room].pop()
            fits = min(room // length, max(1, left[length] // number))
            used = min(number, left[length] // fits)
            put(inside + [length] * fits, used)
            if number > used:
                by_room[room].append((inside, number - used))
            left[length] -= used * fits
    return [group for groups in by_room.values() for group in groups]


def _slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset`` by length and rank."""
    slots, sequence, ranks = [], 0, {}
    for inside, number in plan:
        offset = 0
        for length in inside:
            slots.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + number
            offset += length
        sequence += number
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and the token ``ids`` of each piece."""
    spark = docs.sparkSession
    pieces = write_and_read(tokenised_pieces(docs, tokenizer_path, capacity, with_ids), fresh_output_dir(spark, "pieces"))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(histogram, capacity)))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    names = [name for name in pieces.columns if name not in ("task", "rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank, earlier_ones = (batch.column(name).to_numpy() for name in ("length", "rank", "before"))
            slot = np.searchsorted(keys, length << 48 | (rank + earlier_ones), side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names),
                 pa.array(table[slot, 2] + rank + earlier_ones - table[slot, 1]), pa.array(table[slot, 3])],
                [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes if name in names)
    return pieces.join(before, ["length", "task"]).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def sequence_packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of each document piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
