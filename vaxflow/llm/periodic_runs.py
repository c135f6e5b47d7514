"""Find passages that repeat the same few words over and over, and leave out the repeats.

A run is a stretch of consecutive words with a smallest period ``q``, so that words ``q`` apart are
the same, that no neighbouring word extends. Runs of ``min_length`` words or more that hold their
period at least ``min_exponent`` times are reported.

Words are read in order against a sparse table of lags. A word that occurred before continues the
diagonal of that lag if the word before it was on the same one, and starts a new one otherwise;
where a diagonal that is long enough ends, it is a run. Frequent words have many earlier
occurrences, most of them by chance. So lags of up to 2, 4, 8, ... words are followed in turn, each
over the last 2, 4, 8, ... words instead of one: within a run, the nearest earlier occurrence of
that many words is always one period back. That leaves one lag for each word and turn. Only words
that still repeat take part in the next turn, so a text without repeats costs little more than
reading it, and one that says the same word a million times costs no more than any other.

Defined results: NULL texts have no words; texts without runs keep all words; each row is
judged by itself, also when rows repeat or have no ``doc_id``; empty tables give an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.llm.words import blank_words, cut_by_size, texts_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_codes(texts: list[list[bytes]]) -> np.ndarray:
    """All texts in a row as numbers: equal for equal words of one text, never across texts."""
    codes, base = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        codes += [known.setdefault(word, base + len(known)) for word in words]
        base += len(known)
    return np.array(codes, dtype=np.int64)


def runs_of(codes: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """Columns ``start, length, period`` of all runs, by start and period."""
    if min_exponent < 3 or min_length < 3:
        raise ValueError("runs need at least three words and three periods")
    places = np.flatnonzero(np.bincount(codes)[codes] > 1) if len(codes) else codes
    name = np.full(len(codes), -1)  # of the last ``size`` words at each place, -1 where they don't repeat
    name[places] = codes[places]
    found, size = [np.empty((0, 3), dtype=np.int64)], 1
    while len(places):
        half, size = size, 2 * size
        places = places[places >= half]
        places = places[name[places - half] >= 0]
        _, names, times = np.unique(name[places - half] * (len(codes) + 1) + name[places], return_inverse=True, return_counts=True)
        repeated = times[names] > 1
        places, names = places[repeated], names[repeated]
        name[:] = -1
        name[places] = names
        order = np.argsort(names, kind="stable")
        lag = np.zeros(len(places), dtype=np.int64)  # to the nearest earlier occurrence
        lag[order[1:]] = np.where(np.diff(names[order]) == 0, np.diff(places[order]), 0)
        starts = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        steps = np.diff(np.append(starts, len(places)))
        period = lag[starts]
        length = steps - 1 + size + period
        long = (period > (half if half > 1 else 0)) & (period <= size) & (length >= np.maximum(min_length, min_exponent * period))
        found.append(np.stack([places[starts] - size + 1 - period, length, period], axis=1)[long])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed``: the runs, and the text without what repeats their first period."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches):
            texts = [blank_words(text) for text in texts_of(batch.column("text"))]
            runs = runs_of(word_codes(texts), min_length, min_exponent)
            sizes = np.array([len(words) for words in texts], dtype=np.int64)
            ends = np.cumsum(sizes)
            repeats = np.zeros(sizes.sum() + 1, dtype=np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeats) == 0
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            with_runs = set(owner.tolist())
            collapsed = [b" ".join(words if i not in with_runs else
                                   [word for word, keep in zip(words, kept[ends[i] - sizes[i]:ends[i]], strict=True) if keep])
                         for i, words in enumerate(texts)]
            values = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - (ends - sizes)[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), values),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run, and digests of all runs and of the text that is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    start, length, period = -F.col("_longest.start"), F.col("_longest.length"), -F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
