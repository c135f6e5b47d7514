"""Find short license notices in documents, also misspelled ones.

A text is reduced to its lower-cased words of letters and digits, joined by spaces.
Each notice allows a number of edits. Cut into one more piece than that, at least one
piece must stand unchanged in any acceptable copy (pigeonhole), so plain searches for
the pieces locate all candidates. Around each, the ``regex`` library looks for the whole
notice with a bounded number of errors. A misspelled match counts when it holds the same
digits and when the word that names the license has one edit at most, so that one
license isn't taken for another.

Defined results: NULL and empty texts have no words and no notices; each row gets a row of
its own; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import alnum_words, texts_of


@dataclass(frozen=True)
class Notice:
    """A notice to look for: its label, words, naming word, and whether only exact copies count."""

    label: str
    phrase: str
    name: str
    exact: bool = False

    @cached_property
    def edits(self) -> int:
        return 0 if self.exact else len(self.phrase) // 10

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """Pieces of the phrase with their places; some piece survives ``edits`` edits."""
        text, n = self.phrase.encode(), self.edits + 1
        cuts = [len(text) * i // n for i in range(n + 1)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.edits}}}(?![^ ])")

    @cached_property
    def named(self) -> regex.Pattern:
        return regex.compile(rf"(?<![^ ])(?:{regex.escape(self.name)}){{e<=1}}(?![^ ])")


BASE = (
    Notice("mit", "under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "apache"),
    Notice("cc-by-nc", "cc by nc", "nc", exact=True),
)
MORE = (
    Notice("gpl-2", "gnu general public license version 2", "general"),
    Notice("gpl-3", "gnu general public license version 3", "general"),
    Notice("lgpl", "gnu lesser general public license", "lesser"),
    Notice("mpl-2", "mozilla public license version 2", "mozilla"),
    Notice("bsd", "under the bsd license", "bsd"),
    Notice("cc-by-sa", "cc by sa", "sa", exact=True),
)


@dataclass
class Match:
    label: str
    first_word: int
    n_words: int
    edits: int
    likeness: float
    text: str


def exact_matches(notice: Notice, padded: bytes) -> Iterator[Match]:
    """Places where the notice's words stand one after another; ``padded`` has a space at both ends."""
    wanted = f" {notice.phrase} ".encode()
    at = padded.find(wanted)
    while at >= 0:
        yield Match(notice.label, padded.count(b" ", 0, at), notice.phrase.count(" ") + 1, 0, 1.0, notice.phrase)
        at = padded.find(wanted, at + 1)


def fuzzy_matches(notice: Notice, padded: bytes) -> Iterator[Match]:
    """Misspelled copies of the notice, each reported once."""
    reach, spans = notice.edits + 1, []
    for place, seed in notice.seeds:
        at = padded.find(seed)
        while at >= 0:
            spans.append((max(0, at - place - reach), at - place + len(notice.phrase) + reach))
            at = padded.find(seed, at + 1)
    seen = set()
    for start, end in sorted(set(spans)):
        # Whole words only: an edit at the border must not cut a word or a character.
        start = padded.rfind(b" ", 0, start + 1) + 1
        end = padded.find(b" ", min(end, len(padded) - 1))
        piece = padded[start:end if end >= 0 else len(padded)].decode("utf-8", "replace")
        found = notice.pattern.search(piece)
        if not found or not sum(found.fuzzy_counts):
            continue
        text = found.group().strip()
        first = padded.count(b" ", 0, start) - 1 + piece.count(" ", 0, found.start() + len(found.group()) - len(found.group().lstrip()))
        digits = lambda value: [c for c in value if c.isdigit()]
        if first in seen or digits(text) != digits(notice.phrase) or not notice.named.search(text):
            continue
        seen.add(first)
        edits = sum(found.fuzzy_counts)
        yield Match(notice.label, first, text.count(" ") + 1, edits, 1 - edits / len(notice.phrase), text)


FOUND = "array<struct<label:string,first_word:long,n_words:long,edits:int,likeness:double,text:string>>"


def find_notices(docs: DataFrame, base: tuple[Notice, ...] = BASE, more: tuple[Notice, ...] = MORE) -> DataFrame:
    """License notices of each document, with the places and spellings found.

    ``n_base, first_word, last_word`` and ``base_labels`` cover exact copies of the
    ``base`` notices; ``labels``, ``score`` and ``matches`` cover all copies of all.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts_of(batch.column("text")):
                words = alnum_words(text)
                padded = b" " + b" ".join(words) + b" "
                exact = [match for notice in base for match in exact_matches(notice, padded)]
                every = exact + [match for notice in more for match in exact_matches(notice, padded)]
                taken = {(match.label, match.first_word) for match in every}
                every += [match for notice in base + more if notice.edits for match in fuzzy_matches(notice, padded)
                          if (match.label, match.first_word) not in taken]
                places = [match.first_word for match in exact]
                listed = lambda matches: ",".join(sorted({match.label for match in matches}))
                rows.append((len(words), len(exact), min(places, default=None), max(places, default=None), listed(exact),
                             listed(every), max((match.likeness for match in every), default=0.0),
                             [vars(match) for match in sorted(every, key=lambda m: (m.first_word, m.label))]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()),
                 ("likeness", pa.float64()), ("text", pa.string())]))]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              f"labels string, score double, matches {FOUND}")


def license_notices_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in each document."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet")).drop("matches")
