"""Score how toxic texts are, by two language models that share their backoff counts.

Words are spelled by Kneser-Ney models over the letters of a word: each letter is expected after the
``ORDER - 1`` letters before it, with an absolute discount, and what is discounted goes to shorter
contexts, where a letter counts once for each different letter that it followed. One such model is
fitted to all labelled texts. The toxic and the ordinary model count the letters of their own texts
only, and back off to that shared one. So an expression that neither class has seen, or few texts
have, is about as likely in both, and the stems of toxic words count in all their forms.

A word speaks for toxicity by what its toxic log-likelihood exceeds the ordinary one, less ``MARGIN``:
small differences come from the topics and languages of the labelled texts. The sum over a text,
divided by its length, goes through a logistic curve. The curve is fitted to texts that took no part in
the models scoring them.

The models are fitted on the driver to at most ``max_rows`` labelled documents with ``max_bytes`` of
text in all, chosen by a hash of their ids. Fitting and scoring both read whole texts.

Defined results: NULL texts and texts without words are scored as having no toxic word; labels that are
NULL or belong to no document are ignored, and of repeated labels any one is taken; without labels of
both kinds, all scores are the share of toxic ones (0.5 without any); each row is scored, also with a
repeated or NULL ``doc_id``; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import alnum_words, cut_by_size, texts_of

ORDER = 6  # letters in the longest n-gram
DISCOUNT = 0.75
CLASS_DISCOUNT, CLASS_PRIOR = 0.5, 10.0  # virtual letters that the shared model adds to each context of a class
LETTERS = 300  # about as many letters are equally likely where nothing is known
MARGIN = 2.0
SHORT = 20  # virtual ordinary words in each text, so that one word doesn't decide on a very short one
FOLDS = 3
KNOWN_WORDS = 1 << 19  # scores that a task remembers

_ROLL, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Spelling:
    """The letters and the end of each of some words."""

    hashes: list[np.ndarray]  # of the n-grams ending at each letter, by order, starts of words included
    inner: np.ndarray  # all letters but starts of words
    places: np.ndarray  # within the word
    owners: np.ndarray  # which word

    def grams(self, order: int) -> np.ndarray:
        return self.hashes[order][self.inner]

    def contexts(self, order: int) -> np.ndarray:
        """The ``order - 1`` letters before each letter."""
        return self.hashes[order - 1][self.inner - 1]


def spell(words: list[bytes]) -> Spelling:
    """N-grams that would begin before a word are cut off at its start, which is a letter of its own."""
    texts = [f"\x02{word.decode()}\x03" for word in words]
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [np.zeros(len(letters), np.uint64)]
    for order in range(1, ORDER + 1):
        longer = (np.roll(grams[-1], 1) * _ROLL) ^ letters
        longer = (longer ^ (longer >> np.uint64(29))) * _MIX
        grams.append(np.where(place >= order - 1, longer ^ (longer >> np.uint64(32)), grams[-1]))
    inner = np.flatnonzero(place)
    return Spelling(grams, inner, place[inner], np.repeat(np.arange(len(words)), sizes)[inner])


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(default))


@dataclass
class Level:
    """What one order of a model adds to the expectation of the order below it."""

    grams: np.ndarray
    shares: np.ndarray  # of each n-gram in its context, after the discount
    contexts: np.ndarray
    rests: np.ndarray  # what each context leaves to the order below

    @staticmethod
    def fit(grams: np.ndarray, contexts: np.ndarray, counts: np.ndarray, discount: float, prior: float = 0.0) -> "Level":
        seen = counts > 0
        names, first, which = np.unique(grams[seen], return_index=True, return_inverse=True)
        counts = np.bincount(which, counts[seen], len(names))
        places, context = np.unique(contexts[seen][first], return_inverse=True)
        total = np.bincount(context, counts, len(places)) + prior
        lost = np.bincount(context, np.minimum(counts, discount), len(places)) + prior
        return Level(names, ((counts - np.minimum(counts, discount)) / total[context]).astype(np.float32),
                     places, (lost / total).astype(np.float32))

    def expect(self, grams: np.ndarray, contexts: np.ndarray, below: np.ndarray) -> np.ndarray:
        return _values(self.grams, self.shares, grams, 0) + _values(self.contexts, self.rests, contexts, 1) * below


@dataclass
class ToxicityModel:
    shared: list[Level]
    ordinary: Level | None = None
    toxic: Level | None = None
    slope: float = 0.0
    shift: float = 0.0

    @staticmethod
    def fit(ordinary: Counter[bytes], toxic: Counter[bytes]) -> "ToxicityModel":
        """Models of two non-empty counts of words, without the logistic curve."""
        words = list(ordinary | toxic)
        letters = spell(words)
        counts = [np.array([side[word] for word in words], dtype=float)[letters.owners] for side in (ordinary, toxic)]
        levels = []
        for order in range(1, ORDER):
            followed = np.zeros(len(letters.places))
            followed[np.unique(letters.grams(order + 1), return_index=True)[1]] = 1
            levels.append(Level.fit(letters.grams(order), letters.contexts(order),
                                    np.where(letters.places < order, counts[0] + counts[1], followed), DISCOUNT))
        top = letters.grams(ORDER), letters.contexts(ORDER)
        levels.append(Level.fit(*top, counts[0] + counts[1], DISCOUNT))
        return ToxicityModel(levels, *(Level.fit(*top, side, CLASS_DISCOUNT, CLASS_PRIOR) for side in counts))

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """How much more the toxic model expects each word than the ordinary one, beyond the margin."""
        if not words or self.toxic is None:
            return np.zeros(len(words))
        letters = spell(words)
        expected = np.full(len(letters.owners), 1 / LETTERS)
        for order, level in enumerate(self.shared, 1):
            expected = level.expect(letters.grams(order), letters.contexts(order), expected)
        ordinary, toxic = (side.expect(letters.grams(ORDER), letters.contexts(ORDER), expected) for side in (self.ordinary, self.toxic))
        return np.maximum(np.bincount(letters.owners, np.log(toxic / ordinary), len(words)) - MARGIN, 0)

    def densities(self, texts: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        """The evidence in each text for each of its words; ``known`` keeps that of words seen before."""
        found = [alnum_words(text) for text in texts]
        new = list({word for words in found for word in words if word not in known})
        known.update(zip(new, self.evidence(new).tolist(), strict=True))
        return np.array([sum([known[word] for word in words]) / (len(words) + SHORT) for words in found])

    def scores(self, densities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sqrt(densities) + self.shift, -30, 30)))


def fit_curve(densities: np.ndarray, labels: np.ndarray, turns: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve over the root of the densities, by Newton's method."""
    inputs = np.stack([np.sqrt(densities), np.ones(len(labels))], axis=1)
    weights = np.zeros(2)
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slopes = inputs.T @ (labels - chance) - 1e-3 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(bend, slopes)
    return float(weights[0]), float(weights[1])


def fit_model(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Fit to labelled texts, 1 for toxic ones."""
    fold = np.arange(len(texts)) % FOLDS
    counts = {(part, label): Counter() for part in range(FOLDS) for label in (0, 1)}
    for text, part, label in zip(texts, fold.tolist(), labels.tolist(), strict=True):
        counts[part, int(label)].update(alnum_words(text))

    def without(left_out: int | None) -> list[Counter[bytes]]:
        return [sum((counts[part, label] for part in range(FOLDS) if part != left_out), Counter()) for label in (0, 1)]

    if not all(all(without(part)) for part in range(FOLDS)):
        share = float(labels.mean()) if len(labels) else 0.5
        return ToxicityModel([], shift=float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    densities = np.zeros(len(texts))
    for part in range(FOLDS):
        chosen = np.flatnonzero(fold == part)
        densities[chosen] = ToxicityModel.fit(*without(part)).densities([texts[i] for i in chosen], {})
    model = ToxicityModel.fit(*without(None))
    model.slope, model.shift = fit_curve(densities, labels)
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, never takes part in fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 6 << 20) -> ToxicityModel:
    """Fit to labelled documents outside the held-out fifth."""
    spark = docs.sparkSession
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select(F.col("doc_id").cast("long"), "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_rows))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # At most max_rows rows of numbers are broadcast, and as many sizes read here.
    sizes = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.sum(F.octet_length("text")).alias("size"))
             .orderBy(F.xxhash64("doc_id")).toPandas())
    fitting = sizes[sizes["size"].fillna(0).cumsum() <= max_bytes]
    ids = spark.createDataFrame([(int(i), int(t)) for i, t in zip(fitting["doc_id"], fitting["toxic"], strict=True)], "doc_id long, toxic int")
    rows = docs.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "text").toArrow()
    return fit_model([text for chunk in rows.column("text").chunks for text in texts_of(chunk)],
                     rows.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in cut_by_size(batches):
            if len(known) > KNOWN_WORDS:
                known.clear()
            scores = shared.value.scores(shared.value.densities(texts_of(batch.column("text")), known))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
