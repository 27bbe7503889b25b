"""Toxicity scores by a small convolutional text classifier trained with numpy.

A word's embedding is the sum of the hashed embeddings of the word and of its
first characters, so unseen forms of a known stem still count. Filters of
several widths run over the words of the whole text, each keeps its highest
response, and a logistic layer turns these into a score. The first embedding
component starts as the log-odds of a feature, which leaves little to learn.

The model has a fixed size and learns from all labelled texts. These are dealt
into pieces; in each epoch every piece continues from the same model, and the
mean of the results, weighted by texts, is the next one. Decisions use a threshold for
each language, calibrated on all these texts. For that, each half of them is scored by
a model that learned from the other half only.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.llm.rows import map_rows, unpacked
from lexilink.session import cut_lineage, drop_scratch, load_table, scratch_path

#: Characters of the labelled texts in one piece on average, and numbers of a sum that travel as one row.
PIECE_CHARS, PART = 16_000_000, 1 << 16
BUCKETS, SIZE, STEM = 1 << 18, 6, 4
WIDTHS, FILTERS = (1, 2, 3), 4
#: Texts in which a feature must occur to have an embedding.
LEAST_TEXTS = 3
EPOCHS, RATE = 3, 0.05
#: Possible thresholds.
GRID = np.linspace(0.05, 0.95, 91)
#: Weight of all languages in the choice of a language's threshold.
SHARED_TEXTS = 200
REMEMBERED_WORDS = 200_000
WORDS = re.compile(r"\w+").findall


def _features(word: str) -> tuple[int, int]:
    return zlib.crc32(word.encode()) % BUCKETS, zlib.crc32(b"^" + word[:STEM].encode()) % BUCKETS


def text_features(text: str | None) -> np.ndarray:
    """The two hashed features of every word of a text; a null text has no words."""
    words = WORDS((text or "").lower())
    known = {word: _features(word) for word in set(words)}
    return np.array(list(map(known.__getitem__, words)), np.int32).reshape(-1, 2)


@dataclass
class ToxicityModel:
    """Embeddings, filters and output weights; thresholds by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.known = np.zeros((1024, SIZE), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _embedded(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > REMEMBERED_WORDS:
            self.__post_init__()
        new = list(set(words).difference(self.rows))
        first, last = len(self.rows), len(self.rows) + len(new)
        if last > len(self.known):
            self.known = np.concatenate([self.known, np.zeros((max(last, len(self.known)), SIZE), np.float32)])
        if new:
            self.known[first:last] = self.embeddings[np.array([_features(w) for w in new])].sum(1)
            self.rows.update(zip(new, range(first, last)))
        return self.known[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter and the place where it occurs; 0 where no filter responds."""
        best, places = np.zeros(len(self.weights), np.float32), np.full(len(self.weights), -1)
        for i, (width, own) in enumerate(zip(WIDTHS, self.filters)):
            n = len(vectors) - width + 1
            if n > 0:
                found = sum(vectors[j : j + n] @ own[j] for j in range(width))
                at = found.argmax(0)
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                best[part] = np.maximum(found[at, np.arange(FILTERS)], 0)
                places[part] = np.where(best[part] > 0, at, -1)
        return best, places

    def score(self, text: str | None) -> float:
        """From 0 to 1; a null text counts as empty."""
        return self._score(self._embedded(WORDS((text or "").lower())))

    def score_features(self, features: np.ndarray) -> float:
        """The score of a text given by its features."""
        return self._score(self.embeddings[features].sum(1))

    def _score(self, vectors: np.ndarray) -> float:
        best, _ = self.pooled(vectors)
        return float(1 / (1 + np.exp(-np.clip(best @ self.weights + self.bias, -30, 30))))

    def parameters(self) -> np.ndarray:
        """All learned numbers but the thresholds in one array."""
        return np.concatenate([x.ravel() for x in (self.embeddings, *self.filters, self.weights, np.array([self.bias]))])

    def set_parameters(self, values: np.ndarray) -> None:
        arrays = [self.embeddings, *self.filters, self.weights]
        for array, part in zip(arrays, np.split(values, np.cumsum([x.size for x in arrays]))):
            array[:] = part.reshape(array.shape)
        self.bias = float(values[-1])


def _counted(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, BUCKETS))
    for features, label in zip(texts, labels):
        counts[label, np.unique(features)] += 1
    return counts


def _started(counts: np.ndarray, totals: np.ndarray) -> ToxicityModel:
    """The model before training, from the texts of each label that hold a feature and all texts of each label."""
    rng = np.random.default_rng(11)
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = np.maximum(odds, 0) / 4
    embeddings[counts.sum(0) < LEAST_TEXTS] = 0
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for own in filters:
        own[:, 0] += 1 / len(own)
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.5, np.float32), -6.0)


def _learn(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, totals: np.ndarray, epoch: int) -> None:
    """One pass over the texts in random order; ``totals`` of the labels balance their steps."""
    embeddings, filters = model.embeddings, model.filters
    balance = np.sqrt(totals.sum() / (2 * np.maximum(totals, 1)))
    rate = RATE / (1 + epoch)
    for i in np.random.default_rng(epoch).permutation(len(texts)):
        vectors = embeddings[texts[i]].sum(1)
        best, places = model.pooled(vectors)
        score = 1 / (1 + np.exp(-np.clip(best @ model.weights + model.bias, -30, 30)))
        slope = rate * balance[labels[i]] * (score - labels[i])
        if abs(slope) < 1e-5:
            continue
        back = slope * model.weights
        model.weights -= slope * best
        model.bias -= slope
        for f in np.flatnonzero(places >= 0):
            own = filters[f // FILTERS]
            window = slice(places[f], places[f] + len(own))
            seen, column = vectors[window].copy(), own[:, :, f % FILTERS].copy()
            own[:, :, f % FILTERS] -= back[f] * seen
            for features, step in zip(texts[i][window], back[f] * column):
                held = features[embeddings[features].any(1)]
                embeddings[held] -= step


def fit(rows: Sequence[tuple[np.ndarray, str | None, int]]) -> ToxicityModel:
    """Train on (features, language, label) rows in memory and calibrate thresholds on them."""

    def fitted(rows: Sequence[tuple[np.ndarray, str | None, int]]) -> ToxicityModel:
        texts, labels = [r[0] for r in rows], np.array([r[2] for r in rows], int)
        totals = np.bincount(labels, minlength=2)
        model = _started(_counted(texts, labels), totals)
        for epoch in range(EPOCHS):
            _learn(model, texts, labels, totals, epoch)
        return model

    model, reached = fitted(rows), Counter()
    for half in (0, 1):
        other = fitted(rows[1 - half :: 2])
        reached.update((lang, _step(other.score_features(features)), label) for features, lang, label in rows[half::2])
    _calibrate(model, reached)
    return model


def _step(score: float) -> int:
    """How many of the possible thresholds a score reaches."""
    return int(np.searchsorted(GRID, score, side="right"))


def _calibrate(model: ToxicityModel, counts: dict[tuple[str | None, int, int], int]) -> None:
    """For each language the threshold with the fewest errors, in the middle of equally good ones; 0.5 without both labels.

    ``counts`` has the number of texts by language, ``_step`` of the score and
    label. The errors in all languages count as those of ``SHARED_TEXTS`` more
    texts, so that a few odd texts don't decide about a small language.
    """
    reached = {lang: np.zeros((2, len(GRID) + 1)) for lang, _, _ in counts}
    for (lang, step, label), n in counts.items():
        reached[lang][label, step] += n
    every = sum(reached.values())
    for lang, own in reached.items():
        if own.sum(1).all():
            own = own + every * SHARED_TEXTS / every.sum()
            below = own.cumsum(1)[:, :-1]
            errors = np.round(below[1] + own[0].sum() - below[0], 6)
            model.thresholds[lang] = float(np.median(GRID[errors == errors.min()]))


def _array(features: bytes) -> np.ndarray:
    return np.frombuffer(features, np.int32).reshape(-1, 2)


def _total(texts: DataFrame, work: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray | float:
    """The sum of the equally long arrays that ``work`` makes of the texts and labels of every piece; 0 without texts.

    ``texts`` has piece, features and toxic; rows of a piece follow each other.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, rows in groupby(unpacked(batches), itemgetter(0)):
            features, labels = zip(*((_array(f), toxic) for _, f, toxic in rows))
            total = total + work(list(features), np.array(labels, int))
        task = TaskContext.get().partitionId()
        for start in range(0, np.size(total) if np.ndim(total) else 0, PART):
            part = total[start : start + PART].astype(np.float32)
            yield pa.RecordBatch.from_pylist([{"task": task, "start": start, "part": part.tobytes()}])

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")  # the same order each time, as sums of doubles depend on it
        part = sum(np.frombuffer(p.as_py(), np.float32).astype(float) for p in rows["part"])
        return pa.table({"start": rows["start"][:1], "part": [part.tobytes()]})

    parts = texts.select("piece", "features", "toxic").mapInArrow(run, "task long, start long, part binary")
    parts = parts.groupBy("start").applyInArrow(add, "start long, part binary")
    found = [np.frombuffer(r.part) for r in sorted(parts.collect())]
    return np.concatenate(found) if found else 0.0


def _text_counts(texts: DataFrame) -> np.ndarray:
    """The texts of each label that hold a feature, and last all texts of each label."""

    def counted(features: list[np.ndarray], own: np.ndarray) -> np.ndarray:
        return np.concatenate([_counted(features, own).ravel(), np.bincount(own, minlength=2)])

    return np.zeros(2 * BUCKETS + 2) + _total(texts, counted)


def _fitted(texts: DataFrame, counts: np.ndarray) -> ToxicityModel:
    """A model without thresholds that learned from stored texts with these counts."""
    context, totals = texts.sparkSession.sparkContext, counts[-2:]
    model = _started(counts[:-2].reshape(2, -1), totals)
    for epoch in range(EPOCHS):
        shared = context.broadcast(model)

        def learned(features: list[np.ndarray], own: np.ndarray) -> np.ndarray:
            # Most numbers don't change, and zeros take little room on the way.
            copy = deepcopy(shared.value)
            _learn(copy, features, own, totals, epoch)
            return (copy.parameters() - shared.value.parameters()) * len(features)

        model.set_parameters(model.parameters() + _total(texts, learned) / max(1, totals.sum()))
    return model


def train(documents: DataFrame, labels: DataFrame, piece_chars: int = PIECE_CHARS) -> ToxicityModel:
    """Fit on all labelled documents that are not held out; counts, weights and thresholds use every one of them.

    ``documents`` has doc_id, text and lang, ``labels`` has doc_id and toxic (0
    or 1, rows with null are left out). Every fifth document by the checksum of
    its id is held out, so that it can test the model.
    """
    spark = documents.sparkSession
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    marked = labels.filter(F.col("toxic").isin(0, 1) & ~held_out).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = documents.select("doc_id", F.length("text").alias("chars")).join(marked, "doc_id")
    n_texts, chars = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("chars"), F.lit(0))).first()
    if not n_texts:
        return fit([])
    n_pieces = 1 + chars // piece_chars

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, lang, toxic in rows:
            yield doc_id, text_features(text).tobytes(), lang, toxic

    # Both sides are dealt by the id into the pieces, so texts are exchanged once and only labelled ones are hashed.
    known = documents.filter(~held_out).select("doc_id", "text", "lang").repartition(n_pieces, "doc_id")
    known = known.join(marked.repartition(n_pieces, "doc_id"), "doc_id").select("doc_id", "text", "lang", "toxic")
    known = map_rows(known, hashed, "doc_id long, features binary, lang string, toxic int")
    known = known.withColumn("piece", F.pmod(F.hash("doc_id"), F.lit(n_pieces)))
    known = known.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    path = scratch_path(spark, "labelled")
    texts = cut_lineage(known.sortWithinPartitions("piece", F.xxhash64("doc_id"), "features", "toxic"), path)

    halves = [texts.filter(F.col("half") == half) for half in (0, 1)]
    counts = [_text_counts(half) for half in halves]
    model, reached = _fitted(texts, sum(counts)), Counter()
    for half, other, other_counts in zip(halves, halves[::-1], counts[::-1]):
        reached.update(_reached_steps(half, _fitted(other, other_counts)))
    _calibrate(model, reached)
    drop_scratch(spark, path)
    return model


def _reached_steps(texts: DataFrame, model: ToxicityModel) -> dict[tuple[str | None, int, int], int]:
    """The number of stored texts by language, ``_step`` of the score and label."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def steps(rows: Iterator[tuple]) -> Iterator[tuple]:
        for features, lang, toxic in rows:
            yield lang, _step(shared.value.score_features(_array(features))), toxic

    scored = map_rows(texts.select("features", "lang", "toxic"), steps, "lang string, step int, toxic int")
    return {(lang, step, toxic): n for lang, step, toxic, n in scored.groupBy("lang", "step", "toxic").count().collect()}


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and ``toxic``: whether the score reaches the threshold of the row's language.

    The score depends on the text alone; a null text counts as empty. Languages
    without a threshold use 0.5. Repeated rows stay, other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = shared.value
        for doc_id, text, lang in rows:
            score = own.score(text)
            yield doc_id, score, score >= own.thresholds.get(lang, 0.5)

    return map_rows(documents.select("doc_id", "text", "lang"), work, "doc_id long, score double, toxic boolean")


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score is below the threshold of their language, with all columns and without a shuffle."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series, languages: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([own.score(t) < own.thresholds.get(lang, 0.5) for t, lang in zip(texts, languages)], dtype=bool)

    return documents.filter(clean("text", "lang"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A score for every document, from labels of four fifths of the labelled ones."""
    documents = load_table(spark, data_dir, "documents")
    scores = score_documents(documents, train(documents, load_table(spark, data_dir, "labels")))
    return scores.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic").alias("over_threshold"),
    )
