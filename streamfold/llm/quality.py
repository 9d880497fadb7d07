"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins.  Boosting goes round the features again
and again and adds a shallow tree to the feature's lookup table each time; then it
does the same for pairs of features on coarser bins.  A score is a sum of table
entries, so one can read off what each feature adds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.function_words import FUNCTION_WORDS
from streamfold.llm.columns import unused_name
from streamfold.llm.labelled import fold_of, labelled_sample

SAMPLE_PER_CLASS = 5000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
LEAVES = 3
RATE = 0.2
ACCEPT = 0.3
BLOCK_BYTES = 1 << 20
FEATURES = ["log_words", "word_length", "upper", "digits", "symbols", "sentence_marks", "lines", "repeated_next",
            "distinct", "commonest_word", "function_words", "wide_characters"]
COMMON = frozenset(" ".join(FUNCTION_WORDS.values()).split())


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


CLASSES = np.stack([
    _byte_class(bytes(range(65, 91))), _byte_class(b"0123456789"), _byte_class(b"#$%&*+/<=>@[\\]^_`{|}~!"),
    _byte_class(b".,;:?"), _byte_class(b"\n"), np.arange(256) >= 0xC0]).astype(np.float64)


def text_features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``; an empty text has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    data, counts = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), np.zeros(256)
    for i in range(0, len(data), BLOCK_BYTES):
        counts += np.bincount(data[i:i + BLOCK_BYTES], minlength=256)
    upper, digits, symbols, marks, lines, wide = (CLASSES @ counts / len(data)).tolist()
    tally, n = Counter(words), len(words)
    return [float(np.log(n)), len(text) / n, upper, digits, symbols, marks, lines,
            sum(map(eq, words, words[1:])) / n, len(tally) / n ** 0.9, max(tally.values()) / n,
            sum(map(tally.__getitem__, COMMON.intersection(tally))) / n, wide]


@dataclass
class AdditiveModel:
    """Bin edges by feature, a table by feature, and tables of pairs on coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of the rows of a feature matrix."""
        bins = self.bins(values)
        total = self.intercept + sum(table[b] for table, b in zip(self.tables, bins.T))
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The step for each bin of a tree with few leaves over one row of ordered bins."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = (lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0))
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        options = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                options.append((gains.max(), int(at[gains.argmax()])))
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step of a tree that cuts one feature of a pair once and then the other on either side."""
    best, chosen = -1.0, np.zeros_like(gradient)
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            parts = [(part, _shallow_tree(g[part].sum(axis=0), h[part].sum(axis=0), 2))
                     for part in (slice(None, cut), slice(cut, None))]
            gain = sum(float(g[part].sum(axis=0) @ step) for part, step in parts)
            if gain > best:
                step = np.empty_like(g)
                for part, row in parts:
                    step[part] = row
                best, chosen = gain, step.T if turned else step
    return chosen


def fit_additive(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting.  With one class alone, every score leans to that class."""
    n = len(labels)
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(v, inner)) for v in values.T] if n else [np.zeros(0)] * len(FEATURES)
    mean = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, np.zeros((len(FEATURES), BINS)), [],
                          np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(values)
    total = np.full(n, model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, own in enumerate(bins.T):
            gradient, weight = slopes()
            step = RATE * _shallow_tree(np.bincount(own, gradient, BINS), np.bincount(own, weight, BINS), LEAVES)
            model.tables[f] += step
            total += step[own]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(FEATURES)), 2)}

    def pair_step(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        gradient, weight = (np.bincount(cells[pair], x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
                            for x in slopes())
        step = _pair_tree(gradient, weight)
        return step, float((step * gradient).sum())

    model.pairs = sorted(cells, key=lambda pair: (-pair_step(pair)[1], pair))[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for k, pair in enumerate(model.pairs):
            step = RATE * pair_step(pair)[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def add_features(df: DataFrame, text_col: str = "text", features_col: str = "features") -> DataFrame:
    """Add each whole text's features as an array."""
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    measure.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(features_col, F.arrow_udf(measure, "array<double>").asNondeterministic()(
        F.col(text_col).cast("string")))


def train_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Fit on the features of up to ``per_class`` labelled documents of each class outside fold 0."""
    sample = labelled_sample(documents, labels, "quality", per_class)
    rows = sorted((r["features"], r["label"]) for r in add_features(sample).select("features", "label").collect())
    values = np.array([r[0] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive(values, np.array([r[1] for r in rows], dtype=float))


def score_quality(df: DataFrame, model: AdditiveModel, text_col: str = "text",
                  score_col: str = "quality") -> DataFrame:
    """Add ``score_col``: how likely each whole text is of good quality, 0 to 1.

    Null and empty texts score as a text whose features are all 0.  Other columns
    pass through; one named ``score_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([text_features(t.as_py()) for t in texts]).reshape(len(texts), len(FEATURES))
            yield pa.array(shared.value.score(values), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(score_col, F.arrow_udf(score, "double").asNondeterministic()(
        F.col(text_col).cast("string")))


def keep_good_quality(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the model accepts, with their own columns."""
    model = train_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(documents, "quality")
    return score_quality(documents, model, score_col=score).where(F.col(score) >= ACCEPT).drop(score)


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score and the decision for every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(documents, model, score_col="score").select(
        "doc_id", (fold_of() == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
