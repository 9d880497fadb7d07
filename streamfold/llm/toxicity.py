"""Toxicity by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of hashed vectors of the word and of its first
letters, so inflected forms share what was learned.  Filters of several widths
slide over the words, each filter keeps its greatest value in the text, and a
linear layer scores these.  Thresholds are calibrated by the language that the
text's own function words show, and folded into the score: 0.5 is the threshold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.columns import unused_name
from streamfold.llm.function_words import FUNCTION_WORDS
from streamfold.llm.labelled import fold_of, labelled_sample

SAMPLE_PER_CLASS = 1500
BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
EPOCHS = 12
BATCH_WORDS = 200_000
CACHE_WORDS = 300_000
LANGUAGES = list(FUNCTION_WORDS)
PREFIXES = (5, 6)


class WordTable(dict):
    """Rows of a matrix of hashed features by word, filled as words are first seen.

    Row 0 is padding.  ``buckets`` holds each row's hash buckets and ``language``
    the languages in which the word is a function word.
    """

    def __init__(self, size: int):
        super().__init__()
        self.buckets = np.zeros((size, 1 + len(PREFIXES)), dtype=np.int32)
        self.language = np.zeros((size, len(LANGUAGES)), dtype=np.float32)
        self.rows = 1
        self.common = {w: [w in FUNCTION_WORDS[lang].split() for lang in LANGUAGES]
                       for lang in LANGUAGES for w in FUNCTION_WORDS[lang].split()}

    def __missing__(self, chunk: str) -> int:
        word = chunk if chunk.isalnum() else "".join(filter(str.isalnum, chunk))
        if self.rows == len(self.buckets):
            self.buckets = np.concatenate([self.buckets, np.zeros_like(self.buckets)])
            self.language = np.concatenate([self.language, np.zeros_like(self.language)])
        row = self.rows
        if word:
            keys = [word, *(f"{word[:n]}-{n}" if len(word) >= n else word for n in PREFIXES)]
            self.buckets[row] = [1 + zlib.crc32(k.encode("utf-8", "replace")) % (BUCKETS - 1) for k in keys]
            if word in self.common:
                self.language[row] = self.common[word]
        self.rows += 1
        self[chunk] = row
        return row


def word_rows(table: WordTable, text: str | None) -> np.ndarray:
    """Rows of a text's words, after enough padding for the widest filter."""
    words = (text or "").lower().split()
    pad = [0] * (max(WIDTHS) - 1)
    return np.fromiter([*pad, 0, *map(table.__getitem__, words)], np.int32, len(words) + len(pad) + 1)


class Network:
    """The network's weights and its passes over a batch of texts put end to end."""

    def __init__(self, rng: np.random.Generator):
        self.embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32)
        self.bias = np.float32(0)
        self.threshold = np.zeros(len(LANGUAGES) + 1, dtype=np.float32)

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        return self.embedding[buckets].sum(axis=1)

    def windows(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Each place's last ``width`` word vectors side by side; the first rows are padding."""
        padded = np.concatenate([np.zeros((width - 1, DIMENSIONS), np.float32), vectors])
        return np.concatenate([padded[i:i + len(vectors)] for i in range(width)], axis=1)

    def pooled(self, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.concatenate([np.maximum.reduceat(self.windows(vectors, w) @ f, starts)
                               for w, f in zip(WIDTHS, self.filters)], axis=1)

    def logits(self, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(vectors, starts), 0) @ self.output + self.bias


def _packs(texts: list[np.ndarray], order: np.ndarray, size: int) -> Iterator[list[int]]:
    part, words = [], 0
    for i in order:
        part.append(int(i))
        words += len(texts[i])
        if words > size:
            yield part
            part, words = [], 0
    if part:
        yield part


def fit_network(texts: list[str], labels: list[int], seed: int = 7) -> Network:
    """Train on whole texts.  Without both classes, every score is the more common label's."""
    rng = np.random.default_rng(seed)
    net, table = Network(rng), WordTable(1 << 16)
    y = np.array(labels, dtype=np.float32)
    if len(set(labels)) < 2:
        net.output[:], net.bias = 0, np.float32(4 if labels and labels[0] else -4)
        return net
    docs = [word_rows(table, t) for t in texts]
    _start_from_odds(net, table, docs, y)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    memory: dict[str, np.ndarray] = {}

    def step(name: str, value: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        memory[name] = memory.get(name, 0) + gradient * gradient
        value -= rate * gradient / (np.sqrt(memory[name]) + 1e-6)

    for _ in range(EPOCHS):
        for part in _packs(docs, rng.permutation(len(docs)), 20_000):
            rows = np.concatenate([docs[i] for i in part])
            starts = np.cumsum([0, *(len(docs[i]) for i in part[:-1])])
            buckets = table.buckets[rows]
            vectors = net.vectors(buckets)
            windows = [net.windows(vectors, w) for w in WIDTHS]
            values = [x @ f for x, f in zip(windows, net.filters)]
            ends = [*starts[1:], len(rows)]
            places = [np.array([a + v[a:b].argmax(axis=0) for a, b in zip(starts, ends)]) for v in values]
            top = np.concatenate([np.take_along_axis(v, p, 0) for v, p in zip(values, places)], axis=1)
            logits = np.maximum(top, 0) @ net.output + net.bias
            error = (1 / (1 + np.exp(-logits)) - y[part]) * weight[part] / len(part)
            back = error[:, None] * net.output * (top > 0)
            step("output", net.output, np.maximum(top, 0).T @ error + 1e-4 * net.output, 0.05)
            bias = np.array([net.bias])
            step("bias", bias, np.array([error.sum()]), 0.05)
            net.bias = np.float32(bias[0])
            changed: dict[int, np.ndarray] = {}
            for k, (w, x, place) in enumerate(zip(WIDTHS, windows, places)):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                gradient = np.stack([x[place[:, f]].T @ own[:, f] for f in range(FILTERS)], axis=1)
                for d, f in zip(*np.nonzero(own)):
                    toward = (own[d, f] * net.filters[k][:, f]).reshape(w, DIMENSIONS)
                    for j in range(w):
                        at = place[d, f] - w + 1 + j
                        if at >= starts[d]:
                            changed[at] = changed.get(at, 0) + toward[j]
                step(f"filter {w}", net.filters[k], gradient, 0.02)
            if changed:
                at = np.fromiter(changed, np.int64, len(changed))
                for column in buckets[at].T:
                    np.subtract.at(net.embedding, column, 0.5 * np.stack(list(changed.values())))
            net.embedding[0] = 0
    _calibrate(net, table, docs, y)
    return net


def _start_from_odds(net: Network, table: WordTable, docs: list[np.ndarray], y: np.ndarray) -> None:
    """Start the first dimension at each bucket's log odds, and the filters looking at it."""
    seen = np.ones((2, BUCKETS), dtype=np.float32)
    for rows, label in zip(docs, y):
        seen[int(label), np.unique(table.buckets[rows])] += 1
    odds = np.log(seen[1] / (y.sum() + 2)) - np.log(seen[0] / (len(y) - y.sum() + 2))
    net.embedding[:, 0] = np.where(seen.sum(axis=0) > 4, odds, 0) / (1 + len(PREFIXES))
    net.embedding[0] = 0
    for w, f in zip(WIDTHS, net.filters):
        f[::DIMENSIONS] = np.abs(f[::DIMENSIONS]) + 0.3 / w
    net.bias = np.float32(-1)


def text_language(table: WordTable, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The language whose function words a text has most of; the last number means none."""
    found = np.add.reduceat(table.language[rows], starts, axis=0)
    return np.where(found.max(axis=1) > 0, found.argmax(axis=1), len(LANGUAGES))


def _calibrate(net: Network, table: WordTable, docs: list[np.ndarray], y: np.ndarray) -> None:
    """Per language, the threshold with the fewest errors, in the middle of its gap.

    A language with few examples of a class takes the threshold of all texts.
    """
    logits, language = np.zeros(len(docs)), np.zeros(len(docs), dtype=int)
    for part in _packs(docs, np.arange(len(docs)), BATCH_WORDS):
        rows = np.concatenate([docs[i] for i in part])
        starts = np.cumsum([0, *(len(docs[i]) for i in part[:-1])])
        logits[part] = net.logits(net.vectors(table.buckets[rows]), starts)
        language[part] = text_language(table, rows, starts)

    def best(own: np.ndarray) -> float:
        order = np.argsort(logits[own])
        value, label = logits[own][order], y[own][order]
        wrong = np.cumsum([0, *label]) + np.cumsum([0, *(1 - label)[::-1]])[::-1]
        cuts = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
        return float(np.median(cuts[wrong == wrong.min()]))

    net.threshold[:] = best(np.ones(len(docs), dtype=bool))
    for k in range(len(LANGUAGES)):
        own = language == k
        if min(y[own].sum(), (1 - y[own]).sum()) >= 20:
            net.threshold[k] = best(own)


class Scorer:
    """Scores texts in batches, with a bounded table of word vectors."""

    def __init__(self, net: Network):
        self.net = net
        self.table = WordTable(1 << 16)
        self.vectors = np.zeros((0, DIMENSIONS), dtype=np.float32)

    def score_all(self, texts: Iterator[str | None]) -> np.ndarray:
        out, part, words = [np.zeros(0)], [], 0
        for text in texts:
            part.append(word_rows(self.table, text))
            words += len(part[-1])
            if words > BATCH_WORDS:
                out.append(self._scores(part))
                part, words = [], 0
        if part:
            out.append(self._scores(part))
        return np.concatenate(out)

    def _scores(self, docs: list[np.ndarray]) -> np.ndarray:
        table, net = self.table, self.net
        new = net.vectors(table.buckets[len(self.vectors):table.rows])
        self.vectors = np.concatenate([self.vectors, new])
        rows = np.concatenate(docs)
        starts = np.cumsum([0, *map(len, docs[:-1])])
        logits = net.logits(self.vectors[rows], starts) - net.threshold[text_language(table, rows, starts)]
        if table.rows > CACHE_WORDS:
            self.table, self.vectors = WordTable(1 << 16), self.vectors[:0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30).astype(np.float64)))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Fit on up to ``per_class`` labelled documents of each class outside fold 0."""
    rows = labelled_sample(documents, labels, "toxic", per_class).collect()
    rows.sort(key=lambda r: (zlib.crc32(r["text"].encode("utf-8", "replace")), r["text"]))
    return fit_network([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(df: DataFrame, net: Network, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``: how likely each whole text is toxic, 0 to 1, with the threshold at 0.5.

    Null and empty texts score as a text without words.  Other columns pass through;
    one named ``score_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pa.array(scorer.score_all(t.as_py() for t in texts), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(score_col, F.arrow_udf(score, "double").asNondeterministic()(
        F.col(text_col).cast("string")))


def drop_toxic(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier does not call toxic, with their own columns."""
    net = train_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(documents, "toxicity")
    return score_toxicity(documents, net, score_col=score).where(F.col(score) < 0.5).drop(score)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and the decision for every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    net = train_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(documents, net, score_col="score").select(
        "doc_id", (fold_of() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
