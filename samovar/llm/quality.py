"""Quality classifier: random-indexing word vectors, pooled per document, in a small network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.llm.text_arrays import hash_runs, run_bounds, text_runs
from samovar.sources.files import materialize

# Words share hashed slots, so the vectors take 1 MB however large the vocabulary.
SLOTS = 8_192
WIDTH = 32
SEED = 20_240
# Labelled documents the network is fitted on, picked by a hash of their ids.
TRAINING_DOCS = 20_000
HIDDEN = 24
EPOCHS = 60


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each slot's random index vector: two places and their signs."""
    rng = np.random.default_rng(SEED)
    return rng.integers(0, WIDTH, (2, SLOTS)), rng.choice([-1.0, 1.0], (2, SLOTS))


def _kinds() -> np.ndarray:
    """Byte classes: 0 white space and controls, 1 letters, digits and non-ASCII bytes, 2 other signs."""
    kind = np.full(256, 2, np.uint8)
    kind[:33] = 0
    kind[48:58] = kind[65:91] = kind[97:123] = kind[128:] = 1
    return kind


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and runs of signs, and the number of those in each document."""
    kind = _kinds()[data]
    starts, ends = run_bounds(kind > 0, offsets, kind)
    slots = (hash_runs(data, starts, ends) % np.uint64(SLOTS)).astype(np.int64)
    return slots, np.diff(np.searchsorted(starts, offsets))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each word slot: the sum of its neighbours' index vectors over all texts.

    Every task adds up its own table.  The tables are of fixed size and are
    added in two steps, so no task reads more than about the square root of
    their number.
    """
    places, signs = _index_vectors()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text")):
                slots, counts = words(data, offsets)
                doc = np.repeat(np.arange(len(counts)), counts)
                same = doc[1:] == doc[:-1]
                left, right = slots[:-1][same], slots[1:][same]
                for word, near in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        table += np.bincount(word * WIDTH + place[near], sign[near], SLOTS * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["sums"])

    def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for row in batch.column("sums"):
                table += np.frombuffer(row.as_buffer(), np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["sums"])

    texts = docs.select("text")
    groups = max(1, int(texts.rdd.getNumPartitions() ** 0.5))
    sums = texts.mapInArrow(add, "sums binary").repartition(groups).mapInArrow(add_tables, "sums binary")
    total = np.zeros((SLOTS, WIDTH))
    for row in sums.toLocalIterator():
        total += np.frombuffer(row["sums"], np.float64).reshape(SLOTS, WIDTH)
    norms = np.linalg.norm(total, axis=1, keepdims=True)
    return (total / np.where(norms > 0, norms, 1)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """doc_id and ``features``: the mean vector of the text's words, zeros for an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, WIDTH), np.float32)
            for first, end, data, offsets in text_runs(batch.column("text")):
                slots, counts = words(data, offsets)
                full = np.flatnonzero(counts)
                if len(full):
                    firsts = (np.cumsum(counts) - counts)[full]
                    out[first + full] = np.add.reduceat(shared.value[slots], firsts, 0) / counts[full, None]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(np.arange(0, out.size + 1, WIDTH, dtype=np.int32), out.ravel()),
            ], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, features array<float>")


@dataclass
class Network:
    """Two layers, with the inputs' scaling and the temperature that calibrates the output."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on log loss; every fifth row only sets the temperature."""
    rng = np.random.default_rng(SEED)
    held = np.arange(len(x)) % 5 == 4
    train, label = x[~held], y[~held]
    net = Network(
        train.mean(0), train.std(0) + 1e-6,
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
    z = (train - net.mean) / net.scale
    params = [net.w1, net.b1, net.w2, net.b2]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 256)):
            hidden = np.tanh(z[rows] @ net.w1 + net.b1)
            error = (1 / (1 + np.exp(-(hidden @ net.w2 + net.b2[0]))) - label[rows]) / len(rows)
            back = error[:, None] * net.w2 * (1 - hidden**2)
            step += 1
            grads = [z[rows].T @ back + 1e-4 * net.w1, back.sum(0), hidden.T @ error, np.array([error.sum()])]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = net.logits(x[held]), y[held]
        grid = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean() for t in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality with a network fitted on labelled ones.

    ``labels`` has doc_id and quality (0 or 1) of the rows to learn from; at
    most about TRAINING_DOCS of them are read.  Word vectors come from all
    texts.  Returns doc_id and score (0 to 1, higher: label 1 likelier) per
    row.  Null and empty texts are scored as having no words, rows with a null
    label are not learned from, and without any usable label all score 0.5.
    Repeated rows stay; other columns are ignored.
    """
    features = materialize(document_vectors(docs, word_vectors(docs)))
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, TRAINING_DOCS / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1_000_000)) / 1_000_000
    sample = features.join(known.where(place < share), "doc_id").orderBy("doc_id").toArrow()
    if not sample.num_rows:
        return features.select("doc_id", F.lit(0.5).alias("score"))
    x = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH).astype(float)
    shared = docs.sparkSession.sparkContext.broadcast(fit_network(x, sample["quality"].to_numpy().astype(float)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(x))], names=["doc_id", "score"])

    return features.mapInArrow(predict, "doc_id long, score double")
