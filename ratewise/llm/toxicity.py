"""Toxicity scores from a sparse logistic regression that FTRL-proximal fits on hashed word features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.folds import held_out
from ratewise.llm.text_buffer import join_texts, mix, slices, span_hasher, word_spans
from ratewise.llm.worker_memory import release

#: Features are hashed to so many bits.
FEATURE_BITS = 20
#: A word's beginning of so many bytes is a feature of its own.
STEM_BYTES = 4


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of each word, word beginning, pair of neighbours and pair with one word between them.

    The beginning stands for the word's stem, so that inflected forms share what is learned.
    """
    data, offsets = join_texts([t.lower().encode("utf-8", "replace") for t in texts])
    starts, ends = word_spans(data)
    hashes = span_hasher(data)
    words, stems = hashes(starts, ends), hashes(starts, np.minimum(starts + STEM_BYTES, ends))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    found = [(rows, words), (rows, mix(stems))]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x632BE59BD9B4E019)):
        same = rows[gap:] == rows[:-gap]
        found.append((rows[gap:][same], mix(words[:-gap][same] * np.uint64(salt) + words[gap:][same])))
    return np.concatenate([r for r, _ in found]), (np.concatenate([h for _, h in found]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class Ftrl:
    """Follow-the-regularised-leader with a learning rate per coordinate and L1 and L2 penalties."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 16.0, l2: float = 1.0):
        self.alpha, self.beta, self.l2 = alpha, beta, l2
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the intercept
        self.l1 = np.append(np.full(size, l1), 0.0)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A weight stays zero until the evidence for it exceeds the L1 penalty."""
        z, l1 = self.z[at], self.l1[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        step = (np.sqrt(self.n[at] + gradient ** 2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - step * w
        self.n[at] += gradient ** 2


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 9000, epochs: int = 6,
                   key: str = "doc_id", text: str = "text", label: str = "toxic") -> np.ndarray:
    """Weights per hashed feature, the intercept last, from at most ``most_rows`` labelled texts.

    The texts are those with the smallest hashes of their keys, outside the held-out fold, so both labels are as frequent as in the whole.
    They are turned to features on the executors; the driver gets the distinct features of each.
    Without any labelled row no text counts as toxic.
    """
    usable = labels.where(~held_out(key) & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("_label"))
    picked = usable.where("_label in (0, 1)").orderBy(F.xxhash64(key), key).limit(most_rows)
    sample = docs.select(key, F.col(text).cast("string").alias("_text")) \
        .join(F.broadcast(picked), key).select("_label", "_text", F.xxhash64(key).alias("_order"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                rows, found = word_features(texts)
                pairs = np.unique(rows << FEATURE_BITS | found)
                bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << FEATURE_BITS)
                own = (pairs & ((1 << FEATURE_BITS) - 1)).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), batch.column(2).slice(first, len(texts)),
                     pa.array([own[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["label", "order", "features"])

    seen = sample.mapInArrow(features, "label int, order long, features binary").toPandas().sort_values("order")
    model = Ftrl(1 << FEATURE_BITS)
    if not len(seen):
        return np.append(np.zeros(1 << FEATURE_BITS), -1.0)
    for _ in range(epochs):
        for value, found in zip(seen["label"], seen["features"]):
            model.learn(np.frombuffer(found, "<i4"), value)
    return model.weights()


def score_toxicity(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of the rows and ``score``, the probability of label 1 for the whole text.

    A feature counts once per text. Null and empty texts get the score of the intercept alone. An
    existing column ``score`` is replaced. Only the non-zero weights are sent to the executors.
    """
    used = np.flatnonzero(weights[:-1])
    values, intercept = weights[used].astype(np.float32), float(weights[-1])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[used] = values
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in slices(batch):
                rows, found = word_features(texts)
                known = table[found] != 0
                pairs = np.unique(rows[known] << FEATURE_BITS | found[known])
                sums = np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
                scores.append(1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30))))
            yield pa.array(np.concatenate(scores))

    # Only the text goes to Python, and only the score comes back.
    return docs.withColumn("score", score(F.col(text).cast("string")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    ids = docs.select("doc_id", "text")
    return score_toxicity(ids, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
