"""Quality classifier: hashed word n-gram logistic regression fitted with FTRL updates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.labelled import labelled_sample
from parcelspark.llm.words import BY_KIND, SAME_CASE, mix, word_hashes

#: Words and word pairs fall into 2 ** BITS weights.
BITS = 18
#: Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 6000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.01, 0.1
#: A document's features are shares of its n-grams, times this.
SCALE = 20.0


#: Stands for any word that follows itself.
_TWICE = np.uint64(0x5851F42D4C957F2D)


def _grams(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Weight numbers of each text's words and neighbouring word pairs.

    Letters, digits and symbols are separate words and case counts, since odd symbols and
    capitals mark poor text."""
    for _, h, at in word_hashes(texts, BY_KIND, SAME_CASE):
        one = (h >> np.uint64(64 - BITS)).astype(np.int32)
        pair = np.where(h[:-1] == h[1:], _TWICE, mix(h[:-1] * np.uint64(3) + h[1:]))
        two = (pair >> np.uint64(64 - BITS)).astype(np.int32)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.concatenate([one[a:b], two[a: max(a, b - 1)]])


def fit_ftrl(texts: Sequence[bytes], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the hashed n-grams and, last, the bias; one FTRL-proximal step per text."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for grams in _grams(texts):
        at, count = np.unique(grams, return_counts=True)
        rows.append((np.append(at, size), np.append(SCALE * count / max(len(grams), 1), 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    random = np.random.default_rng(1)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    return weights(z, n).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Fit the model on at most ``max_rows`` documents of ``docs`` with a ``quality`` label.

    The sample is fitted in one task; its size does not grow with the corpus. Without any
    labelled document all weights are zero and every score is 0.5.
    """

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        rows = pd.concat(parts).sort_values("doc_id") if parts else pd.DataFrame({"text": [], "label": []})
        weights = fit_ftrl([t.encode() for t in rows["text"]], rows["label"].to_numpy(float))
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    sample = labelled_sample(docs, labels, "quality", max_rows)
    fitted = sample.repartition(1).mapInPandas(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], dtype=np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) of every whole text, by sparse dot products.

    Null and empty texts get the score of the bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            dots = np.fromiter((w[g].mean(dtype=np.float64) if len(g) else 0.0 for g in _grams(texts)), float, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(SCALE * dots + w[-1], -30, 30))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
