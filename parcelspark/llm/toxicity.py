"""Toxicity classifier: a support vector machine over a gap-tolerant string kernel.

The kernel of two words sums over their common subsequences of three letters, each
weighted down for every letter it skips, so "idiot", "i-d-i-o-t" and "idioxt" stay close. A
text is described by its best kernel value with each of a few landmark words, which the
labelled texts supply, mapped by the Nyström method into the kernel's feature space. In short
words one more letter breaks most subsequences of three, so words that hold all letters of a
landmark in order also count by the one subsequence of the landmark's full length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.labelled import labelled_sample

#: Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 8000
LANDMARKS = 96
DECAY = 0.8
#: A subsequence of three letters spans at most so many.
SPAN = 6
#: Values of the three-letter kernel below this are those of unrelated words and count as 0.
FLOOR = 0.65
#: Letters that a word may have besides all those of a landmark, in order.
MORE_LETTERS = 3
#: Weight of each of these; all letters agree, so it is lost more slowly than in subsequences of three.
MORE_DECAY = 0.9
#: Weight of the squared norm in the support vector machine.
RIDGE = 1.0
#: Longer words are cut into overlapping windows of this length.
WINDOW = 24
#: Landmarks are at least so telling, compared with the best one.
TELLING = 0.2
TABLE_WORDS = 800_000

_SPELT = re.compile(r"(?<!\S)\S(?:[ \t]\S){3,}(?!\S)").findall
_EDGES = ".,;:!?\"'()[]"
_SAME = str.maketrans("013457@$!", "oieastasi")
_OTHER = re.compile(r"[\W\d_]+")
_STEPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]


def text_words(text: str) -> set[str]:
    """Distinct blank-separated words in lower case, and words spelt out letter by letter."""
    text = text.lower()
    words = set(text.split())
    words.update(s.replace(" ", "").replace("\t", "") for s in _SPELT(text))
    return words


def letters(word: str) -> str:
    """The word's letters alone; digits and signs that imitate letters within it are read as these."""
    core = word.strip(_EDGES)
    if core.isalpha():
        return core
    return _OTHER.sub("", core.translate(_SAME) if any(map(str.isalpha, core)) else core)


def _codes(words: Sequence[str]) -> np.ndarray:
    """Letters as numbers from 1, padded with 0; letters beyond a to z share a few numbers."""
    width = max(map(len, words), default=1) + SPAN
    c = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.int32)
    return np.where((c > 96) & (c < 123), c - 96, np.where(c > 0, 27 + c % 5, 0))


def _triples(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each choice of gaps: the number of the subsequence at each place, or 0, and its weight."""
    c = _codes(words)
    n = c.shape[1] - SPAN
    for j, k, w in _STEPS:
        b, d = c[:, j: n + j], c[:, k: n + k]
        yield np.where((b > 0) & (d > 0), (c[:, :n] << 10) + (b << 5) + d, 0), w


def subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence number, weight) of every three-letter subsequence, summed by word and number."""
    keys, weights = [], []
    for code, w in _triples(words):
        row, at = np.nonzero(code)
        keys.append((row << 15) + code[row, at])
        weights.append(np.full(len(row), w))
    both, where = np.unique(np.concatenate(keys), return_inverse=True)
    return both >> 15, both & 0x7FFF, np.bincount(where, np.concatenate(weights), len(both))


def _letter_sets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of letters of each word, and the set of its letters as bits."""
    return np.count_nonzero(codes, axis=1), np.bitwise_or.reduce(np.int64(1) << codes.astype(np.int64), axis=1)


class Landmarks:
    """Landmark words with their normalised subsequence weights."""

    def __init__(self, words: Sequence[str], strict: Sequence[str] = ()):
        """Only the three-letter kernel counts for ``strict`` landmarks."""
        self.words = list(words)
        self.loose = np.array([len(w) > 3 and w not in strict for w in words], dtype=bool)
        self.table = np.zeros((1 << 15, len(words)), dtype=np.float32)
        row, code, weight = subsequences(words)
        self.table[code, row] = weight / np.sqrt(np.bincount(row, weight ** 2, len(words)))[row]
        self.most = self.table.max(axis=1, initial=0)
        self.codes = _codes(words)
        self.sizes, self.kinds = _letter_sets(self.codes)

    def whole(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, value) where a word has all letters of a landmark in order and a few more.

        Landmarks of three letters are left to the three-letter kernel.
        """
        codes = _codes(words)
        sizes, kinds = _letter_sets(codes)
        more = sizes[:, None] - self.sizes
        row, mark = np.nonzero((more > 0) & (more <= MORE_LETTERS) & self.loose & (kinds[:, None] & self.kinds == self.kinds))
        met = np.zeros(len(row), dtype=np.int64)
        for at in range(codes.shape[1] - SPAN):
            met += (codes[row, at] == self.codes[mark, met]) & (met < self.sizes[mark])
        full = met == self.sizes[mark]
        row, mark = row[full], mark[full]
        return row, mark, MORE_DECAY ** more[row, mark]

    def near(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words close to any landmark, and their kernel with each landmark.

        A bound from each subsequence's greatest landmark weight first sorts out the many
        words that cannot reach the floor.
        """
        most, least_norm = np.zeros(len(words), np.float32), np.full(len(words), 1e-9, np.float32)
        for code, w in _triples(words):
            most += w * self.most[code].sum(axis=1)
            least_norm += w * w * np.count_nonzero(code, axis=1)
        whole, mark, value = self.whole(words)
        close = most >= FLOOR * np.sqrt(least_norm)
        close[whole] = True
        few = np.flatnonzero(close)
        if not len(few):
            return few, np.zeros((0, len(self.words)), np.float32)
        row, code, weight = subsequences([words[i] for i in few])
        out = np.zeros((len(few), len(self.words)), dtype=np.float64)
        np.add.at(out, row, self.table[code] * weight[:, None])
        out /= np.sqrt(np.bincount(row, weight ** 2, len(few)))[:, None]
        out[out < FLOOR] = 0
        at = np.searchsorted(few, whole), mark
        out[at] = np.maximum(out[at], value)
        return few, out.astype(np.float32)


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray  # of the kernel values: the SVM's weights times the Nyström map
    bias: float
    slope: float
    offset: float
    strict: Sequence[str] = ()  # landmarks whose letters clean texts' words hold in order, too

    def __post_init__(self) -> None:
        self._known: dict[str, np.ndarray | None] = {}
        self._near = Landmarks(self.landmarks, self.strict) if self.landmarks else None

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        """Best, then second best kernel value of each text's distinct words with each landmark.

        One plain insult is enough, while a word that clean texts use too takes company."""
        sets = [text_words(t) if t else set() for t in texts]
        if len(self._known) > TABLE_WORDS:
            self._known.clear()
        new = list(set().union(*sets) - self._known.keys()) if sets else []
        self._known.update(dict.fromkeys(new))
        for at in range(0, len(new) if self._near else 0, 20_000):
            cut, owner = [], []
            for w in new[at: at + 20_000]:
                core = letters(w)
                if 3 <= len(core) <= WINDOW:
                    cut.append(core)
                    owner.append(w)
                elif len(core) > WINDOW:
                    for a in range(0, len(core) - WINDOW // 2, WINDOW // 2):
                        cut.append(core[a: a + WINDOW])
                        owner.append(w)
            if cut:
                for i, k in zip(*self._near.near(cut)):
                    old = self._known[owner[i]]
                    self._known[owner[i]] = k if old is None else np.maximum(old, k)
        out = np.zeros((len(texts), 2, len(self.landmarks)), dtype=np.float32)
        for i, words in enumerate(sets):
            hits = [k for k in map(self._known.get, words) if k is not None]
            if hits:
                top = np.sort(hits, axis=0)[:-3:-1]
                out[i, : len(top)] = top
        return out.reshape(len(texts), -1)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        margin = self.features(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def choose_landmarks(texts: Sequence[str], labels: np.ndarray, n: int) -> list[str]:
    """Words that mark toxic texts best: by the difference of their shares over its standard error."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, labels):
        counts[int(label)].update({c for w in text_words(text) if 3 <= len(c := letters(w)) <= WINDOW})
    toxic, clean = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
    scores = {}
    for w, k in counts[1].items():
        p, q, all_ = k / toxic, counts[0][w] / clean, (k + counts[0][w]) / (toxic + clean)
        if k >= 3 and p > q:
            scores[w] = (p - q) / np.sqrt(all_ * (1 - all_) * (1 / toxic + 1 / clean) + 1e-9)
    least = max(4.0, TELLING * max(scores.values(), default=0))
    return sorted((w for w in scores if scores[w] >= least), key=lambda w: (-scores[w], w))[:n]


def strict_landmarks(texts: Sequence[str], labels: np.ndarray, found: Sequence[str]) -> list[str]:
    """Landmarks whose letters stand in order, with a few more, in words of at least three clean texts."""
    counts = Counter()
    for text, label in zip(texts, labels):
        if not label:
            counts.update({c for w in text_words(text) if 3 < len(c := letters(w)) <= WINDOW})
    words, uses, near = list(counts), np.zeros(len(found)), Landmarks(found)
    for at in range(0, len(words), 20_000):
        row, mark, _ = near.whole(words[at: at + 20_000])
        np.add.at(uses, mark, [counts[words[at + i]] for i in row])
    return [w for w, n in zip(found, uses) if n >= 3]


def fit_svm(texts: Sequence[str], labels: np.ndarray, n_landmarks: int = LANDMARKS) -> ToxicityModel:
    """Choose landmarks, map their kernel values by Nyström and fit a squared-hinge SVM with a logistic output."""
    found = choose_landmarks(texts, labels, n_landmarks)
    strict = strict_landmarks(texts, labels, found) if found else []
    model = ToxicityModel(found, np.zeros(2 * len(found)), 0.0, 0.0,
                          float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))) if len(labels) else 0.0, strict)
    if not found or labels.min() == labels.max():
        return model
    gram = np.zeros((len(found), len(found)))
    few, near = model._near.near(found)
    gram[few] = near
    values, vectors = np.linalg.eigh((gram + gram.T) / 2 + 1e-3 * np.eye(len(found)))
    nystroem = np.kron(np.eye(2), vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T)  # for both values
    x = np.hstack([model.features(texts) @ nystroem, np.ones((len(texts), 1))])
    y, w = 2 * labels - 1, np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps over the rows within the margin
        own = y * (x @ w) < 1
        new = np.linalg.solve(x[own].T @ x[own] + RIDGE * np.eye(len(w)), x[own].T @ y[own])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    margin = x @ w
    toxic = labels.sum()  # smoothed targets keep the output finite when the labels separate fully
    target = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))

    def loss(ab: np.ndarray) -> float:
        z = ab[0] * margin + ab[1]
        return float((np.logaddexp(0, z) - target * z).sum())

    ab = np.array([1.0, 0.0])
    for _ in range(100):  # Newton steps of the logistic output, halved until they help
        p = 1 / (1 + np.exp(-np.clip(ab[0] * margin + ab[1], -30, 30)))
        h, both = p * (1 - p), np.vstack([margin, np.ones(len(margin))])
        step = np.linalg.solve((both * h) @ both.T + 1e-6 * np.eye(2), both @ (p - target))
        while np.abs(step).max() > 1e-7 and loss(ab - step) > loss(ab):
            step = step / 2
        ab = ab - step
        if np.abs(step).max() <= 1e-7:
            break
    a, b = ab
    return ToxicityModel(found, nystroem @ w[:-1], float(w[-1]), float(a), float(b), strict)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents of ``docs`` with a ``toxic`` label, in one task.

    Without labels of both kinds there are no landmarks and every text gets the same score.
    """

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        rows = pd.concat(parts).sort_values("doc_id") if parts else pd.DataFrame({"text": [], "label": []})
        m = fit_svm(rows["text"].tolist(), rows["label"].to_numpy(float))
        yield pd.DataFrame({"landmarks": [m.landmarks], "weights": [m.weights.tolist()], "bias": [m.bias],
                            "slope": [m.slope], "offset": [m.offset], "strict": [list(m.strict)]})

    sample = labelled_sample(docs, labels, "toxic", max_rows)
    m = sample.repartition(1).mapInPandas(
        fit, "landmarks array<string>, weights array<double>, bias double, slope double, offset double, strict array<string>").first()
    if m is None:  # no labelled rows at all
        return fit_svm([], np.array([]))
    return ToxicityModel(m["landmarks"], np.array(m["weights"]), m["bias"], m["slope"], m["offset"], m["strict"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) of every whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(shared.value.scores(part.column(1).to_pylist()).astype(float))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
