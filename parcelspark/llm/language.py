"""Language identification with interpolated Kneser-Ney character models.

One four-letter model per language, all in sorted arrays of n-grams per order. The models
hold every n-gram of the texts; large ones are divided into parts by the letters that an
n-gram's last letter follows. A text belongs to the language in which its letters cost the
least bits on average.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.storage import store

ORDER = 4
#: Log probabilities of four-letter n-grams in one part of the models, about.
PART_VALUES = 20_000_000
#: Letters evaluated together.
BLOCK_CHARS = 1 << 19
_BLANK = 32
#: One more than the greatest number of two letters.
_PAIRS = 1 << 32


def _letter_table() -> np.ndarray:
    """Characters below 65,536 in lower case; all that is no letter is a blank."""
    table = np.full(1 << 16, _BLANK, dtype=np.uint64)
    for i in range(1 << 16):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


_TABLE: list[np.ndarray] = []


def codes(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as (four-letter codes of 16 bits a letter, code offsets of the texts).

    Runs of blanks count once; characters from 65,536 on are folded into 16 bits.
    """
    if not _TABLE:
        _TABLE.append(_letter_table())
    block, size = [], 0
    for i, t in enumerate(texts):
        block.append(t or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            raw = [np.frombuffer((" " + t + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in block]
            chars = np.concatenate(raw)
            c = np.where(chars < 1 << 16, _TABLE[0][chars & 0xFFFF], (chars & 0xFFFF).astype(np.uint64) | np.uint64(0x8000))
            keep = np.append(True, (c[1:] != _BLANK) | (c[:-1] != _BLANK))
            stops = np.cumsum([len(r) for r in raw])
            keep[stops[:-1]] = True  # every text starts with a blank of its own
            at = np.append(0, np.cumsum(keep)[stops - 1])
            c = c[keep]
            gram = c.copy()
            for back in range(1, ORDER):
                gram[back:] |= c[:-back] << np.uint64(16 * back)
                gram[:back] |= np.uint64(_BLANK) << np.uint64(16 * back)
            yield gram, at
            block, size = [], 0


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts of four-letter n-grams per ``lang`` over all whole texts: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                for gram, at in codes([texts[i] for i in np.flatnonzero(langs == lang)]):
                    inside = np.ones(len(gram), dtype=bool)
                    inside[at[:-1]] = False  # the blank before a text is context only
                    keys, n = np.unique(gram[inside], return_counts=True)
                    if lang in sums:
                        old = sums[lang]
                        keys, where = np.unique(np.concatenate([old[0], keys]), return_inverse=True)
                        n = np.bincount(where, np.concatenate([old[1], n])).astype(np.int64)
                    sums[lang] = keys, n
            if sum(len(k) for k, _ in sums.values()) > 1_000_000:
                yield from emit(sums)
                sums = {}
        yield from emit(sums)

    def emit(sums: dict) -> Iterator[pa.RecordBatch]:
        for lang, (keys, n) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"])

    found = docs.filter("text is not null and lang is not null").select("text", "lang")
    return found.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ModelPart:
    """Log probabilities per order: sorted n-gram codes and a row of values by language for each.

    A part serves the n-grams whose last letter follows a pair of letters numbered from
    ``first`` to below ``stop``, the later letter counting more. Their shorter contexts end in
    the same letter, so a part needs of the shorter n-grams only those after its own letters.
    """

    def __init__(self, langs: list[str], letters: list, pairs: list, grams: list, first: int = 0, stop: int = _PAIRS,
                 discount: float = 0.75):
        """Codes and counts by language: ``grams`` of four letters; ``pairs`` and ``letters`` by different letters before."""
        self.langs, self.first, self.stop = langs, first, stop
        self.keys: list[np.ndarray] = []   # by order: sorted codes seen in any language
        self.logs: list[np.ndarray] = []   # their log probabilities in each language
        self.heads: list[np.ndarray] = []  # sorted codes of the contexts of each order
        self.backs: list[np.ndarray] = []  # log weight that a context leaves to the shorter one
        self.floor = -np.log(3000.0)       # a letter never seen
        triples = [np.unique(k & np.uint64((1 << 48) - 1), return_counts=True) for k, _ in grams]
        levels = [letters, pairs, triples, grams]
        for order, level in enumerate(levels, 1):
            shift = np.uint64(16)
            keys = np.unique(np.concatenate([k for k, _ in level])) if langs else np.zeros(0, np.uint64)
            heads = np.unique(keys >> shift)
            base = np.exp(self._lower(keys, order))
            logs, backs = np.empty((len(keys), len(langs)), np.float32), np.zeros((len(heads), len(langs)), np.float32)
            for j, (k, n) in enumerate(level):
                n = n.astype(float)
                own = np.searchsorted(heads, k >> shift)
                total, kinds = np.bincount(own, n, len(heads)), np.bincount(own, minlength=len(heads))
                left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                seen = np.zeros(len(keys))
                seen[np.searchsorted(keys, k)] = np.maximum(n - discount, 0)
                head = np.searchsorted(heads, keys >> shift)
                p = seen / np.maximum(total, 1)[head] + left[head] * base[:, j]
                logs[:, j], backs[:, j] = np.log(p), np.log(np.maximum(left, 1e-12))
            self.keys.append(keys)
            self.logs.append(logs)
            self.heads.append(heads)
            self.backs.append(backs)

    def _lower(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of the n-grams' last letters given one letter less."""
        if order == 1:
            return np.full((len(grams), len(self.langs)), self.floor)
        return self.log_probabilities(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        keys = self.keys[order - 1]
        if not len(keys):
            return np.full((len(grams), len(self.langs)), self.floor, np.float32)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logs[order - 1][at]
        miss = np.flatnonzero(keys[at] != grams)
        if len(miss):
            few, where = np.unique(grams[miss], return_inverse=True)
            heads, head = self.heads[order - 1], few >> np.uint64(16)
            h = np.minimum(np.searchsorted(heads, head), len(heads) - 1)
            back = np.where((heads[h] == head)[:, None], self.backs[order - 1][h], 0)
            out[miss] = (self._lower(few, order) + back)[where]
        return out

    def costs(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cost in nats of this part's letters of each text in each language, and the number of all its letters."""
        cost, sizes = [], []
        for gram, at in codes(texts):
            if self.stop - self.first == _PAIRS:
                logs = self.log_probabilities(gram)
            else:
                pair = (gram & np.uint64(0xFFFF0000)) | (gram >> np.uint64(32) & np.uint64(0xFFFF))
                own = (pair >= self.first) & (pair < self.stop)
                logs = np.zeros((len(gram), len(self.langs)), np.float32)
                logs[own] = self.log_probabilities(gram[own])
            logs[at[:-1]] = 0
            sums = np.vstack([np.zeros(len(self.langs)), np.cumsum(logs, axis=0, dtype=np.float64)])
            cost.append(sums[at[:-1]] - sums[at[1:]])
            sizes.append(np.diff(at) - 1)
        return np.concatenate(cost), np.concatenate(sizes)


@dataclass
class LanguageModels:
    langs: list[str]
    parts: list[Broadcast]  # of ModelPart


def _by_language(rows: DataFrame, langs: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted codes and their counts for each language."""
    groups = dict(list(rows.select("lang", "gram", "n").toArrow().to_pandas().groupby("lang")))
    out = []
    for lang in langs:
        keys, n = (groups[lang][c].to_numpy(np.int64) if lang in groups else np.zeros(0, np.int64) for c in ("gram", "n"))
        order = np.argsort(keys.view(np.uint64))
        out.append((keys.view(np.uint64)[order], n[order]))
    return out


def train_languages(docs: DataFrame, part_values: int = PART_VALUES) -> LanguageModels:
    """Fit one model per non-null ``lang`` on all n-grams of all whole texts of ``docs``.

    Counts are made and kept as tables. The driver reads them in parts of about ``part_values``
    log probabilities, and holds one part at a time, however many n-grams there are.
    """
    def shorter(rows: DataFrame, order: int) -> DataFrame:
        """Last letters of n-grams, with the number of different letters before."""
        last = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("gram")
        return rows.groupBy("lang", last).agg(F.count(F.lit(1)).alias("n"))

    def letter(back: int) -> Column:
        return F.shiftright("gram", 16 * back).bitwiseAND(F.lit(0xFFFF))

    grams = store(count_grams(docs), "language-grams")
    pairs = store(shorter(shorter(grams, 3), 2), "language-pairs")
    sizes = {r["lang"]: r["count"] for r in grams.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    letters = _by_language(shorter(pairs, 1), langs)
    context, n = F.shiftleft(letter(1), 16).bitwiseOR(letter(2)), -(-sum(sizes.values()) * len(langs) // part_values)
    cuts = grams.agg(F.percentile_approx(context, [i / n for i in range(1, n)])).first()[0] if n > 1 else []
    edges, parts = sorted({0, *cuts, _PAIRS}), []
    for first, stop in zip(edges, edges[1:]):
        own = grams.filter((context >= first) & (context < stop))
        near = pairs.filter(letter(1).between(first >> 16, stop - 1 >> 16))
        part = ModelPart(langs, letters, _by_language(near, langs), _by_language(own, langs), first, stop)
        parts.append(docs.sparkSession.sparkContext.broadcast(part))
    return LanguageModels(langs, parts)


def identify_language(docs: DataFrame, models: LanguageModels, reject_cost: float | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``cost`` (nats a letter) of every whole text.

    The score is the posterior of the chosen language, judged as if a text had at most 40
    letters, so that long texts do not all score 1. Null texts, texts without letters and,
    with ``reject_cost``, texts that cost more in every language are ``und`` with score 0.
    ``doc_id`` must be unique.
    """
    def part_costs(part: Broadcast) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    rows = batch.slice(at, 1000)
                    texts = rows.column(1).to_pylist()
                    cost, n = part.value.costs(texts)
                    ends = np.arange(len(texts) + 1, dtype=np.int32) * cost.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(cost.ravel())), pa.array(n.astype(np.int64)),
                         pa.array([any(map(str.isalpha, t or "")) for t in texts])], names=["doc_id", "costs", "n", "spelt"])

        return (docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(add_up, "doc_id long, costs array<double>, n long, spelt boolean"))

    found = reduce(DataFrame.unionAll, map(part_costs, models.parts))
    if len(models.parts) > 1:
        sums = F.array(*[F.sum(F.get("costs", F.lit(i))) for i in range(len(models.langs))])
        found = found.groupBy("doc_id").agg(sums.alias("costs"), F.max("n").alias("n"), F.max("spelt").alias("spelt"))
    langs, cost = F.array(*map(F.lit, models.langs)).cast("array<string>"), F.col("cost")
    found = (found.withColumn("costs", F.transform("costs", lambda c: c / F.greatest("n", F.lit(1))))
             .withColumn("cost", F.coalesce(F.array_min("costs"), F.lit(0.0))))
    known = F.col("spelt") & (F.size("costs") > 0) & (F.lit(True) if reject_cost is None else cost <= reject_cost)
    odds = F.aggregate("costs", F.lit(0.0), lambda a, c: a + F.exp((cost - c) * F.least("n", F.lit(40))))
    return found.select("doc_id", F.when(known, F.get(langs, F.array_position("costs", cost).cast("int") - 1)).otherwise("und").alias("lang_pred"),
                        F.when(known, 1 / odds).otherwise(0.0).alias("score"), "cost")


def rejection_cost(docs: DataFrame, models: LanguageModels, share: float = 0.999) -> float:
    """Cost that ``share`` of the texts with letters in a known language stay below."""
    return cost_limit(identify_language(docs.filter("lang is not null"), models), share)


def cost_limit(found: DataFrame, share: float = 0.999) -> float:
    """Cost that ``share`` of the identified texts stay below."""
    return float(found.filter("lang_pred <> 'und'").agg(F.percentile_approx("cost", share)).first()[0] or 0.0)
