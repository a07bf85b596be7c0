"""A quality score for texts from a factorisation machine over hashed words and the structure of the text.

The machine adds to a linear model an interaction for every pair of inputs, as the product of two short
vectors. The sum over all pairs is half the difference between the squared sum and the sum of squares, so a
text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import LOWER, ranges, span_hashes, text_slices, word_spans
from daylake.llm.storage import widen

WORD_SLOTS = 4096
FACTORS = 4
# Labelled texts that the model is fitted on at most; they are chosen by a hash of their key.
TRAINING_TEXTS = 10_000
STRUCTURE = ("log words", "log bytes", "word length", "upper case", "digits", "punctuation", "beyond ASCII", "line ends",
             "repeats of the last word", "distinct words", "words ending in punctuation", "words without letters")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_CLASSES = np.zeros((5, 256))
_CLASSES[0, 65:91] = _CLASSES[1, 48:58] = _CLASSES[3, 128:] = _CLASSES[4, 10] = 1
_CLASSES[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def _row_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[edges])


def text_inputs(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of a batch: row, slot and value of each hashed word, and a matrix of structure statistics."""
    n = len(edges) - 1
    starts, ends = word_spans(data, edges)
    at = np.searchsorted(starts, edges)
    words, size = np.diff(at), np.maximum(np.diff(edges), 1)
    row = np.repeat(np.arange(n), words)
    hashes = span_hashes(LOWER[data], starts, ends)
    keys, counts = np.unique(row * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), return_counts=True)
    rows, slots = keys // WORD_SLOTS, keys % WORD_SLOTS
    norm = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, minlength=n))
    same = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))) if len(row) else np.zeros(0)
    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    per = np.maximum(words, 1)
    distinct = np.bincount(rows, minlength=n)
    shares = [_row_sums(c[data], edges) / size for c in _CLASSES]
    structure = np.stack([
        np.log1p(words), np.log1p(np.diff(edges)), _row_sums(ends - starts, at) / per / 10, *shares, _row_sums(same, at) / per,
        distinct / np.sqrt(per) / 10, _row_sums(~_LETTER[data[ends - 1]] if len(ends) else ends, at) / per,
        _row_sums(letters[ends] == letters[starts], at) / per], axis=1)
    return rows, slots, counts / norm[rows], structure


@dataclass
class Machine:
    """Weights of the inputs: the hashed words first, then the structure statistics, which are standardised."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, rows: np.ndarray, slots: np.ndarray, values: np.ndarray, structure: np.ndarray):
        n, k = structure.shape
        scaled = np.clip((structure - self.mean) / self.spread, -5, 5) / np.sqrt(k)
        return (np.concatenate((rows, np.repeat(np.arange(n), k))),
                np.concatenate((slots, np.tile(WORD_SLOTS + np.arange(k), n))), np.concatenate((values, scaled.ravel())))

    def sums(self, rows: np.ndarray, slots: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each row and, for each factor, the sum over its inputs."""
        odds, total = self.bias + np.bincount(rows, self.weight[slots] * values, n), np.empty((n, self.factor.shape[1]))
        for f in range(total.shape[1]):
            x = self.factor[slots, f] * values
            total[:, f] = np.bincount(rows, x, n)
            odds += (total[:, f] ** 2 - np.bincount(rows, x * x, n)) / 2
        return odds, total

    def score(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        odds, _ = self.sums(*self.inputs(*text_inputs(data, edges)), len(edges) - 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(inputs: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, epochs: int = 15, batch: int = 128,
        rate: float = 0.05, decay: float = 1e-4, seed: int = 5) -> Machine:
    """Fit a machine to 0/1 labels by adaptive gradient steps on the log loss. ``inputs``: those of ``text_inputs``."""
    chance, n = np.random.default_rng(seed), len(labels)
    structure, share = inputs[3], (labels.sum() + 1) / (n + 2)
    size = WORD_SLOTS + structure.shape[1]
    m = Machine(float(np.log(share / (1 - share))), np.zeros(size), chance.normal(0, 0.05, (size, FACTORS)),
                structure.mean(0) if n else np.zeros(structure.shape[1]), structure.std(0) + 1e-6 if n else np.ones(structure.shape[1]))
    rows, slots, values = m.inputs(*inputs)
    by = np.argsort(rows, kind="stable")
    rows, slots, values = rows[by], slots[by], values[by]
    edge = np.searchsorted(rows, np.arange(n + 1))
    seen_weight, seen_factor, seen_bias = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4), 1e-4
    for _ in range(epochs):
        order = chance.permutation(n)
        for a in range(0, n, batch):
            chosen = order[a:a + batch]
            counts = edge[chosen + 1] - edge[chosen]
            at, r = ranges(edge[chosen], counts), np.repeat(np.arange(len(chosen)), counts)
            s, x = slots[at], values[at]
            odds, total = m.sums(r, s, x, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen)
            used = np.unique(s)
            step = np.bincount(s, error[r] * x, size)[used] + decay * m.weight[used]
            seen_weight[used] += step ** 2
            m.weight[used] -= rate * step / np.sqrt(seen_weight[used])
            for f in range(FACTORS):
                v = m.factor[s, f]
                step = np.bincount(s, error[r] * x * (total[r, f] - v * x), size)[used] + decay * m.factor[used, f]
                seen_factor[used, f] += step ** 2
                m.factor[used, f] -= rate * step / np.sqrt(seen_factor[used, f])
            seen_bias += error.sum() ** 2
            m.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return m


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          at_most: int = TRAINING_TEXTS) -> Machine:
    """A machine fitted to labelled texts, at most ``at_most`` of them.

    Labels and documents are joined by the key, which is not an input. Null keys, null labels and keys without a
    document are left out; with no labelled text at all every text scores one half.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(at_most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in text_slices(batch):
                rows, slots, values, structure = text_inputs(data, edges)
                at = pa.array(np.searchsorted(rows, np.arange(len(edges))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(at, pa.array(slots.astype(np.int32))),
                     pa.ListArray.from_arrays(at, pa.array(values.astype(np.float32))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(edges)) * len(STRUCTURE), pa.int32()), pa.array(structure.ravel()))],
                    ["label", "slots", "values", "structure"])

    # The chosen labels are few by their limit, so they travel to the documents.
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("_label", "text")
    found = texts.mapInArrow(run, "label double, slots array<int>, values array<float>, structure array<double>").toArrow()
    # Repeated keys can give more texts than labels; the order must not depend on how tasks ended.
    lists = [found.column(i).combine_chunks() for i in range(4)]
    n = len(found)
    rows = np.repeat(np.arange(n), lists[1].value_lengths().to_numpy(zero_copy_only=False)) if n else np.zeros(0, np.int64)
    return fit((rows, lists[1].flatten().to_numpy(), lists[2].flatten().to_numpy().astype(float),
                lists[3].flatten().to_numpy().reshape(n, len(STRUCTURE))), lists[0].to_numpy(zero_copy_only=False))


def score_texts(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """The rows with one more column, ``score``: how likely label 1 is, from 0 to 1.

    Null and empty texts get the score of a text without words. All rows and columns are kept; a column named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = widen(docs.schema, "score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(machine.score(data, edges))], schema.fieldNames())

    return docs.mapInArrow(run, schema)


def held_out(key: Column | str, parts: int = 5) -> Column:
    """Whether a row is kept from training: one key in ``parts``, by the CRC-32 of the key as text. Null keys are not."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0, F.lit(False))
