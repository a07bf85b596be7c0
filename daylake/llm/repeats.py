"""Removing passages that recur anywhere in a corpus.

Every window of ``window`` words whose words also stand somewhere else, in the same text or another, is removed.
Finding them takes three steps over chunks of texts:

1. Each window is represented by one short phrase in it, the one with the smallest hash; equal windows have equal
   phrases. Phrases that are counted once in the whole corpus cannot lie in a recurring window.
2. Each chunk compiles the recurring phrases that it holds into an Aho-Corasick automaton and streams its texts
   through it. Windows around the places found are counted over the corpus by a 96-bit hash.
3. Each chunk removes the words that its recurring windows cover.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.arrays import sequence_hashes, span_hashes, word_spans
from daylake.llm.chunks import chunk_slices, in_chunks
from daylake.llm.storage import widen

WINDOW_WORDS = 35
PHRASE_WORDS = 6

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _whole(at: np.ndarray, length: int) -> np.ndarray:
    """Marks the words at which a run of ``length`` words of the same text starts; ``at``: the texts' first words."""
    count = np.diff(at)
    place = np.arange(at[-1]) - np.repeat(at[:-1], count)
    return place <= np.repeat(count, count) - length


def phrase_places(hashes: np.ndarray, at: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """First words of the phrases that represent a window."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    width = window - phrase + 1
    grams = sequence_hashes(hashes, phrase)
    least = np.where(_whole(at, window)[:len(hashes) - window + 1], _sliding(grams, width, np.minimum), 0)
    # A phrase represents a window if it equals the smallest of some window around it, which is the largest of these.
    around = np.concatenate((np.zeros(width - 1, np.uint64), least.astype(np.uint64), np.zeros(width - 1, np.uint64)))
    return np.flatnonzero((_sliding(around, width, np.maximum) == grams) & (grams > 0))


def _windows(hashes: np.ndarray, window: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit hash of each chosen window: enough to tell 10^13 windows apart."""
    first, second = (sequence_hashes(hashes, window, salt)[chosen] for salt in (1, 2))
    return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _count_pairs(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs and how often each occurs."""
    by = np.lexsort((h2, h1))
    h1, h2 = h1[by], h2[by]
    new = np.ones(len(h1), dtype=bool)
    new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    first = np.flatnonzero(new)
    return h1[first], h2[first], np.diff(np.append(first, len(h1)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The rows without the words that lie in a recurring window of ``window`` words.

    Words are separated by ASCII white space and compared unchanged. Texts are judged as given: all copies of a
    passage go, in repeated rows too. What is left keeps its spacing. Adds ``n_words`` and ``n_removed``. Null texts
    stay null, and shorter texts than a window stay as they are. All columns are kept; those named like the new
    ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    chunks = in_chunks(docs, key, text)

    def list_phrases(rows: pa.Table) -> pa.Table:
        found, counts = [], []
        for _, data, edges in chunk_slices(rows, text):
            starts, ends = word_spans(data, edges)
            hashes = span_hashes(data, starts, ends)
            places = phrase_places(hashes, np.searchsorted(starts, edges), window, phrase)
            _, first, count = np.unique(sequence_hashes(hashes, phrase)[places], return_index=True, return_counts=True)
            whole = data.tobytes()
            found += [b" ".join(whole[a:b].split()) for a, b in zip(
                starts[places[first]].tolist(), ends[places[first] + phrase - 1].tolist(), strict=True)]
            counts.append(count)
        return pa.table({"_chunk": pa.array(np.full(len(found), rows["_chunk"][0].as_py())), "phrase": pa.array(found, pa.binary()),
                         "n": np.concatenate(counts) if counts else np.zeros(0, np.int64)})

    def list_windows(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in phrases["phrase"].to_pylist():
            automaton.add_word(f" {p.decode('latin-1')} ")  # one character for each byte
        automaton.make_automaton()
        found = []
        for _, data, edges in chunk_slices(rows, text) if len(phrases) else ():
            starts, ends = word_spans(data, edges)
            at, whole = np.searchsorted(starts, edges), data.tobytes()
            marks = np.zeros(len(starts) + 1, np.int64)
            for i in np.flatnonzero(np.diff(at) >= window):
                line = b" " + b" ".join(whole[edges[i]:edges[i + 1]].split()) + b" "
                reached = np.fromiter((e for e, _ in automaton.iter(line.decode("latin-1"))), np.int64)
                if len(reached):
                    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                    place = np.searchsorted(gaps, reached) - phrase
                    np.add.at(marks, at[i] + np.maximum(place - (window - phrase), 0), 1)
                    np.add.at(marks, at[i] + place + 1, -1)
            chosen = np.flatnonzero((np.cumsum(marks[:-1]) > 0) & _whole(at, window))
            if len(chosen):
                found.append(_windows(span_hashes(data, starts, ends), window, chosen))
        h1, h2, counts = _count_pairs(*(np.concatenate([np.zeros(0, t), *(f[i] for f in found)]) for i, t in enumerate((np.int64, np.int32))))
        chunk = (rows if len(rows) else phrases)["_chunk"][0].as_py()
        return pa.table({"_chunk": np.full(len(counts), chunk), "h1": h1, "h2": h2, "n": counts})

    schema, kept = widen(docs.schema, "n_words long, n_removed long"), docs.columns

    def remove(rows: pa.Table, windows: pa.Table) -> pa.Table:
        h1, h2 = windows["h1"].to_numpy(), windows["h2"].to_numpy()
        by = np.argsort(h1)
        h1, h2 = h1[by], h2[by]
        parts = []
        for part, data, edges in chunk_slices(rows, text):
            starts, ends = word_spans(data, edges)
            at = np.searchsorted(starts, edges)
            covered = np.zeros(len(starts), dtype=bool)
            chosen = np.flatnonzero(_whole(at, window)) if len(h1) else ()
            if len(chosen):
                own1, own2 = _windows(span_hashes(data, starts, ends), window, chosen)
                place = np.minimum(np.searchsorted(h1, own1), len(h1) - 1)
                hit = chosen[(h1[place] == own1) & (h2[place] == own2)]
                marks = np.zeros(len(starts) + 1, np.int64)
                np.add.at(marks, hit, 1)
                np.add.at(marks, hit + window, -1)
                covered = np.cumsum(marks[:-1]) > 0
            left = part.column(text)
            removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[at])
            if covered.any():
                # A removed word goes with the white space after it.
                row = np.repeat(np.arange(len(part)), np.diff(at))
                until = np.minimum(np.append(starts[1:], len(data)), edges[row + 1])
                marks = np.zeros(len(data) + 1, np.int8)
                np.add.at(marks, starts[covered], 1)
                np.add.at(marks, until[covered], -1)
                stay = np.cumsum(marks[:-1], dtype=np.int8) == 0
                edge = np.concatenate(([0], np.cumsum(stay)))[edges].astype(np.int64)
                cut = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(edge), pa.py_buffer(data[stay].tobytes()))
                left = pc.if_else(pa.array(removed > 0), cut.cast(left.type), left)
            columns = [left if name == text else part.column(name) for name in kept]
            parts.append(pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(at)), pa.array(removed)], schema.fieldNames()))
        return pa.Table.from_batches(parts) if parts else None

    by_chunk = chunks.groupBy("_chunk")
    phrases = by_chunk.applyInArrow(list_phrases, "_chunk long, phrase binary, n long")
    again = F.sum("n").over(Window.partitionBy("phrase")) > 1
    phrases = phrases.select("_chunk", "phrase", again.alias("again")).where("again").select("_chunk", "phrase")
    windows = by_chunk.cogroup(phrases.groupBy("_chunk")).applyInArrow(list_windows, "_chunk long, h1 long, h2 int, n long")
    again = F.sum("n").over(Window.partitionBy("h1", "h2")) > 1
    windows = windows.select("_chunk", "h1", "h2", again.alias("again")).where("again").select("_chunk", "h1", "h2")
    return by_chunk.cogroup(windows.groupBy("_chunk")).applyInArrow(remove, schema)
