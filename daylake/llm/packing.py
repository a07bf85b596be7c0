"""Cutting documents into token pieces and packing the pieces into full training sequences.

The packing is planned over the histogram of piece lengths, which has at most as many entries as a sequence
has tokens, so the plan costs the same for any number of documents. Pieces then take the planned places by
their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daylake.llm.arrays import text_slices
from daylake.llm.storage import keep, widen
from daylake.llm.units import StretchEncoder

SEQUENCE_TOKENS = 2048


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> StretchEncoder:
    """The encoder of this worker, with what it has learned from earlier tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    size = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(token)
    return StretchEncoder(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], size)


def token_pieces(docs: DataFrame, tokenizer_json: str, limit: int = SEQUENCE_TOKENS, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every document, followed by the end id, in pieces of at most ``limit`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Returns the key, ``piece`` (from 0),
    ``start`` (tokens before it), ``length`` and ``tokens``: binary, little-endian unsigned 32-bit ids. Only
    documents over the limit are cut; all their pieces are full but the first. A null or empty text has one
    piece, the end id. Repeated rows and keys count as separate documents.
    """
    schema = widen(docs.select(key).schema, "piece int, start long, length long, tokens binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        for batch in batches:
            for part, data, edges in text_slices(batch):
                ids, at = encode(data, edges)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                total = np.diff(at)
                count = -(-total // limit)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = total - (count - 1) * limit
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * limit)
                length = np.where(piece == 0, first[row], limit)
                edge = np.append(at[row] + start, at[-1]) * 4
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(edge.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     tokens.cast(pa.binary())], schema.fieldNames())

    return docs.select(key, F.col(text).alias("text")).mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over a histogram of lengths, longest first.

    Returns runs (length, first rank, pieces, first sequence, pieces in each sequence, offset): pieces of this length
    with these ranks fill consecutive sequences from the offset on. Equal sequences are handled together: there
    are about as many groups of them as there are lengths, however many pieces there are.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # space left -> groups of (first sequence, sequences)
    rooms: list[int] = []
    runs, made = [], 0

    def leave(room: int, group: tuple[int, int]) -> None:
        if room:
            if room not in free:
                insort(rooms, room)
            free.setdefault(room, []).append(group)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, sequences = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, sequences = limit, made, -(-left // (limit // length))
                made += sequences
            each = room // length
            full = min(sequences, left // each)
            if full:
                runs.append((length, rank, full * each, first, each, limit - room))
                leave(room - each * length, (first, full))
                rank, left = rank + full * each, left - full * each
            if full < sequences:
                if left:
                    runs.append((length, rank, left, first + full, left, limit - room))
                    leave(room - left * length, (first + full, 1))
                    rank, full, left = rank + left, full + 1, 0
                if full < sequences:
                    leave(room, (first + full, sequences - full))
    return runs


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces (any columns, with an integer ``length`` from 1 to the limit) into few sequences.

    Adds ``sequence_id`` and ``offset``: the pieces of a sequence lie from 0 on without gaps. Every row gets a
    place, repeated rows one each. A null length or one outside the limits fails the job.
    """
    bad = F.col("length").isNull() | (F.col("length") < 1) | (F.col("length") > limit)
    checked = F.when(bad, F.raise_error(F.lit("a piece's length must lie between 1 and the limit"))).otherwise(F.col("length"))
    stored = keep(pieces.withColumn("length", checked).withColumn("_part", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The rank of a piece within its length: pieces of earlier parts, then its place within its own part.
    by_part = stored.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = (stored.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # One count for each length, at most `limit` of them.
    counts = {r[0]: r[1] for r in stored.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, limit), "length long, _first long, _pieces long, _sequence long, _each long, _offset long")
    at = F.col("_rank") - F.col("_first")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (at >= 0) & (at < F.col("_pieces")))
    return placed.select(*(ranked[c] for c in pieces.columns),
                         (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
                         (F.col("_offset") + at % F.col("_each") * ranked["length"]).alias("offset"))
