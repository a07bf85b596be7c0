"""Byte-level BPE with a local rank file: texts to token ids and back to the exact bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import BLOCK, give_back_memory, ranges, slices, text_slices
from daylake.llm.storage import widen
from daylake.llm.units import StretchEncoder

# The pattern that splits a text into the pieces which are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern means it. Its look-ahead overflows the matcher's stack on very long runs.
_LONG_GAP = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """One worker's encoder for a set of ranks."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = read_ranks(rank_file)
        self.split = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.encode = StretchEncoder(lambda texts: [self.encode_text(t) for t in texts], Tokens(rank_file).size)

    def encode_text(self, text: str) -> list[int]:
        """Ids of one text. A very long run of white space is one piece, but for its last character if text follows."""
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids += self.split.encode_ordinary(text[at:gap.start()]) + self.whole.encode_ordinary(text[gap.start():end])
            at = end
        return ids + self.split.encode_ordinary(text[at:])


class Tokens:
    """The bytes of all tokens, which is what decoding needs."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all rows' ids end to end, and the edges of the rows among them."""
        sizes = self.size[ids]
        reach = np.concatenate(([0], np.cumsum(sizes)))
        return self.bytes[ranges(self.start[ids], sizes)], reach[edges]


@lru_cache(maxsize=1)
def encoder(rank_file: bytes, pattern: str) -> Encoder:
    """The encoder of this worker, with what it has learned from earlier tasks."""
    return Encoder(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every row's key and the ``ids`` (array of int) of its whole text, without special tokens.

    ``rank_file`` is the content of a ``.tiktoken`` file. A null or empty text has no ids. Rows are independent: repeated rows and keys give a row each, a null key
    stays null. Columns other than the key and the text are not carried. Texts of any length are encoded whole.
    """
    schema = widen(docs.select(key).schema, "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file, pattern)
        for batch in batches:
            for part, data, edges in text_slices(batch):
                ids, at = own.encode(data, edges)
                arrays = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), arrays], [key, "ids"])

    return docs.select(key, F.col(text).alias("text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: bytes, ids: str = "ids") -> DataFrame:
    """The rows with one more column, ``decoded``: the raw bytes that their ids stand for.

    Bytes rather than text: a cut list of ids may end within a character. Null and empty lists give no bytes.
    An id that has no token fails the job.
    """
    schema = widen(encoded.schema, "decoded binary")
    place = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(rank_file)
        for batch in batches:
            counts = batch.column(place).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for a, b in slices(counts, BLOCK // 2):
                part = batch.slice(a, b - a)
                edges = np.concatenate(([0], np.cumsum(counts[a:b])))
                data, at = tokens.decode(part.column(place).flatten().to_numpy(zero_copy_only=False), edges)
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded.cast(pa.binary())], schema.fieldNames())
            give_back_memory()

    return encoded.mapInArrow(run, schema)
