"""Documents in chunks of bounded size, so that tables of words or phrases can be joined to whole texts.

A table keyed by word or phrase cannot travel to every task, and a row for each word of each text would be many
times the texts. Instead each chunk of texts lists what it holds once, that list is joined to the table, and
the answers meet the chunk again. Spark moves the texts once for all steps of one job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import text_slices
from daylake.llm.storage import text_bytes

CHUNK_BYTES = 8 << 20


def in_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows with a column ``_chunk``: as many chunks as it takes for about ``chunk_bytes`` of text in each.

    Rows are dealt by a hash of key and text, so neither copies of a text nor rows without a key stay together.
    """
    chunks = max(1, -(-text_bytes(docs, text) // chunk_bytes))
    return docs.withColumn("_chunk", F.pmod(F.xxhash64(key, text), F.lit(chunks)))


def chunk_slices(rows: pa.Table, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The texts of a chunk in parts of bounded size, as ``text_slices`` gives them."""
    for batch in rows.combine_chunks().to_batches():
        yield from text_slices(batch, text)
