"""Reading one JSON file that holds a single array of objects, however large it is.

An object ends with a brace, so Spark reads the file in blocks as pieces that end at braces. Whether a brace lies in a text
or deep in an object depends on all that stands before it. A first pass therefore sums up each block for both cases, that it
begins in a text or not. One short row for each block then tells how every block begins, and a second pass
cuts the elements. Only those that lie across blocks are moved. No task holds more than a block and an element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import json as J
from daylake.session import fresh_root, ship_package

SPACE = r"[ \t\r\n]*"
# Depths of closing braces that are counted in each block, from the least on: outside the array, the array itself, and its elements.
LEVELS = 3


class RejectedExport(RuntimeError):
    """The file is not one JSON array of objects."""


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The bytes of the file with the block that they belong to, block after block, always up to a brace."""
    for batch in batches:
        blocks = batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield int(blocks[a]), np.frombuffer(b"}".join([*batch.column(0)[a:b].to_pylist(), b""]), np.uint8)


def _read(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the number of quotes up to it that begin or end a text, and its step in depth."""
    quote, back = data == 34, data == 92
    if back.any():
        at = np.flatnonzero(quote)
        plain = np.maximum.accumulate(np.where(back, -1, np.arange(len(data))))
        before = np.where(at > 0, plain[at - 1], -1)
        quote[at[(at - 1 - before) % 2 == 1]] = False  # after an odd number of backslashes
    step = ((data == 123) | (data == 91)).astype(np.int64) - ((data == 125) | (data == 93))
    return np.cumsum(quote), step


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: bytes, quotes, and for both ways to begin the change in depth, the least depth at a closing brace and the
    numbers of such braces from there on."""
    found: dict[int, list] = {}
    for block, data in _pieces(batches):
        total = found.setdefault(block, [0, 0, [0, {}], [0, {}]])
        quotes, step = _read(data)
        for begins in (0, 1):
            outside = (quotes + total[1] + begins) % 2 == 0
            depth = np.cumsum(step * outside) + total[2 + begins][0]
            levels, counts = np.unique(depth[outside & (data == 125)], return_counts=True)
            held = total[2 + begins][1]
            for level, n in zip(levels.tolist(), counts.tolist(), strict=True):
                held[level] = held.get(level, 0) + n
            total[2 + begins] = [int(depth[-1]), {k: n for k, n in held.items() if k < min(held) + LEVELS}]
        total[0] += len(data)
        total[1] += int(quotes[-1])
    if found:
        sides = [pa.array([[t[side][0], *(x for k in sorted(t[side][1]) for x in (k, t[side][1][k]))] for t in found.values()], pa.list_(pa.int64()))
                 for side in (2, 3)]
        yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([t[0] for t in found.values()]), pa.array([t[1] for t in found.values()]),
                                          *sides], ["block", "bytes", "quotes", "outside", "inside"])


def _cut(begins: dict[int, tuple[int, int, int]]):
    """Cuts blocks into elements; the first and the last of a block may go on in others, so they are not ``whole``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, open_text, first = None, [], True

        def rows(texts: list[bytes], at: int, whole: list[bool]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(range(at, at + len(texts)), pa.int64()), pa.array([block] * len(texts), pa.int64()),
                                               pa.array(whole, pa.bool_()), pa.array(texts, pa.binary())], ["element", "block", "whole", "text"])

        for now, data in _pieces(batches):
            if now != block:
                if open_text:
                    yield rows([b"".join(open_text)], number, [False])
                block, open_text, first = now, [], True
                inside, depth, number = begins[block]
            quotes, step = _read(data)
            outside = (quotes + inside) % 2 == 0
            depths = np.cumsum(step * outside) + depth
            ends = np.flatnonzero(outside & (data == 125) & (depths == 1)) + 1
            inside, depth, raw = (inside + int(quotes[-1])) % 2, int(depths[-1]), data.tobytes()
            if len(ends):
                texts = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                texts[0] = b"".join([*open_text, texts[0]])
                yield rows(texts, number, [not first] + [True] * (len(texts) - 1))
                number, open_text, first = number + len(texts), [], False
            if not len(ends) or ends[-1] < len(raw):
                open_text.append(raw[ends[-1] if len(ends) else 0:])
        if open_text:
            yield rows([b"".join(open_text)], number, [False])

    return run


def read_array(spark: SparkSession, path: str) -> DataFrame:
    """The elements of the file: ``element`` (from 0) and ``body``, the element's text as an array of its own.

    The result is staged once and checked as a whole. Raises RejectedExport unless the file (not compressed) is exactly one JSON array
    of one object or more, with nothing but white space around it.
    """
    ship_package(spark)
    sizes = spark.read.format("binaryFile").load(path).select("length").take(2)
    if len(sizes) != 1:
        raise RejectedExport(f"{path} is not one file")
    pieces = spark.read.option("lineSep", "}").text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_block_start").alias("block"))
    blocks = pieces.mapInArrow(_sum_up, "block long, bytes long, quotes long, outside array<long>, inside array<long>").orderBy("block").collect()

    begins, inside, depth, number, beyond = {}, 0, 0, 0, []
    for b in blocks:  # one short row for each block of the file
        begins[b["block"]] = (inside, depth, number)
        change, *levels = b["inside" if inside else "outside"]
        counts = {depth + k: n for k, n in zip(levels[::2], levels[1::2], strict=True)}
        number += counts.get(1, 0)
        beyond += [(k, n) for k, n in counts.items() if k < 1]
        inside, depth = (inside + b["quotes"]) % 2, depth + change
    # The pieces end with a brace more than the file, which therefore stands alone beyond the array.
    if inside or depth != -1 or beyond != [(-1, 1)] or sum(b["bytes"] for b in blocks) != sizes[0]["length"] + 1:
        raise RejectedExport(f"{path} is not one complete JSON array")
    if not number:
        raise RejectedExport(f"{path} holds no objects")

    cut = pieces.mapInArrow(_cut(begins), "element long, block long, whole boolean, text binary")
    staged = fresh_root(spark, "export")
    cut.write.partitionBy("whole").parquet(f"{staged}/cut")
    cut = spark.read.schema("element long, block long, text binary, whole boolean").parquet(f"{staged}/cut")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda p: p["text"])
    joined = cut.where("NOT whole").groupBy("element").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("text"))
    elements = cut.where("whole").select("element", "text").union(joined)
    end = elements.where(F.col("element") == number).select(F.col("text").cast("string").rlike(rf"^{SPACE}\]{SPACE}\}}$")).first()
    if end is None or not end[0]:
        raise RejectedExport(f"{path} does not end with its array")

    text = F.col("text").cast("string")
    before = F.when(F.col("element") == 0, F.regexp_extract(text, rf"^{SPACE}\[", 0)).otherwise(F.regexp_extract(text, rf"^{SPACE},", 0))
    body = F.when((before != "") & F.is_valid_utf8(text), F.concat(F.lit("["), F.substr(text, F.length(before) + 1), F.lit("]")))
    bodies = elements.where(F.col("element") < number).select("element", body.alias("body"), F.lit(200).alias("status"))
    J.classify_frame(bodies).write.parquet(f"{staged}/elements")
    found = spark.read.parquet(f"{staged}/elements")
    bad = found.where((F.col("verdict") != J.OK) | (F.col("elements") != 1)).agg(F.min("element")).first()[0]
    if bad is not None:
        raise RejectedExport(f"element {bad} of {path} is not one JSON object")
    return found.select("element", "body")
