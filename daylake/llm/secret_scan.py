"""Finding credentials in texts: three fixed patterns, and strings in a sensitive context that nothing nearby explains.

The second kind is told by compression. A candidate is compressed on its own by zstandard, primed with common
identifiers and the text around it. Words and code that resemble their surroundings cost few bytes more;
a random key costs as much as any random string of its length and alphabet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import runs, text_slices
from daylake.llm.storage import widen

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
KINDS = ("assign", "access", "hex", "novel")

# Words that announce a credential, and how many characters after one a candidate may begin.
SENSITIVE = re.compile(r"passw|secret|token|api.?key|credential|private.?key|authorization|bearer", re.I | re.A)
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER = re.compile(r"[A-Za-z]")
LEAST_CANDIDATE, REACH, AROUND = 16, 48, 512
# A private key in its armour, and a line that holds nothing but one candidate, quotes and indentation aside.
ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----((?:(?!-----).)*)-----END", re.S)
LINE = re.compile(r"""["',;\\\x20\t]*(?:\r\n|\n|\r)["'>#*\x20\t]*([A-Za-z0-9+/_=-]+)(?=["',;\\\x20\t]*(?:[\r\n]|\Z))""")
PLAIN = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+|\Z))*")
# Identifiers that are common beside credentials without being any.
IDENTIFIERS = (b"password passwd secret token api_key apiKey access_token refresh_token client_secret client_id "
               b"Authorization Bearer private_key public_key credentials username user_name config settings "
               b"environment variable getenv process.env os.environ example placeholder changeme your_token_here "
               b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ ")


def _added_bytes(candidate: bytes, around: bytes) -> int:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=6, dict_data=primer, write_content_size=False)
    return len(packer.compress(candidate)) - len(packer.compress(b""))


@lru_cache(4096)
def _random_bytes(length: int, alphabet: bytes) -> int:
    """Compressed bytes of a random string."""
    drawn = np.random.default_rng(length).integers(0, len(alphabet), length)
    return _added_bytes(np.frombuffer(alphabet, np.uint8)[drawn].tobytes(), b"")


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that the candidate adds to its surroundings, as a share of what a random string would add.

    The random string has the candidate's length and characters, and hexadecimal digits if those are fewer than 16: no key
    is written with less.
    """
    own = bytes(sorted(set(candidate.encode())))
    alphabet = own if len(own) >= 16 else bytes(sorted({*own, *b"0123456789ABCDEF"}))
    return _added_bytes(candidate.encode(), around.encode("utf-8", "replace")) / _random_bytes(len(candidate), alphabet)


def _mixed(candidate: str) -> bool:
    return any(x.isdigit() for x in candidate) and any(x.isalpha() for x in candidate)


def _candidate(text: str, start: int, end: int) -> int:
    """Where the candidate in a string of key characters begins: at its first letter, or the marks right before it."""
    letter = LETTER.search(text, start, end)
    return start + len(text[start:letter.start()].rstrip("+/_=-")) if letter else end


def further_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The lines that go on with the string from start to end, as a key wrapped over many lines does.

    A block ends with its first shorter line. Until two lines have had the same length, a line of plain words or numbers is
    not taken for a part of it.
    """
    lines, size, even = [], end - start, False
    while m := LINE.match(text, end):
        n = len(m[1])
        if n > size if even else n != size and PLAIN.fullmatch(m[1]):
            break
        lines.append(m.span(1))
        end = m.end(1)
        if n < size:
            break
        even, size = n == size, n
    return lines


def novel_spans(text: str, known: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
    """Private keys in their armour, and incompressible strings that begin soon after a sensitive word.

    Each is one span to the end of its last line. Strings that touch a known span are left out, but not the lines after them.
    """
    found: dict[int, int] = {}
    taken = bytearray(len(text))
    for s, _, e in known:
        taken[s:e] = b"\1" * (e - s)
    for key in ARMOUR.finditer(text):
        body = key[1].removeprefix("\\r").removeprefix("\\n")
        a, b = key.end(1) - len(body.lstrip()), key.start(1) + len(key[1].rstrip())
        if any(_mixed(c[0]) for c in STRING.finditer(text, a, b)):
            found[a] = b
            taken[a:b] = b"\1" * (b - a)
    words, strings = [m.end() for m in SENSITIVE.finditer(text)], [m.span() for m in STRING.finditer(text)]
    done = first = 0  # end of the last block, and the first string that ends after it and the word
    dull = None  # the last candidate that was not novel
    for word, following in zip(words, [*words[1:], len(text) + 1], strict=False):
        while first < len(strings) and strings[first][1] <= max(done, word):
            first += 1
        for begin, b in strings[first:first + REACH // LEAST_CANDIDATE + 1]:
            if begin < following <= b:
                break  # what follows the last sensitive word in a string is looked at
            a = _candidate(text, max(begin, done, word), b)
            if a > word + REACH:
                break
            if b - a < LEAST_CANDIDATE or (a, b) == dull:
                continue
            if taken.find(1, a, b) < 0 and not (
                    _mixed(text[a:b]) and novelty(text[a:b], text[max(0, a - AROUND):a] + text[b:b + AROUND]) >= least):
                dull = a, b
                continue
            while a > done and text[a - 1] in "0123456789+/_=-":  # a candidate is told by its first letter
                a -= 1
            lines = [(a, b), *further_lines(text, a, b)]
            done = lines[-1][1]
            new = [x for x in lines if taken.find(1, *x) < 0]
            if new:
                found[new[0][0]] = new[-1][1]
    return [(a, KINDS.index("novel"), b) for a, b in found.items()]


def find_spans(text: str, least_novelty: float = 0.85) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding, in order; kinds are places in ``KINDS``, positions count code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= LEAST_HEX]
    return sorted(spans + novel_spans(text, spans, least_novelty))


_HEX_BYTE = np.zeros(256, dtype=bool)
_HEX_BYTE[list(b"0123456789abcdef")] = True
_HINTS = (b"passw", b"secret", b"token", b"api", b"credential", b"private", b"authorization", b"bearer")


def _worth_reading(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Rows that can hold a finding at all: most texts have no long hex run and none of the words."""
    starts, ends = runs(_HEX_BYTE[data], edges)
    rows = set(np.searchsorted(edges, starts[ends - starts >= LEAST_HEX], "right") - 1)
    whole = data.tobytes()
    lower = whole.lower()
    for hint, where in [(h, lower) for h in _HINTS] + [(b"AKIA", whole)]:
        at = where.find(hint)
        while at >= 0:
            row = int(np.searchsorted(edges, at, "right")) - 1
            rows.add(row)
            at = where.find(hint, int(edges[row + 1]))
    return np.array(sorted(rows), dtype=np.int64)


def find_secrets(docs: DataFrame, least_novelty: float = 0.85, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one more column, ``secrets``: an array of (kind, start, end), in order of start.

    ``start`` and ``end`` count code points, the end is exclusive. Null and empty texts have an empty array.
    Every row is read whole and kept, repeated ones too. A column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    schema = widen(docs.schema, "secrets array<struct<kind:string,start:int,end:int>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in text_slices(batch, text):
                found: list[list[dict]] = [[] for _ in range(len(part))]
                column = part.column(text)
                for row in _worth_reading(data, edges):
                    found[row] = [{"kind": KINDS[k], "start": a, "end": b}
                                  for a, k, b in find_spans(column[int(row)].as_py() or "", least_novelty)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], schema.fieldNames())

    return docs.mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, mark: str = "<secret>", text: str = "text") -> DataFrame:
    """The rows with every finding in the text replaced by the mark; overlapping findings by a single one.

    Other texts, null included, stay as they are. All columns are kept.
    """
    found = find_secrets(docs, text=text)
    # Each finding gives the text between the end of all before it and its own start.
    piece = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
            .otherwise(s["done"]).alias("done"), F.greatest(s["at"], x["end"]).alias("at")))
    clean = F.concat(piece["done"], F.substring(F.col(text), piece["at"] + 1, F.length(text)))
    return found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")
