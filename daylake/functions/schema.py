"""Joint JSON schemas across days, with the type rules of Spark's JSON inference.

Spark infers the shape of each element on the executors (``schema_of_variant_agg`` per group, a partial
aggregate) and the driver only merges one short type text per group. The merge follows JSON inference:
null-only fields become string, integers joined with fractions become double, absent fields are null,
objects become structs with fields sorted by name and always-empty structs are dropped. Two scalar types
that differ join as string. A struct or array meeting any other non-null type cannot be joined; the merge
fails and names the field.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """Raised when a field holds types that cannot be joined, such as an object and a number."""

    def __init__(self, path: str, left: str, right: str):
        super().__init__(f"field '{path}' cannot be joined: {left} vs {right}; reconvert the range from raw")
        self.path = path


@dataclass(frozen=True)
class JType:
    """A JSON-inferred type: kind is null, boolean, long, decimal, double, string, struct, array or mixed."""

    kind: str
    fields: tuple = field(default=())  # struct: ((name, JType), ...) sorted by name
    element: "JType | None" = None  # array element
    precision: int = 0  # decimal
    scale: int = 0

    def show(self) -> str:
        return self.to_spark().simpleString() if self.kind != "null" else "string"

    def to_spark(self) -> T.DataType:
        """The Spark type after JSON canonicalisation (null -> string, empty structs removed)."""
        t = _canonical(self)
        return T.StringType() if t is None else t


def dump_type(t: JType) -> str:
    """The type as JSON text, which unlike a Spark type still tells a field that was always null."""
    return json.dumps(asdict(t))


def load_type(text: str) -> JType:
    """The type that ``dump_type`` wrote."""
    def build(d: dict) -> JType:
        return JType(d["kind"], tuple((n, build(t)) for n, t in d["fields"]), d["element"] and build(d["element"]),
                     d["precision"], d["scale"])
    return build(json.loads(text))


_NULL = JType("null")
_MIXED = JType("mixed")
_SCALARS = {"BOOLEAN": "boolean", "STRING": "string", "DOUBLE": "double", "FLOAT": "double",
            "BIGINT": "long", "INT": "long", "SMALLINT": "long", "TINYINT": "long",
            "DATE": "string", "TIMESTAMP": "string", "TIMESTAMP_NTZ": "string", "BINARY": "string"}


def _canonical(t: JType) -> T.DataType | None:
    if t.kind == "null":
        return T.StringType()
    if t.kind == "boolean":
        return T.BooleanType()
    if t.kind == "long":
        return T.LongType()
    if t.kind == "double":
        return T.DoubleType()
    if t.kind == "decimal":
        return T.DecimalType(t.precision, t.scale)
    if t.kind in ("string", "mixed"):
        return T.StringType()
    if t.kind == "array":
        inner = _canonical(t.element)
        return None if inner is None else T.ArrayType(inner, True)
    if t.kind == "struct":
        out = []
        for name, ft in t.fields:
            ct = _canonical(ft)
            if name and ct is not None:
                out.append(T.StructField(name, ct, True))
        return T.StructType(out) if out else None
    raise ValueError(t.kind)


class _Reader:
    """Reads the type text produced by ``schema_of_variant`` such as ``OBJECT<a: BIGINT, `b c`: STRING>``."""

    def __init__(self, text: str):
        self.s, self.i = text, 0

    def _ws(self):
        while self.i < len(self.s) and self.s[self.i] == " ":
            self.i += 1

    def _take(self, lit: str):
        self._ws()
        if not self.s.startswith(lit, self.i):
            raise ValueError(f"unexpected type text at {self.i}: {self.s!r}")
        self.i += len(lit)

    def _word(self) -> str:
        self._ws()
        j = self.i
        while j < len(self.s) and (self.s[j].isalnum() or self.s[j] == "_"):
            j += 1
        w, self.i = self.s[self.i:j], j
        return w

    def _name(self) -> str:
        self._ws()
        if self.s[self.i] != "`":
            j = self.s.index(":", self.i)
            name, self.i = self.s[self.i:j], j
            return name
        out, j = [], self.i + 1
        while True:
            if self.s[j] == "`":
                if j + 1 < len(self.s) and self.s[j + 1] == "`":
                    out.append("`")
                    j += 2
                    continue
                self.i = j + 1
                return "".join(out)
            out.append(self.s[j])
            j += 1

    def read(self) -> JType:
        w = self._word().upper()
        if w == "OBJECT":
            self._take("<")
            fields = []
            self._ws()
            if self.s[self.i] != ">":
                while True:
                    name = self._name()
                    self._take(":")
                    fields.append((name, self.read()))
                    self._ws()
                    if self.s[self.i] == ",":
                        self.i += 1
                        continue
                    break
            self._take(">")
            return JType("struct", tuple(sorted(fields, key=lambda f: f[0])))
        if w == "ARRAY":
            self._take("<")
            el = self.read()
            self._take(">")
            return JType("array", element=el)
        if w == "DECIMAL":
            self._take("(")
            p = int(self._word())
            self._take(",")
            s = int(self._word())
            self._take(")")
            # A JSON number with a fraction is inferred as double; only integers too long for BIGINT
            # stay decimal, as Spark's JSON inference does.
            return JType("double") if s > 0 else JType("decimal", precision=p, scale=0)
        if w == "VOID":
            return _NULL
        if w == "VARIANT":
            return _MIXED
        if w in _SCALARS:
            return JType(_SCALARS[w])
        raise ValueError(f"unknown type {w!r} in {self.s!r}")


def parse_variant_type(text: str | None) -> JType:
    """Parse ``schema_of_variant`` text; null text (no values) is the null type."""
    if text is None:
        return _NULL
    r = _Reader(text)
    t = r.read()
    return t


def merge(a: JType, b: JType, path: str = "") -> JType:
    """Join two types with JSON-inference rules; raises SchemaConflict for unjoinable ones."""
    if a == b:
        return a
    if a.kind == "null":
        return b
    if b.kind == "null":
        return a
    if a.kind == "struct" and b.kind == "struct":
        fa, fb = dict(a.fields), dict(b.fields)
        names = sorted(set(fa) | set(fb))
        return JType("struct", tuple(
            (n, merge(fa.get(n, _NULL), fb.get(n, _NULL), f"{path}.{n}" if path else n)) for n in names))
    if a.kind == "array" and b.kind == "array":
        return JType("array", element=merge(a.element, b.element, path + "[]"))
    nested = ("struct", "array", "mixed")
    if a.kind in nested or b.kind in nested:
        raise SchemaConflict(path or "<root>", a.show() if a.kind != "mixed" else "mixed types",
                             b.show() if b.kind != "mixed" else "mixed types")
    nums = {"long", "double", "decimal"}
    if a.kind in nums and b.kind in nums:
        if "double" in (a.kind, b.kind):
            return JType("double")
        # long with a wide integer decimal: the decimal wins, as in JSON inference.
        p = max(a.precision if a.kind == "decimal" else 20, b.precision if b.kind == "decimal" else 20)
        return JType("decimal", precision=min(p, 38), scale=0)
    return JType("string")


def merge_all(types, path: str = "") -> JType:
    out = _NULL
    for t in types:
        out = merge(out, t, path)
    return out


def has_mixed(t: JType) -> bool:
    if t.kind == "mixed":
        return True
    if t.kind == "array":
        return has_mixed(t.element)
    if t.kind == "struct":
        return any(has_mixed(ft) for _, ft in t.fields)
    return False


def element_struct(t: JType) -> T.StructType:
    """The Spark struct for array elements; an element type without fields gives an empty struct."""
    st = t.to_spark() if t.kind == "struct" else None
    return st if isinstance(st, T.StructType) else T.StructType([])


def schema_changes(before: T.StructType, after: T.StructType) -> tuple[list[str], list[str]]:
    """The top-level fields that are new, and those whose type changed at any depth, each in order of their names."""
    old = {f.name: f.dataType for f in before.fields}
    return (sorted(f.name for f in after.fields if f.name not in old),
            sorted(f.name for f in after.fields if f.name in old and old[f.name] != f.dataType))
