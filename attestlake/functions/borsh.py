"""Layout-driven reader for Borsh-encoded byte strings.

Instruction arguments, account bodies and event bodies of Solana programs
are Borsh: little-endian integers, one-byte bools, length-prefixed strings
and byte strings, count-prefixed arrays and 32-byte addresses. A layout is
a tuple of ``(field_name, type)`` pairs; types are written as text:

    u8 u16 u32 u64 i64 bool string bytes address vec<T>

``string`` decodes as UTF-8 with bad sequences replaced by U+FFFD, ``u64``
stays exact (Spark ``decimal(20,0)``), ``address`` is shown as base58.
Reading past the end raises :class:`ShortPayload`; trailing bytes are
ignored. The readers run inside Arrow UDFs on executors, one batch at a
time.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import types as T

from attestlake.functions.base58 import b58encode

Layout = Sequence[tuple[str, str]]


class ShortPayload(ValueError):
    """The bytes ran out before the layout was complete."""


class Reader:
    """Sequential little-endian reader over one byte string."""

    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes, pos: int = 0):
        self.buf = buf
        self.pos = pos

    def take(self, n: int, what: str) -> bytes:
        end = self.pos + n
        if end > len(self.buf):
            raise ShortPayload(f"{what}: need {n} bytes at offset {self.pos}, have {len(self.buf) - self.pos}")
        out = self.buf[self.pos : end]
        self.pos = end
        return out

    def read(self, typ: str, what: str):
        if typ == "u8":
            return self.take(1, what)[0]
        if typ == "bool":
            return self.take(1, what)[0] != 0
        if typ == "u16":
            return int.from_bytes(self.take(2, what), "little")
        if typ == "u32":
            return int.from_bytes(self.take(4, what), "little")
        if typ == "u64":
            return Decimal(int.from_bytes(self.take(8, what), "little"))
        if typ == "i64":
            return int.from_bytes(self.take(8, what), "little", signed=True)
        if typ == "address":
            return b58encode(self.take(32, what))
        if typ == "bytes":
            n = int.from_bytes(self.take(4, what), "little")
            return self.take(n, what)
        if typ == "string":
            n = int.from_bytes(self.take(4, what), "little")
            return self.take(n, what).decode("utf-8", "replace")
        if typ.startswith("vec<") and typ.endswith(">"):
            inner = typ[4:-1]
            n = int.from_bytes(self.take(4, what), "little")
            # Every item takes at least one byte, so a count larger than the
            # bytes left is short without reading item by item.
            if n > len(self.buf) - self.pos:
                raise ShortPayload(f"{what}: {n} items announced, {len(self.buf) - self.pos} bytes left")
            return [self.read(inner, what) for _ in range(n)]
        raise ValueError(f"unknown field type {typ!r}")


def read_layout(buf: bytes, layout: Layout, pos: int = 0) -> dict:
    """Read every field of ``layout`` from ``buf`` starting at ``pos``."""
    reader = Reader(buf, pos)
    return {name: reader.read(typ, name) for name, typ in layout}


def spark_type(typ: str) -> T.DataType:
    """Spark type of a decoded field."""
    if typ in ("u8", "u16"):
        return T.IntegerType()
    if typ == "u32":
        return T.LongType()
    if typ == "u64":
        return T.DecimalType(20, 0)
    if typ == "i64":
        return T.LongType()
    if typ == "bool":
        return T.BooleanType()
    if typ in ("string", "address"):
        return T.StringType()
    if typ == "bytes":
        return T.BinaryType()
    if typ.startswith("vec<") and typ.endswith(">"):
        return T.ArrayType(spark_type(typ[4:-1]))
    raise ValueError(f"unknown field type {typ!r}")


def arrow_type(typ: str) -> pa.DataType:
    """Arrow type matching :func:`spark_type`."""
    if typ in ("u8", "u16"):
        return pa.int32()
    if typ in ("u32", "i64"):
        return pa.int64()
    if typ == "u64":
        return pa.decimal128(20, 0)
    if typ == "bool":
        return pa.bool_()
    if typ in ("string", "address"):
        return pa.string()
    if typ == "bytes":
        return pa.binary()
    if typ.startswith("vec<") and typ.endswith(">"):
        return pa.list_(arrow_type(typ[4:-1]))
    raise ValueError(f"unknown field type {typ!r}")


def merge_fields(layouts: Sequence[Layout]) -> list[tuple[str, str]]:
    """Union of the fields of several layouts, in first-seen order.

    A field name used by two layouts must have the same type in both, so
    that one output column can carry it.
    """
    seen: dict[str, str] = {}
    for layout in layouts:
        for name, typ in layout:
            if name in seen and seen[name] != typ:
                raise ValueError(f"field {name!r} is {seen[name]} in one layout and {typ} in another")
            seen.setdefault(name, typ)
    return list(seen.items())


def columns_to_struct(fields: Sequence[tuple[str, str]], columns: dict[str, list], extra: dict[str, pa.Array]) -> pa.StructArray:
    """Build the Arrow struct returned by a decoding UDF."""
    arrays = [pa.array(columns[name], type=arrow_type(typ)) for name, typ in fields]
    names = [name for name, _ in fields]
    for name, arr in extra.items():
        arrays.append(arr)
        names.append(name)
    return pa.StructArray.from_arrays(arrays, names=names)
