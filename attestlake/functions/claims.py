"""Claim bytes -> stored text, and the textual checks reports make on it.

An attestation's claim is arbitrary bytes. It is stored as its UTF-8 text
when that text is one strict JSON value (any kind: object, array, string,
number, true/false/null; surrounding JSON white space allowed; duplicate
object keys allowed; NaN and Infinity rejected), else as lower-case hex.
Empty bytes store as ''. Invalid UTF-8 sequences become U+FFFD before the
JSON test. Spark's JSON functions are not strict enough for this test
(they accept trailing garbage), so it runs as an Arrow UDF.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attestlake.functions.base58 import in_parts


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# A mark, a string, or a number or name, after white space.
_TOKEN = re.compile(
    r'[ \t\n\r]*(?:([\[\]{}:,])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null))"
)


def _is_nested_json(text: str) -> bool:
    """The same test with a list of open brackets in place of recursion."""
    at, opened, expected = 0, [], "value"
    while token := _TOKEN.match(text, at):
        at, mark, string = token.end(), token[1], token[2]
        if expected in ("value", "value or end") and mark in ("[", "{"):
            opened.append("]" if mark == "[" else "}")
            expected = "value or end" if mark == "[" else "key or end"
            continue
        if expected in ("key", "key or end") and string:
            expected = ":"
            continue
        if expected == ":" and mark == ":":
            expected = "value"
            continue
        if expected == "next" and mark == ",":
            expected = "value" if opened[-1] == "]" else "key"
            continue
        if expected in ("next", "value or end", "key or end") and mark == opened[-1]:
            opened.pop()
        elif mark or expected not in ("value", "value or end"):
            return False
        expected = "next" if opened else "nothing"
    return expected == "nothing" and not text[at:].strip(" \t\n\r")


def is_strict_json(text: str) -> bool:
    """True when ``text`` is exactly one JSON value, white space aside.

    Numbers may have any length, and values any depth.
    """
    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except RecursionError:
        return _is_nested_json(text)
    except ValueError:
        return False
    return True


def normalize_claim(raw: bytes) -> str:
    """Stored form of one claim: its text if that is JSON, else hex."""
    if not raw:
        return ""
    text = raw.decode("utf-8", "replace")
    return text if is_strict_json(text) else raw.hex()


def _normalize(raw: pa.Array) -> pa.Array:
    return pa.array([None if b is None else normalize_claim(b) for b in raw.to_pylist()], type=pa.string())


@F.arrow_udf(T.StringType())
def _normalize_claims(raw: pa.Array) -> pa.Array:
    return in_parts(_normalize, raw)


def normalize_claims(col: Column | str) -> Column:
    """Column of claim bytes -> stored claim text (see module docstring)."""
    return _normalize_claims(F.col(col) if isinstance(col, str) else col)


def object_keys(claim: str | None) -> list[str] | None:
    """Distinct top-level keys of a stored claim; None if it is no JSON object.

    Escapes are resolved; half of a surrogate pair becomes U+FFFD.
    """
    if claim is None or not claim.lstrip(" \t\n\r").startswith("{"):
        return None
    try:
        keys = list(json.loads(claim, parse_int=str, parse_float=str))
    except RecursionError:
        keys = _outer_keys(claim)
    return list(dict.fromkeys(k.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace") for k in keys))


def _outer_keys(claim: str) -> list[str]:
    """The same keys, found without recursion."""
    keys, at, depth, before = [], 0, 0, None
    while token := _TOKEN.match(claim, at):
        at, mark, string = token.end(), token[1], token[2]
        if string and depth == 1 and before in ("{", ","):
            keys.append(json.loads(string))
        depth += (mark in ("{", "[")) - (mark in ("}", "]"))
        before = mark
    return keys


@F.arrow_udf(T.ArrayType(T.StringType()))
def _claim_keys(claims: pa.Array) -> pa.Array:
    return pa.array([object_keys(c) for c in claims.to_pylist()], type=pa.list_(pa.string()))


def claim_keys(col: Column | str) -> Column:
    """Column of stored claims -> their top-level keys, NULL if no JSON object."""
    return _claim_keys.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def utf8_prefix(col: Column | str, n_bytes: int) -> Column:
    """First ``n_bytes`` bytes of a string's UTF-8 form, as text.

    A character cut by the limit becomes U+FFFD, as when a byte-counting
    store hands back a truncated value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(F.substring(F.encode(c, "UTF-8"), 1, n_bytes).cast("string"))


def byte_length(col: Column | str) -> Column:
    """UTF-8 byte length of a string, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c).cast("long")


def looks_like_json(col: Column | str) -> Column:
    """Textual label test: the stored claim starts with '{' (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith("{")


def looks_like_hex(col: Column | str) -> Column:
    """Non-empty, even length and only hex digits of either case.

    ``\\z`` anchors at the true end: Java's ``$`` would also match before a
    final newline.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9a-fA-F]+\z") & (F.length(c) % 2 == 0)


def data_format(col: Column | str) -> Column:
    """'JSON', 'HEX' or 'TEXT' label of a stored claim."""
    return (
        F.when(looks_like_json(col), F.lit("JSON"))
        .when(looks_like_hex(col), F.lit("HEX"))
        .otherwise(F.lit("TEXT"))
    )
