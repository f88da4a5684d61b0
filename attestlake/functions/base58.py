"""Base58 text <-> bytes.

Solana shows instruction data, account addresses and signatures as base58
text. Spark has no base58 function, so decoding runs as one Arrow-batched
UDF per column; the per-value helpers below are plain Python so that the
UDF body stays small and testable.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bitcoin base58 alphabet (no 0, O, I, l), in digit order 0..57.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Byte -> digit value; 255 marks a byte outside the alphabet.
_TABLE = bytes(ALPHABET.index(chr(b)) if chr(b) in ALPHABET else 255 for b in range(256))
# Ten base58 digits fit in an unsigned 64-bit integer, so numpy folds each
# run of ten digits into one chunk value for a whole batch at once.
_CHUNK = 10
_CHUNK_POW = np.array([58 ** (_CHUNK - 1 - j) for j in range(_CHUNK)], dtype=np.uint64)
_CHUNK_BASE = 58**_CHUNK
# Rows with more chunks than this combine them pairwise (fast big-integer
# products) instead of one chunk at a time.
_PAIRWISE_FROM = 32


def _combine(chunks: list[int]) -> int:
    if len(chunks) < _PAIRWISE_FROM:
        num = 0
        for v in chunks:
            num = num * _CHUNK_BASE + v
        return num
    base = _CHUNK_BASE
    while len(chunks) > 1:
        if len(chunks) % 2:
            chunks.insert(0, 0)
        chunks = [chunks[i] * base + chunks[i + 1] for i in range(0, len(chunks), 2)]
        base = base * base
    return chunks[0]


def b58decode_many(texts: list[str | None]) -> list[bytes | None]:
    """Decode a batch of base58 texts; ``None`` for NULL or non-base58 text.

    Each leading ``'1'`` is one leading zero byte; the empty string decodes
    to empty bytes.
    """
    zeros: list[int] = []
    spans: list[tuple[int, int] | None] = []
    parts: list[bytes] = []
    n_chunks = 0
    for text in texts:
        raw = None
        if text is not None:
            try:
                raw = text.encode("ascii")
            except UnicodeEncodeError:
                raw = None
        if raw is None:
            zeros.append(0)
            spans.append(None)
            continue
        body = raw.lstrip(b"1")
        digits = body.translate(_TABLE)
        if b"\xff" in digits:
            zeros.append(0)
            spans.append(None)
            continue
        zeros.append(len(raw) - len(body))
        m = (len(digits) + _CHUNK - 1) // _CHUNK
        parts.append(b"\x00" * (m * _CHUNK - len(digits)) + digits)
        spans.append((n_chunks, n_chunks + m))
        n_chunks += m
    values: list[int] = []
    if n_chunks:
        arr = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, _CHUNK).astype(np.uint64)
        values = (arr @ _CHUNK_POW).tolist()
    out: list[bytes | None] = []
    for z, span in zip(zeros, spans):
        if span is None:
            out.append(None)
            continue
        num = _combine(values[span[0] : span[1]])
        body = num.to_bytes((num.bit_length() + 7) // 8, "big") if num else b""
        out.append(b"\x00" * z + body)
    return out


def b58decode(text: str) -> bytes | None:
    """Decode base58 text; ``None`` if any character is outside the alphabet."""
    return b58decode_many([text])[0]


def b58encode(raw: bytes) -> str:
    """Encode bytes as base58; each leading zero byte becomes ``'1'``."""
    zeros = len(raw) - len(raw.lstrip(b"\x00"))
    num = int.from_bytes(raw, "big")
    digits = []
    while num:
        num, rem = divmod(num, 58)
        digits.append(ALPHABET[rem])
    return "1" * zeros + "".join(reversed(digits))


def in_parts(decode: Callable[[pa.Array], pa.Array], values: pa.Array, size: int = 2**18) -> pa.Array:
    """``decode`` of all values, a few at a time.

    Values take many times their size as Python objects, so only about
    ``size`` bytes of them are objects at once, however large the batch is.
    """
    rows = max(1, len(values) * size // max(values.nbytes, size))
    return pa.concat_arrays([decode(values.slice(at, rows)) for at in range(0, len(values) or 1, rows)])


def _decode(text: pa.Array) -> pa.Array:
    return pa.array(b58decode_many(text.to_pylist()), type=pa.binary())


@F.arrow_udf(T.BinaryType())
def _base58_to_binary(text: pa.Array) -> pa.Array:
    return in_parts(_decode, text)


@F.arrow_udf(T.StringType())
def _binary_to_base58(raw: pa.Array) -> pa.Array:
    return pa.array(
        [None if b is None else b58encode(b) for b in raw.to_pylist()], type=pa.string()
    )


# Marked so that the optimizer neither repeats the call in a filter above it
# nor copies it into every column that reads the result.
_base58_to_binary_once = _base58_to_binary.asNondeterministic()


def base58_decode(col: Column | str) -> Column:
    """Column of base58 text -> binary; NULL when the text is not base58."""
    return _base58_to_binary_once(F.col(col) if isinstance(col, str) else col)


def base58_encode(col: Column | str) -> Column:
    """Column of binary -> base58 text."""
    return _binary_to_base58(F.col(col) if isinstance(col, str) else col)
