"""Generic layout-driven decoding of instructions, accounts and events.

``decode_by_layout`` decodes a DataFrame of instructions of any program
given its instruction layouts: it matches the discriminator, reads the
argument fields and names the accounts. ``decode_struct`` reads one Borsh
struct from a binary column (account bodies, event bodies). Both run one
Arrow UDF per batch on the executors and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attestlake.functions.base58 import in_parts
from attestlake.functions.borsh import (
    Layout,
    ShortPayload,
    arrow_type,
    columns_to_struct,
    merge_fields,
    read_layout,
    spark_type,
)
from attestlake.layouts import InstructionLayout


def _struct_type(fields: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, spark_type(typ), True) for name, typ in fields])


def payload_decoder(layouts: Sequence[InstructionLayout]):
    """Arrow UDF: payload bytes -> struct<instruction, args, error>.

    ``instruction`` is the name of the layout whose discriminator prefixes
    the payload (NULL if none does), ``args`` holds the decoded fields of
    all layouts (NULL where a layout lacks the field) and ``error`` says why
    a matched payload could not be read.
    """
    fields = merge_fields([layout.args for layout in layouts])
    by_disc = {layout.discriminator: layout for layout in layouts}
    if len(by_disc) != len(layouts):
        raise ValueError("two layouts share a discriminator")
    lengths = sorted({len(d) for d in by_disc}, reverse=True)
    args_type = _struct_type(fields)
    return_type = T.StructType(
        [
            T.StructField("instruction", T.StringType()),
            T.StructField("args", args_type),
            T.StructField("error", T.StringType()),
        ]
    )
    args_arrow = pa.struct([pa.field(name, arrow_type(typ)) for name, typ in fields])

    def decode_part(payload: pa.Array) -> pa.Array:
        names, errors = [], []
        columns: dict[str, list] = {name: [] for name, _ in fields}
        for buf in payload.to_pylist():
            layout = None
            if buf is not None:
                for n in lengths:
                    layout = by_disc.get(buf[:n]) if len(buf) >= n else None
                    if layout is not None:
                        break
            values: dict = {}
            error = None
            if layout is not None:
                try:
                    values = read_layout(buf, layout.args, len(layout.discriminator))
                except ShortPayload:
                    error = f"truncated {layout.name} payload"
            names.append(None if layout is None else layout.name)
            errors.append(error)
            for name, _ in fields:
                columns[name].append(values.get(name))
        args = columns_to_struct(fields, columns, {}) if fields else pa.array([{}] * len(names), type=args_arrow)
        return pa.StructArray.from_arrays(
            [pa.array(names, type=pa.string()), args, pa.array(errors, type=pa.string())],
            names=["instruction", "args", "error"],
        )

    @F.arrow_udf(return_type)
    def decode(payload: pa.Array) -> pa.Array:
        return in_parts(decode_part, payload)

    # Evaluated once a row, whatever filters and columns read the result.
    return decode.asNondeterministic()


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_accounts(layouts: Sequence[InstructionLayout], name_col: str, accounts_col: str) -> Column:
    """map<name, address> of the matched layout's accounts; '' past the list.

    Written as one SQL expression, so it is planned with a single call.
    """
    branches = []
    for layout in layouts:
        if not layout.accounts:
            continue
        pairs = ", ".join(
            f"{_sql_text(a)}, coalesce(get(`{accounts_col}`, {i}), '')" for i, a in enumerate(layout.accounts)
        )
        branches.append(f"WHEN {_sql_text(layout.name)} THEN map({pairs})")
    if not branches:
        return F.lit(None).cast("map<string,string>")
    return F.expr(f"CASE {name_col} {' '.join(branches)} END")


def decode_by_layout(
    df: DataFrame,
    layouts: Sequence[InstructionLayout],
    payload: str = "payload",
    accounts: str = "accounts",
    name_accounts: bool = True,
) -> DataFrame:
    """Decode instructions of any program with its layouts.

    Adds ``instruction_name`` (layout matched by discriminator, NULL when
    none matches), ``args`` (struct of all layouts' fields),
    ``named_accounts`` (map from account name to address, '' when the list
    is short) and ``decode_error`` (NULL unless the matched payload is too
    short). Trailing bytes are ignored. Rows are never dropped.
    """
    decoder = payload_decoder(layouts)
    decoded = df.withColumn("__decoded", decoder(F.col(payload)))
    name = F.col("__decoded.instruction")
    extra = [named_accounts(layouts, "__decoded.instruction", accounts).alias("named_accounts")] if name_accounts else []
    return decoded.select(
        *[c for c in df.columns],
        name.alias("instruction_name"),
        F.col("__decoded.args").alias("args"),
        *extra,
        F.col("__decoded.error").alias("decode_error"),
    )


def struct_decoder(layout: Layout, offset: int = 0):
    """Arrow UDF: bytes -> struct of ``layout`` read from ``offset``.

    NULL when the bytes are NULL or too short; trailing bytes are ignored.
    """
    fields = list(layout)
    return_type = _struct_type(fields)

    def decode_part(raw: pa.Array) -> pa.Array:
        columns: dict[str, list] = {name: [] for name, _ in fields}
        valid = []
        for buf in raw.to_pylist():
            values = None
            if buf is not None:
                try:
                    values = read_layout(buf, fields, offset)
                except ShortPayload:
                    values = None
            valid.append(values is not None)
            for name, _ in fields:
                columns[name].append(None if values is None else values[name])
        out = columns_to_struct(fields, columns, {})
        mask = pa.array([not v for v in valid], type=pa.bool_())
        return pa.StructArray.from_arrays(out.flatten(), names=[n for n, _ in fields], mask=mask)

    @F.arrow_udf(return_type)
    def decode(raw: pa.Array) -> pa.Array:
        return in_parts(decode_part, raw)

    # Evaluated once a row, whatever filters and columns read the result.
    return decode.asNondeterministic()


def decode_struct(col: Column | str, layout: Layout, offset: int = 0) -> Column:
    """Column of bytes -> struct decoded by ``layout`` (NULL if too short)."""
    return struct_decoder(layout, offset)(F.col(col) if isinstance(col, str) else col)


def _snake(name: str) -> str:
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


def decode_instruction(
    df: DataFrame,
    layout: InstructionLayout,
    payload: str = "payload",
    accounts: str = "accounts",
) -> DataFrame:
    """Rows of one instruction type, decoded into flat columns.

    Keeps the rows whose payload starts with the layout's discriminator and
    adds one column per named account (snake case, '' past the end of the
    list), one per argument, and ``decode_error`` (NULL unless the payload
    is too short). The other input columns are kept; ``payload`` and
    ``accounts`` are dropped.
    """
    disc = layout.discriminator
    matched = df.where(F.substring(F.col(payload), 1, len(disc)) == F.lit(bytearray(disc)))
    body = decode_struct(F.col(payload), layout.args, len(disc)) if layout.args else None
    keep = [c for c in df.columns if c not in (payload, accounts)]
    cols = [F.col(c) for c in keep]
    cols += [F.coalesce(F.get(F.col(accounts), i), F.lit("")).alias(_snake(a)) for i, a in enumerate(layout.accounts)]
    if body is not None:
        decoded = matched.withColumn("__body", body)
        cols += [F.col(f"__body.{name}").alias(name) for name, _ in layout.args]
        cols.append(
            F.when(F.col("__body").isNull(), F.lit(f"truncated {layout.name} payload")).alias("decode_error")
        )
        return decoded.select(*cols)
    return matched.select(*cols, F.lit(None).cast("string").alias("decode_error"))
