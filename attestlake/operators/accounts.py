"""Decode account reads and logged events of the attestation program.

Account bodies carry no discriminator; the requested account type picks the
layout. Closed accounts (empty data, foreign owner) and bodies cut short
give no row; padding after the layout is ignored. Logged events are
``0x``-prefixed hex messages; the hex check and conversion run in Spark,
the body is read by the same Borsh reader as instructions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.functions.borsh import Layout
from attestlake.layouts import ATTESTATION_ACCOUNT, CLOSE_ATTESTATION_EVENT, CREDENTIAL_ACCOUNT, SCHEMA_ACCOUNT
from attestlake.operators.decode import decode_struct

ACCOUNT_LAYOUTS: dict[str, Layout] = {
    "credential": CREDENTIAL_ACCOUNT,
    "schema": SCHEMA_ACCOUNT,
    "attestation": ATTESTATION_ACCOUNT,
}


def decode_account_snapshots(snapshots: DataFrame, account_type: str, program_id: str) -> DataFrame:
    """Account reads of one type owned by the program, decoded.

    One row per (snapshot_slot, address): the landed table promises that
    rows equal in those keys are copies, so they are de-duplicated before
    the decode.
    """
    layout = ACCOUNT_LAYOUTS[account_type]
    rows = (
        snapshots.where((F.col("account_type") == F.lit(account_type)) & (F.col("owner") == F.lit(program_id)))
        .select("snapshot_slot", "address", "data")
        # Reads equal in (snapshot_slot, address) are identical copies: a
        # whole-row distinct keeps one with a hash aggregate.
        .distinct()
    )
    decoded = rows.select("snapshot_slot", "address", decode_struct("data", layout).alias("body"))
    return decoded.where(F.col("body").isNotNull()).select(
        "snapshot_slot", "address", *[F.col(f"body.{name}").alias(name) for name, _ in layout]
    )


def credential_accounts(snapshots: DataFrame, program_id: str) -> DataFrame:
    return decode_account_snapshots(snapshots, "credential", program_id)


def schema_accounts(snapshots: DataFrame, program_id: str) -> DataFrame:
    return decode_account_snapshots(snapshots, "schema", program_id)


def attestation_accounts(snapshots: DataFrame, program_id: str) -> DataFrame:
    return decode_account_snapshots(snapshots, "attestation", program_id)


def decode_event_logs(logs: DataFrame, program_id: str, layout: Layout = CLOSE_ATTESTATION_EVENT) -> DataFrame:
    """Program-data log messages decoded as close-attestation events; see
    :func:`event_logs`."""
    return event_logs(logs, program_id, layout).drop("instruction_address")


def event_logs(logs: DataFrame, program_id: str, layout: Layout = CLOSE_ATTESTATION_EVENT) -> DataFrame:
    """Program-data log messages decoded as close-attestation events.

    Messages must be ``0x``/``0X`` and an even number of hex digits; others,
    and bodies too short for the layout, give no row. Copies of a message
    (same block, transaction and log index) give one row.
    """
    hex_ok = F.col("message").rlike(r"^0[xX]([0-9a-fA-F]{2})*\z")
    rows = (
        logs.where((F.col("program_id") == F.lit(program_id)) & (F.col("kind") == F.lit("data")))
        .select("block_number", "transaction_index", "log_index", "instruction_address", "message")
        # Copies of a redelivered block's messages are identical rows.
        .distinct()
        .where(hex_ok)
        .select(
            "block_number",
            "transaction_index",
            "log_index",
            "instruction_address",
            F.unhex(F.expr("substring(message, 3)")).alias("raw"),
        )
    )
    decoded = rows.select(
        "block_number", "transaction_index", "log_index", "instruction_address",
        decode_struct("raw", layout).alias("body"),
    )
    return decoded.where(F.col("body").isNotNull()).select(
        "block_number",
        "transaction_index",
        "log_index",
        "instruction_address",
        F.col("body.discriminator").alias("discriminator"),
        F.col("body.schema").alias("schema_pda"),
        F.col("body.attestation_data").alias("attestation_data"),
    )
