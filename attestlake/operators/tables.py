"""Route decoded attestation-program instructions into the five raw tables.

The raw tables are append-only event logs, not current state: change and
close rows leave inherited fields blank. No column is NULL; absent values
are '', 0 or an empty array. Every table starts with the envelope
``slot, timestamp, instruction_type, transaction_hash``.

``decode_sas`` decodes the payloads once; the routing functions are plain
projections of its result, so writing all tables from one persisted
decode costs one pass of the UDF.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.functions.claims import normalize_claims
from attestlake.layouts import SAS_BY_NAME, SAS_INSTRUCTIONS
from attestlake.operators.decode import decode_by_layout

ENVELOPE = ["slot", "timestamp", "instruction_type", "transaction_hash"]
# Where in its block an instruction ran; kept beside the columns of a table.
PLACE = ["position", "transaction_index", "instruction_address"]

CREDENTIAL_TYPES = ("createCredential", "changeAuthorizedSigners")
SCHEMA_TYPES = ("createSchema", "changeSchemaStatus", "changeSchemaDescription", "changeSchemaVersion")
ISSUE_TYPES = ("createAttestation", "createTokenizedAttestation")
CLOSE_TYPES = ("closeAttestation", "closeTokenizedAttestation")
ATTESTATION_TYPES = ISSUE_TYPES + CLOSE_TYPES
TOKENIZATION_TYPES = ("tokenizeSchema",)
EVENT_TYPES = ("emitEvent",)

TABLE_NAMES = ("credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw", "events_raw")


NOT_BASE58 = "data is not base58"


def decode_sas(candidates: DataFrame) -> DataFrame:
    """Decode the program's instructions with its layouts.

    Adds ``args`` and ``decode_error``. The raw ``data`` stays only on rows
    with an error or without a block, so a stored or cached result holds each
    claim once.
    """
    decoded = decode_by_layout(candidates, SAS_INSTRUCTIONS, name_accounts=False)
    error = F.when(F.col("payload").isNull(), F.lit(NOT_BASE58)).otherwise(F.col("decode_error"))
    return (
        decoded.withColumn("decode_error", error)
        .withColumn("data", F.when(F.col("decode_error").isNotNull() | F.col("timestamp").isNull(), F.col("data")))
        .drop("payload", "first_byte", "instruction_name")
    )


def _account(by_type: Mapping[str, str]) -> str:
    """SQL for the address of a named account, chosen per instruction type;
    '' when the type has no such account or the list is too short.

    Expressions are written as SQL text so that each table is planned with
    one call into the JVM instead of one per sub-expression.
    """
    branches = " ".join(
        f"WHEN '{itype}' THEN coalesce(get(accounts, {SAS_BY_NAME[itype].position(account)}), '')"
        for itype, account in by_type.items()
    )
    return f"CASE instruction_type {branches} ELSE '' END"


def _arg(name: str, default: str, types: tuple[str, ...] | None = None) -> str:
    """SQL for a decoded argument, defaulted; only for ``types`` when given."""
    if types is None:
        return f"coalesce(args.{name}, {default})"
    listed = ", ".join(f"'{t}'" for t in types)
    return f"CASE WHEN instruction_type IN ({listed}) THEN coalesce(args.{name}, {default}) ELSE {default} END"


def _decoded(decoded: DataFrame, types: tuple[str, ...]) -> DataFrame:
    listed = ", ".join(f"'{t}'" for t in types)
    return decoded.where(f"instruction_type IN ({listed}) AND decode_error IS NULL")


_EMPTY_STRINGS = "CAST(array() AS array<string>)"


def credentials_raw(decoded: DataFrame) -> DataFrame:
    """createCredential and changeAuthorizedSigners rows."""
    return _decoded(decoded, CREDENTIAL_TYPES).selectExpr(
        *ENVELOPE,
        *PLACE,
        _account({"createCredential": "credential", "changeAuthorizedSigners": "credential"}) + " AS credential_pda",
        _account({"createCredential": "authority", "changeAuthorizedSigners": "authority"}) + " AS authority",
        _arg("name", "''", ("createCredential",)) + " AS name",
        _arg("signers", _EMPTY_STRINGS) + " AS signers",
        _EMPTY_STRINGS + " AS previous_signers",
    )


def schemas_raw(decoded: DataFrame) -> DataFrame:
    """createSchema, changeSchemaStatus, changeSchemaDescription and
    changeSchemaVersion rows; a version row's schema is the new one."""
    schema_account = {
        "createSchema": "schema",
        "changeSchemaStatus": "schema",
        "changeSchemaDescription": "schema",
        "changeSchemaVersion": "newSchema",
    }
    return _decoded(decoded, SCHEMA_TYPES).selectExpr(
        *ENVELOPE,
        *PLACE,
        _account(schema_account) + " AS schema_pda",
        _account({t: "credential" for t in SCHEMA_TYPES}) + " AS credential_pda",
        _account({t: "authority" for t in SCHEMA_TYPES}) + " AS authority",
        _arg("name", "''", ("createSchema",)) + " AS name",
        _arg("description", "''") + " AS description",
        "'' AS previous_description",
        "coalesce(lower(hex(args.layout)), '') AS layout_buffer",
        _arg("field_names", _EMPTY_STRINGS) + " AS field_names",
        "CASE WHEN instruction_type = 'changeSchemaStatus' THEN CAST(args.is_paused AS INT) ELSE 0 END AS is_paused",
        "0 AS previous_status",
        _account({"changeSchemaVersion": "existingSchema"}) + " AS existing_schema_pda",
        _account({"changeSchemaVersion": "newSchema"}) + " AS new_schema_pda",
    )


def attestations_raw(decoded: DataFrame) -> DataFrame:
    """Issue and close rows, regular or tokenized; the claim is stored as
    JSON text when it is strict JSON, else as lower-case hex."""
    tokenized = ("createTokenizedAttestation",)
    rows = _decoded(decoded, ATTESTATION_TYPES).withColumn("__claim", normalize_claims(F.col("args.data")))
    return rows.selectExpr(
        *ENVELOPE,
        *PLACE,
        _account({t: "attestation" for t in ATTESTATION_TYPES}) + " AS attestation_pda",
        _account({t: "credential" for t in ATTESTATION_TYPES}) + " AS credential_pda",
        _account({t: "schema" for t in ISSUE_TYPES}) + " AS schema_pda",
        _account({t: "authority" for t in ATTESTATION_TYPES}) + " AS authority",
        _arg("nonce", "''") + " AS nonce",
        "coalesce(__claim, '') AS claim_data",
        _arg("expiry", "CAST(0 AS BIGINT)") + " AS expiry",
        "CAST(instruction_type IN ('createTokenizedAttestation', 'closeTokenizedAttestation') AS INT) AS is_tokenized",
        _arg("name", "''", tokenized) + " AS token_name",
        _arg("uri", "''") + " AS token_uri",
        _arg("symbol", "''") + " AS token_symbol",
        _arg("mint_account_space", "0") + " AS mint_account_space",
        _account({"createTokenizedAttestation": "attestationMint", "closeTokenizedAttestation": "attestationMint"})
        + " AS attestation_mint",
        _account({"createTokenizedAttestation": "schemaMint"}) + " AS schema_mint",
        _account({"createTokenizedAttestation": "recipient"}) + " AS recipient",
        _account({"createTokenizedAttestation": "recipientTokenAccount"}) + " AS recipient_token_account",
    )


def tokenization_raw(decoded: DataFrame) -> DataFrame:
    """tokenizeSchema rows with the exact unsigned maximum size."""
    return _decoded(decoded, TOKENIZATION_TYPES).selectExpr(
        *ENVELOPE,
        *PLACE,
        _account({"tokenizeSchema": "schema"}) + " AS schema_pda",
        _account({"tokenizeSchema": "credential"}) + " AS credential_pda",
        _account({"tokenizeSchema": "authority"}) + " AS authority",
        _account({"tokenizeSchema": "mint"}) + " AS mint_pda",
        "CAST(args.max_size AS DECIMAL(20,0)) AS max_size",
        _account({"tokenizeSchema": "sasPda"}) + " AS sas_pda",
    )


def events_raw(decoded: DataFrame) -> DataFrame:
    """emitEvent rows; the event bytes are not stored."""
    return _decoded(decoded, EVENT_TYPES).selectExpr(
        *ENVELOPE,
        *PLACE,
        _account({"emitEvent": "eventAuthority"}) + " AS event_authority",
        "'' AS event_data",
    )


def decode_rejects(decoded: DataFrame) -> DataFrame:
    """Instructions that could not be decoded, with their raw data.

    Data that is not base58 (type '') and listed types whose payload runs
    out of bytes. Unlisted or empty data is neither decoded nor rejected.
    """
    known = F.col("decode_error") != F.lit(NOT_BASE58)
    return decoded.where(F.col("decode_error").isNotNull()).select(
        *ENVELOPE[:2],
        F.when(known, F.col("instruction_type")).otherwise(F.lit("")).alias("instruction_type"),
        "transaction_hash",
        *PLACE,
        "data",
        F.col("decode_error").alias("reason"),
    )


TYPES = {
    "credentials_raw": CREDENTIAL_TYPES,
    "schemas_raw": SCHEMA_TYPES,
    "attestations_raw": ATTESTATION_TYPES,
    "tokenization_raw": TOKENIZATION_TYPES,
    "events_raw": EVENT_TYPES,
}
# What the rows of all tables have in common; '' where a table has no such address.
COMMON = ["slot", "timestamp", "instruction_type", "credential_pda", "schema_pda", "authority", "attestation_pda"]


def common_rows(decoded: DataFrame) -> DataFrame:
    """The rows of all five tables with their ``table_name`` and common columns, in one pass."""
    table = " ".join(f"WHEN instruction_type IN ({', '.join(repr(t) for t in types)}) THEN '{name}'" for name, types in TYPES.items())

    core = ("credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw")
    schema_of = {t: "schema" for t in (*SCHEMA_TYPES, *ISSUE_TYPES, *TOKENIZATION_TYPES)} | {"changeSchemaVersion": "newSchema"}
    return _decoded(decoded, tuple(t for types in TYPES.values() for t in types)).selectExpr(
        f"CASE {table} END AS table_name",
        *COMMON[:3],
        _account({t: "credential" for name in core for t in TYPES[name]}) + " AS credential_pda",
        _account(schema_of) + " AS schema_pda",
        _account({t: "authority" for name in core for t in TYPES[name]}) + " AS authority",
        _account({t: "attestation" for t in ATTESTATION_TYPES}) + " AS attestation_pda",
    )


class RawTables:
    """The five raw event tables, each built on first use so that a report
    reading two of them does not plan the other three.

    The properties give a table's own columns; :meth:`placed` adds the place
    of each row's instruction in its block, for jobs that need chain order.
    """

    _BUILDERS = {
        "credentials_raw": credentials_raw,
        "schemas_raw": schemas_raw,
        "attestations_raw": attestations_raw,
        "tokenization_raw": tokenization_raw,
        "events_raw": events_raw,
    }

    def __init__(self, factories: dict):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def common_rows(self) -> DataFrame:
        """The rows of all tables with ``table_name`` and :data:`COMMON` columns.

        Tables that are decoded from the feed are read in one pass.
        """
        if "common_rows" in self._factories:
            return self._get("common_rows")
        parts = []
        for name in TABLE_NAMES:
            df = self._get(name)
            held = [F.col(c) if c in df.columns else F.lit("").alias(c) for c in COMMON]
            parts.append(df.select(F.lit(name).alias("table_name"), *held))
        return reduce(DataFrame.union, parts)

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def placed(self, name: str) -> DataFrame:
        """A table with ``position``, ``transaction_index`` and ``instruction_address``."""
        return self._get(name)

    @property
    def credentials(self) -> DataFrame:
        return self._get("credentials_raw").drop(*PLACE)

    @property
    def schemas(self) -> DataFrame:
        return self._get("schemas_raw").drop(*PLACE)

    @property
    def attestations(self) -> DataFrame:
        return self._get("attestations_raw").drop(*PLACE)

    @property
    def tokenization(self) -> DataFrame:
        return self._get("tokenization_raw").drop(*PLACE)

    @property
    def events(self) -> DataFrame:
        return self._get("events_raw").drop(*PLACE)

    @staticmethod
    def from_decoded(decoded: DataFrame) -> RawTables:
        factories = {name: (lambda b=b: b(decoded)) for name, b in RawTables._BUILDERS.items()}
        return RawTables(factories | {"common_rows": lambda: common_rows(decoded)})

    @staticmethod
    def from_candidates(candidates: DataFrame) -> RawTables:
        """Tables that each decode only the instructions that they hold."""

        def build(name: str, builder) -> DataFrame:
            return builder(decode_sas(candidates.where(F.col("instruction_type").isin(*TYPES[name]))))

        factories = {name: (lambda name=name, b=b: build(name, b)) for name, b in RawTables._BUILDERS.items()}
        return RawTables(factories | {"common_rows": lambda: common_rows(decode_sas(candidates))})

    @staticmethod
    def of(credentials: DataFrame, schemas: DataFrame, attestations: DataFrame, tokenization: DataFrame,
           events: DataFrame) -> RawTables:
        frames = dict(zip(TABLE_NAMES, (credentials, schemas, attestations, tokenization, events)))
        return RawTables({name: (lambda df=df: df) for name, df in frames.items()})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(name).drop(*PLACE) for name in TABLE_NAMES}

    def map(self, fn) -> RawTables:
        """Apply ``fn`` to each table, lazily."""
        return RawTables({name: (lambda name=name: fn(self._get(name))) for name in TABLE_NAMES})


def current_credential_signers(decoded: DataFrame) -> DataFrame:
    """Latest authorised signer set of every credential.

    createCredential sets the signers and changeAuthorizedSigners replaces
    them; the latest event in chain order (slot, then transaction index,
    then instruction address) wins. One row per credential with that
    event's signers and authority, when and by which kind of event it was
    set, and how many signer events the credential has had. An aggregate
    per credential, so no credential's history is gathered in one place.
    """
    events = _decoded(decoded, CREDENTIAL_TYPES).selectExpr(
        _account({"createCredential": "credential", "changeAuthorizedSigners": "credential"}) + " AS credential_pda",
        _account({"createCredential": "authority", "changeAuthorizedSigners": "authority"}) + " AS authority",
        _arg("signers", _EMPTY_STRINGS) + " AS signers",
        "instruction_type",
        "slot",
        "timestamp",
        "transaction_index",
        "instruction_address",
    )
    latest = events.groupBy("credential_pda").agg(
        F.max_by(
            F.struct("signers", "authority", "instruction_type", "slot", "timestamp"),
            F.struct("slot", "transaction_index", "instruction_address"),
        ).alias("last"),
        F.count(F.lit(1)).alias("signer_events"),
    )
    return latest.select(
        "credential_pda",
        F.col("last.authority").alias("authority"),
        F.col("last.signers").alias("signers"),
        F.col("last.instruction_type").alias("set_by"),
        F.col("last.slot").alias("set_at_slot"),
        F.col("last.timestamp").alias("set_at"),
        F.col("signer_events").cast("long").alias("signer_events"),
    )
