"""Current state and audits, put together from the raw event tables.

Events are ordered by slot, then by position in the block, never by time:
blocks share timestamps. All jobs read the raw tables with the place of each
instruction (:meth:`~attestlake.operators.tables.RawTables.placed`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attestlake.functions.claims import claim_keys, normalize_claims
from attestlake.functions.structure import value_paths
from attestlake.functions.time import SECONDS_PER_DAY, as_epoch_seconds, unix_day
from attestlake.operators.accounts import attestation_accounts, event_logs
from attestlake.operators.history import last_event_before
from attestlake.operators.tables import CLOSE_TYPES, ISSUE_TYPES, RawTables
from attestlake.sources.scratch import materialise

DEFINING_TYPES = ("createSchema", "changeSchemaVersion")


def _last(value: Column | str, *types: str) -> Column:
    """The value of a group's last row of the given types, NULL if it has none."""
    return F.max_by(value, F.when(F.col("instruction_type").isin(*types), F.struct("slot", "position")))


def _issues(t: RawTables) -> DataFrame:
    return t.placed("attestations_raw").where(F.col("instruction_type").isin(*ISSUE_TYPES))


def schema_registry(t: RawTables) -> DataFrame:
    """One row per schema with its current definition.

    A schema made as a new version has no name of its own: it takes that of
    the schema it replaced, over any number of versions. Versions that replace
    each other in a circle have none.
    """
    rows = t.placed("schemas_raw").where("schema_pda != ''")
    schemas = materialise(
        rows.groupBy("schema_pda")
        .agg(
            _last(F.struct("credential_pda", "field_names"), *DEFINING_TYPES).alias("definition"),
            _last("name", "createSchema").alias("name"),
            _last("description", "createSchema", "changeSchemaDescription").alias("description"),
            _last("is_paused", *DEFINING_TYPES, "changeSchemaStatus").alias("is_paused"),
            _last("existing_schema_pda", "changeSchemaVersion").alias("replaced"),
        )
        .where("definition IS NOT NULL")
    )
    successors = (
        t.placed("schemas_raw")
        .where("instruction_type = 'changeSchemaVersion'")
        .groupBy(F.col("existing_schema_pda").alias("schema_pda"))
        .agg(_last("new_schema_pda", "changeSchemaVersion").alias("replaced_by"))
    )
    return (
        schemas.drop("name")
        .join(_names(schemas), "schema_pda")
        .join(successors, "schema_pda", "left")
        .select(
            "schema_pda", "definition.credential_pda", "name", "description", "definition.field_names", "is_paused",
            "replaced_by",
        )
    )


def _names(schemas: DataFrame) -> DataFrame:
    """Name of every schema, its own or that of the nearest named one it replaced.

    Each step doubles the number of versions looked back, so a chain of a
    thousand versions takes ten joins.
    """
    names = schemas.select("schema_pda", "name", F.when(F.col("name").isNull(), F.col("replaced")).alias("replaced"))
    unnamed = names.where("replaced IS NOT NULL").count()
    reach = 1
    # A chain longer than the number of unnamed schemas runs in a circle.
    while reach <= unnamed:
        older = names.select(
            F.col("schema_pda").alias("replaced"), F.col("name").alias("older_name"), F.col("replaced").alias("older")
        )
        names = materialise(
            names.join(older, "replaced", "left").select(
                "schema_pda", F.coalesce("name", "older_name").alias("name"), F.col("older").alias("replaced")
            )
        )
        reach *= 2
    return names.select("schema_pda", "name")


def attestation_registry(t: RawTables, as_of) -> DataFrame:
    """One row per attestation: active, expired or closed at ``as_of``.

    The columns of an attestation are those of its last issue, also when it
    was closed since; they are NULL if only a close was seen. A negative
    expiry has no status.
    """
    now = F.lit(as_epoch_seconds(as_of))
    rows = t.placed("attestations_raw").where((F.col("timestamp") <= F.timestamp_seconds(now)) & (F.col("attestation_pda") != ""))
    return rows.groupBy("attestation_pda").agg(*_last_events()).select("attestation_pda", *_state(now))


ISSUE_COLUMNS = ("schema_pda", "credential_pda", "authority", "recipient", "expiry", "is_tokenized")


def _last_events() -> list[Column]:
    """The last ``event`` of a group and its last ``issue``."""
    return [
        _last(F.struct("instruction_type", "timestamp"), *ISSUE_TYPES, *CLOSE_TYPES).alias("event"),
        _last(F.struct(*ISSUE_COLUMNS, F.col("timestamp").alias("issued_at")), *ISSUE_TYPES).alias("issue"),
    ]


def _state(now: Column) -> list[Column]:
    """The registry's columns at ``now``, from the last event and the last issue before."""
    closed = F.col("event.instruction_type").isin(*CLOSE_TYPES)
    expiry = F.col("issue.expiry")
    status = (
        F.when(closed, "closed")
        .when((expiry == 0) | (expiry > now), "active")
        .when(expiry > 0, "expired")
    )
    issue = [F.col(f"issue.{c}").alias(c) for c in (*ISSUE_COLUMNS, "issued_at")]
    return [status.alias("status"), *issue, F.when(closed, F.col("event.timestamp")).alias("closed_at")]


def registry_changes(t: RawTables, touched: DataFrame | None = None) -> DataFrame:
    """Per UTC date, the attestations whose registry row at its end differs from the day before.

    Applied in order, each row replacing the attestation's earlier one, they give
    :func:`attestation_registry` at the end of any date. An attestation changes on
    dates with events of its own and on that of its expiry; no others are looked at.

    To keep a stored copy current, pass the ``attestation_pda`` of all rows that
    arrived since as ``touched``. The result then has all changes of these
    attestations, also on earlier dates, and replaces what is stored of them.
    Others only change by expiring after the last date that was known.
    """
    rows = t.placed("attestations_raw")
    last_day = rows.agg(F.max(unix_day("timestamp"))).scalar()
    if touched is not None:
        rows = rows.join(touched.select("attestation_pda").distinct(), "attestation_pda", "left_semi")
    # An attestation has one row for each date at most, however many events.
    days = (
        rows.where("attestation_pda != ''")
        .groupBy("attestation_pda", unix_day("timestamp").cast("long").alias("day"))
        .agg(*_last_events())
    )
    by_day = Window.partitionBy("attestation_pda").orderBy("day")
    known = days.withColumns({"issue": F.last("issue", ignorenulls=True).over(by_day), "next_day": F.lead("day").over(by_day)})
    expires = F.floor(F.col("issue.expiry") / SECONDS_PER_DAY)
    runs_out = (
        F.col("event.instruction_type").isin(*ISSUE_TYPES) & (F.col("issue.expiry") > 0) & (expires > F.col("day"))
        & (F.col("next_day").isNull() | (expires < F.col("next_day")))
    )
    dates = F.array_compact(F.array("day", F.when(runs_out, expires)))
    states = (
        known.withColumn("day", F.explode(dates))
        .where(F.col("day") <= last_day)
        .select("attestation_pda", "day", F.struct(*_state((F.col("day") + 1) * SECONDS_PER_DAY - 1)).alias("now"))
    )
    changes = states.withColumn("before", F.lag("now").over(by_day)).where("before IS NULL OR NOT (now <=> before)")
    return changes.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("change_date"), "attestation_pda",
        F.col("before").isNull().alias("is_new"), F.col("before.status").alias("previous_status"), "now.*",
    )


def signer_audit(t: RawTables) -> DataFrame:
    """Per credential and authority: attestations issued while the credential's
    signer list held that authority, while it didn't, and before any list."""
    issues = _issues(t).where("credential_pda != ''").select(
        "credential_pda", "authority", "timestamp", "slot", "position"
    )
    lists = t.placed("credentials_raw").select(
        "credential_pda", "slot", "position", F.struct("signers").alias("in_force")
    )
    listed = F.array_contains("in_force.signers", F.col("authority"))
    return (
        last_event_before(issues, lists, "credential_pda", "in_force")
        .groupBy("credential_pda", "authority")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.count_if(listed).alias("authorized"),
            F.count_if(~listed).alias("unauthorized"),
            F.count_if(F.col("in_force").isNull()).alias("unknown"),
            F.max(F.when(~listed, F.col("timestamp"))).alias("last_unauthorized"),
        )
    )


def claim_field_coverage(t: RawTables) -> DataFrame:
    """Per schema and field: how many claims carry the field, and whether the
    schema's current definition declares it."""
    keys = _issues(t).where("schema_pda != ''").select("schema_pda", claim_keys("claim_data").alias("keys"))
    # The NULL added to the keys of a claim counts the claim itself.
    counts = materialise(
        keys.where("keys IS NOT NULL")
        .select("schema_pda", F.explode(F.concat("keys", F.array(F.lit(None).cast("string")))).alias("field_name"))
        .groupBy("schema_pda", "field_name")
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    declared = (
        t.placed("schemas_raw")
        .where("schema_pda != ''")
        .groupBy("schema_pda")
        .agg(_last("field_names", *DEFINING_TYPES).alias("fields"))
        .select("schema_pda", F.explode(F.array_distinct("fields")).alias("field_name"))
    )
    fields = (
        counts.where("field_name IS NOT NULL")
        .withColumn("declared", F.lit(False))
        .unionByName(declared.withColumns({"claims": F.lit(0).cast("long"), "declared": F.lit(True)}))
        .groupBy("schema_pda", "field_name")
        .agg(F.max("declared").alias("is_declared"), F.sum("claims").alias("claims_with_field"))
    )
    objects = counts.where("field_name IS NULL").select("schema_pda", F.col("claims").alias("object_claims"))
    return fields.join(objects, "schema_pda", "left").select(
        "schema_pda", "field_name", "is_declared",
        F.coalesce("object_claims", F.lit(0)).alias("object_claims"), "claims_with_field",
    )


def closed_attestations(t: RawTables, logs: DataFrame, program_id: str) -> DataFrame:
    """Every close with the schema and claim of the event that it logged.

    An event belongs to the close in whose call it was logged: its address in
    the transaction continues that of the close. The first one counts.
    """
    closes = t.placed("attestations_raw").where(F.col("instruction_type").isin(*CLOSE_TYPES))
    events = event_logs(logs, program_id).where("discriminator = 0").select(
        F.col("block_number").alias("slot"), "transaction_index", "log_index",
        F.col("instruction_address").alias("logged_at"), "schema_pda", "attestation_data",
    )
    inside = (F.size("logged_at") > F.size("instruction_address")) & (
        F.slice("logged_at", F.lit(1), F.size("instruction_address")) == F.col("instruction_address")
    )
    first = (
        closes.select("slot", "position", "transaction_index", "instruction_address")
        .join(events, ["slot", "transaction_index"])
        .where(inside)
        .groupBy("slot", "position")
        .agg(F.min_by(F.struct("schema_pda", "attestation_data"), "log_index").alias("event"))
        .select("slot", "position", "event.schema_pda", normalize_claims("event.attestation_data").alias("claim_data"))
    )
    return closes.drop("schema_pda", "claim_data").join(first, ["slot", "position"], "left").select(
        "slot", "timestamp", "attestation_pda", "credential_pda", "authority", "is_tokenized", "schema_pda",
        "claim_data",
    )


def account_snapshot_drift(t: RawTables, reads: list[DataFrame], program_id: str) -> DataFrame:
    """Account reads that disagree with the last issue of their attestation on
    schema, credential or expiry. ``reads`` are tables of account reads; one
    found in two of them counts in each."""
    compared = ("schema", "credential", "expiry")
    accounts = None
    for table in reads:
        rows = attestation_accounts(table, program_id).select(
            F.col("address").alias("attestation_pda"), F.col("snapshot_slot").alias("slot"),
            # After every instruction of its slot.
            F.lit(2**31 - 1).alias("position"), *[F.col(c).alias(f"read_{c}") for c in compared],
        )
        accounts = rows if accounts is None else accounts.unionAll(rows)
    issues = _issues(t).where("attestation_pda != ''").select(
        "attestation_pda", "slot", "position",
        F.struct(
            F.col("slot").alias("issue_slot"), F.col("schema_pda").alias("issued_schema"),
            F.col("credential_pda").alias("issued_credential"), F.col("expiry").alias("issued_expiry"),
        ).alias("issue"),
    )
    found = last_event_before(accounts, issues, "attestation_pda", "issue").where("issue IS NOT NULL")
    return found.select(F.col("slot").alias("snapshot_slot"), "*", "issue.*").where(
        " OR ".join(f"issued_{c} != read_{c}" for c in compared)
    ).select(
        "snapshot_slot", "attestation_pda", "issue_slot", *[f"{side}_{c}" for c in compared for side in ("issued", "read")]
    )


def recovered_attestations(t: RawTables, snapshots: DataFrame, audits: DataFrame, program_id: str) -> DataFrame:
    """Attestations whose issue was never delivered, recovered from reads of their accounts.

    Values are those of the latest read; at the same slot an audit counts before
    a snapshot. ``closed_at`` is the last close at or after that read.
    """
    reads = reduce(
        DataFrame.unionByName,
        [attestation_accounts(df, program_id).withColumn("is_audit", F.lit(a)) for df, a in ((snapshots, 0), (audits, 1))],
    )
    latest = reads.groupBy(F.col("address").alias("attestation_pda")).agg(
        F.max_by(F.struct("schema", "credential", "signer", "nonce", "data", "expiry", "token_account"), F.struct("snapshot_slot", "is_audit")).alias("read"),
        F.min("snapshot_slot").alias("first_read_slot"), F.max("snapshot_slot").alias("last_read_slot"),
    )
    events = t.placed("attestations_raw").groupBy("attestation_pda").agg(
        F.count_if(F.col("instruction_type").isin(*ISSUE_TYPES)).alias("issues"),
        _last(F.struct("slot", "timestamp"), *CLOSE_TYPES).alias("close"),
    )
    missing = latest.join(events, "attestation_pda", "left").where("coalesce(issues, 0) = 0")
    # 32 zero bytes in base58.
    no_account = F.lit("1" * 32)
    return missing.select(
        "attestation_pda", F.col("read.schema").alias("schema_pda"), F.col("read.credential").alias("credential_pda"),
        F.col("read.signer").alias("authority"), "read.nonce", normalize_claims("read.data").alias("claim_data"), "read.expiry",
        F.when(F.col("read.token_account") == no_account, 0).otherwise(1).alias("is_tokenized"),
        "first_read_slot", "last_read_slot",
        F.when(F.col("close.slot") >= F.col("last_read_slot"), F.col("close.timestamp")).alias("closed_at"),
    )


def claim_types(t: RawTables) -> DataFrame:
    """Per schema and path within its claims: how many hold a value there, and of which types.

    See :func:`attestlake.functions.structure.value_paths` for paths. Each task
    counts the claims that it reads before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            claims, values = Counter(), Counter()
            for schema, claim in zip(batch["schema_pda"].to_pylist(), batch["claim_data"].to_pylist(), strict=True):
                held = value_paths(claim)
                claims.update({(schema, path) for path, _ in held})
                values.update({(schema, *at): n for at, n in held.items()})
            rows = [(s, p, None, n, 0) for (s, p), n in claims.items()] + [(*at, 0, n) for at, n in values.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            names = ["schema_pda", "path", "kind", "claims", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    claims = _issues(t).where("schema_pda != ''").select("schema_pda", "claim_data").where(r"claim_data RLIKE '^[ \\t\\n\\r]*[{\\[]'")
    return (
        claims.mapInArrow(count, "schema_pda string, path string, kind string, claims long, n long")
        .groupBy("schema_pda", "path")
        .agg(
            F.sum("claims").alias("claims"), F.sum("n").alias("value_count"),
            F.sum(F.when(F.col("kind").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.array_sort(F.collect_set("kind")).alias("types"),
        )
    )
