"""Reports over the five raw tables.

Each report is a function ``(tables: RawTables, ...) -> DataFrame``; those
that depend on the clock take an explicit ``as_of``. Column names and
orders are fixed; ties at a limit are broken by the remaining output
columns, ascending, so results are deterministic.

Shared building blocks:

* ``issued``: attestation rows of type createAttestation or
  createTokenizedAttestation; ``defs``: schema rows of type createSchema.
* A *pair* is an issued row and a defs row with the same schema address:
  an attestation under an undefined schema has no pair, and a schema
  defined twice pairs each attestation twice.

Joined reports never materialise the pairs. Attestations are first
aggregated per schema address (partial aggregation before the shuffle
absorbs hot schemas), definitions are counted per group, and the two
small per-schema tables are joined; counts are then multiplied by the
number of definition rows, which gives exactly the pair counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attestlake.functions.claims import byte_length, data_format, looks_like_hex, looks_like_json, utf8_prefix
from attestlake.functions.time import (
    SECONDS_PER_DAY,
    as_epoch_seconds,
    epoch_timestamp,
    exact_quotient,
    seconds_to_days,
    unix_day,
    utc_date,
)
from attestlake.operators.tables import CLOSE_TYPES, ISSUE_TYPES, RawTables

TABLE_LABELS = ("credentials", "schemas", "attestations", "tokenization", "events")


# ---------------------------------------------------------------- helpers


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even on the scaled
    value (1 in 16 as a percentage, 6.25, gives 6.2)."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    return part.cast("double") * F.lit(100.0) / whole.cast("double")


def fields_text(sep: str = ", ") -> Column:
    return F.array_join(F.col("field_names"), sep)


def issued(t: RawTables) -> DataFrame:
    return t.attestations.where(F.col("instruction_type").isin(*ISSUE_TYPES))


def defs(t: RawTables) -> DataFrame:
    return t.schemas.where(F.col("instruction_type") == "createSchema")


def all_rows(t: RawTables) -> DataFrame:
    """The rows of all five tables, each with the label of its table."""
    label = F.regexp_replace("table_name", "_raw$", "")
    return t.common_rows().withColumn("table_name", label)


def _ordered(df: DataFrame, desc: list[str], limit: int | None = None) -> DataFrame:
    """Order by ``desc`` columns descending, then the remaining output
    columns ascending in output order."""
    rest = [F.col(c).asc() for c in df.columns if c not in desc]
    out = df.orderBy(*[F.col(c).desc() for c in desc], *rest)
    return out.limit(limit) if limit is not None else out


def _defs_groups(t: RawTables, *keys: Column | str, where: Column | None = None) -> DataFrame:
    """Definition rows grouped by ``keys`` with their multiplicity ``m``."""
    d = defs(t)
    if where is not None:
        d = d.where(where)
    return d.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))


# ---------------------------------------------------------------- overview and health


def table_status(t: RawTables) -> DataFrame:
    """Per non-empty raw table: latest slot and time, row count."""
    agg = all_rows(t).groupBy("table_name").agg(
        F.max("slot").alias("latest_slot"),
        F.max("timestamp").alias("latest_timestamp"),
        F.count(F.lit(1)).alias("total_records"),
    )
    return agg.orderBy(F.col("latest_slot").desc(), F.col("table_name").asc())


def data_summary(t: RawTables) -> DataFrame:
    """One row over all five tables; times are the epoch when all are empty."""
    return all_rows(t).agg(
        F.count(F.lit(1)).alias("total_instructions"),
        F.count_distinct("instruction_type").alias("unique_instruction_types"),
        F.coalesce(F.min("timestamp"), epoch_timestamp()).alias("earliest_data"),
        F.coalesce(F.max("timestamp"), epoch_timestamp()).alias("latest_data"),
    )


def instruction_distribution(t: RawTables) -> DataFrame:
    """Count and percentage share of each instruction type."""
    counts = all_rows(t).groupBy("instruction_type").agg(F.count(F.lit(1)).alias("count"))
    # At most one row per instruction type reaches the window.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "instruction_type", "count", percent(F.col("count"), total).alias("percentage")
    ).orderBy(F.col("count").desc(), F.col("instruction_type").asc())


def top_authorities(t: RawTables, limit: int = 10) -> DataFrame:
    """Authorities that created the most credentials."""
    agg = (
        t.credentials.where(F.col("instruction_type") == "createCredential")
        .groupBy("authority")
        .agg(
            F.count(F.lit(1)).alias("total_credentials"),
            F.count_distinct("name").alias("unique_credential_names"),
            F.min("timestamp").alias("first_created"),
            F.max("timestamp").alias("last_created"),
        )
    )
    return _ordered(agg, ["total_credentials"], limit)


def complex_schemas(t: RawTables, limit: int = 10) -> DataFrame:
    """Schema definitions with the most fields and largest layouts."""
    rows = defs(t).select(
        "name",
        F.size("field_names").alias("field_count"),
        (F.length("layout_buffer") / F.lit(2.0)).alias("layout_size_bytes"),
        fields_text().alias("fields"),
        F.col("timestamp").alias("created_at"),
    )
    return _ordered(rows, ["field_count", "layout_size_bytes"], limit)


def recent_activity(t: RawTables, as_of: datetime | str, days: int = 30, limit: int = 10) -> DataFrame:
    """Daily attestation activity since ``as_of - days`` (no upper bound)."""
    start = as_epoch_seconds(as_of) - days * SECONDS_PER_DAY
    itype = F.col("instruction_type")
    agg = (
        t.attestations.where(F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count_if(itype == "createAttestation").alias("regular_attestations"),
            F.count_if(itype == "createTokenizedAttestation").alias("tokenized_attestations"),
            F.count_if(itype.startswith("close")).alias("closed_attestations"),
            F.count(F.lit(1)).alias("total_attestation_instructions"),
        )
    )
    return agg.orderBy(F.col("date").desc()).limit(limit)


def data_freshness(t: RawTables, as_of: datetime | str) -> DataFrame:
    """Exactly one row per raw table: how far it lags ``as_of``."""
    now = as_epoch_seconds(as_of)
    held = [F.col("table_name") == label for label in TABLE_LABELS]
    latest = [F.coalesce(F.max(F.when(h, F.col("timestamp"))), epoch_timestamp()) for h in held]
    tables = [
        F.struct(F.lit(label.capitalize()).alias("table_name"), at.alias("latest_timestamp"), F.count_if(h).alias("records_count"))
        for label, at, h in zip(TABLE_LABELS, latest, held, strict=True)
    ]
    out = all_rows(t).agg(F.array(*tables).alias("tables")).select(F.inline("tables"))
    behind = F.lit(now) - F.unix_seconds("latest_timestamp")
    status = (
        F.when(F.col("seconds_behind") > 300, F.lit("🔴 Stale"))
        .when(F.col("seconds_behind") > 60, F.lit("🟡 Slightly Behind"))
        .otherwise(F.lit("🟢 Fresh"))
    )
    return (
        out.withColumn("seconds_behind", behind.cast("long"))
        .withColumn("status", status)
        .orderBy(F.col("seconds_behind").asc(), F.col("table_name").asc())
    )


def latest_attestations(t: RawTables, limit: int = 10) -> DataFrame:
    """Attestation-table rows with the highest slots, closes included."""
    rows = t.attestations.select(
        "slot", "timestamp", "credential_pda", "schema_pda", "authority", "claim_data", "expiry"
    )
    return _ordered(rows, ["slot"], limit)


def core_instruction_counts(t: RawTables) -> DataFrame:
    """Instruction counts over the credential, schema and attestation tables."""
    rows = all_rows(t).where(F.col("table_name").isin(*TABLE_LABELS[:3]))
    return (
        rows.groupBy("instruction_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("instruction_type").asc())
    )


# ---------------------------------------------------------------- ecosystem


def footprint(t: RawTables, corrected: bool = False) -> DataFrame:
    """(authority, credential, schema, attestation) touched by each
    creation and issue. Missing parts are padded with '' (counted as a
    value) or, when ``corrected``, with NULL (not counted)."""
    itype, pad = F.col("instruction_type"), F.lit(None).cast("string") if corrected else F.lit("")
    rows = all_rows(t).where(itype.isin("createCredential", "createSchema", *ISSUE_TYPES))
    return rows.select(
        "authority", "credential_pda",
        F.when(itype != "createCredential", F.col("schema_pda")).otherwise(pad).alias("schema_pda"),
        F.when(itype.isin(*ISSUE_TYPES), F.col("attestation_pda")).otherwise(pad).alias("attestation_pda"),
    )


def _authority_counts(t: RawTables, corrected: bool) -> DataFrame:
    return footprint(t, corrected).groupBy("authority").agg(
        F.count_distinct("credential_pda").alias("c"),
        F.count_distinct("schema_pda").alias("s"),
        F.count_distinct("attestation_pda").alias("a"),
    )


def _ratios(c: Column, s: Column, a: Column) -> tuple[Column, Column]:
    spc = s.cast("double") / F.greatest(c, F.lit(1)).cast("double")
    aps = a.cast("double") / F.greatest(s, F.lit(1)).cast("double")
    return spc, aps


def authority_influence(t: RawTables, corrected: bool = False) -> DataFrame:
    """Per authority: distinct credentials, schemas and attestations,
    ratios and influence score c * ln(s + 1) * ln(a + 1)."""
    c, s, a = F.col("c"), F.col("s"), F.col("a")
    spc, aps = _ratios(c, s, a)
    score = c.cast("double") * F.log(s.cast("double") + 1.0) * F.log(a.cast("double") + 1.0)
    out = _authority_counts(t, corrected).select(
        "authority",
        c.alias("credentials_controlled"),
        s.alias("schemas_managed"),
        a.alias("attestations_issued"),
        round_half_even(spc, 2).alias("schemas_per_credential"),
        round_half_even(aps, 2).alias("attestations_per_schema"),
        round_half_even(score, 2).alias("influence_score"),
    )
    return _ordered(out, ["influence_score"])


def authority_overview(t: RawTables, corrected: bool = False, limit: int = 10) -> DataFrame:
    """Authorities with the most distinct attestations, unrounded ratios."""
    c, s, a = F.col("c"), F.col("s"), F.col("a")
    spc, aps = _ratios(c, s, a)
    out = _authority_counts(t, corrected).select(
        "authority",
        c.alias("credentials_controlled"),
        s.alias("schemas_managed"),
        a.alias("attestations_issued"),
        spc.alias("schemas_per_credential"),
        aps.alias("attestations_per_schema"),
    )
    return _ordered(out, ["attestations_issued", "schemas_managed", "credentials_controlled"], limit)


def authority_totals(t: RawTables, corrected: bool = False, limit: int = 10) -> DataFrame:
    """Ad hoc view: distinct credentials, schemas and attestations."""
    out = _authority_counts(t, corrected).select(
        "authority",
        F.col("c").alias("credentials"),
        F.col("s").alias("schemas"),
        F.col("a").alias("attestations"),
    )
    return _ordered(out, ["attestations"], limit)


def schema_performance(t: RawTables) -> DataFrame:
    """Per schema name and credential: issues, tokenization rate, span."""
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_tokenized") == 1).alias("tok"),
        F.count_if(F.col("is_tokenized") == 0).alias("reg"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    d = _defs_groups(t, "schema_pda", F.col("name").alias("schema_name"), "credential_pda")
    agg = d.join(per_schema, "schema_pda").groupBy("schema_name", "credential_pda").agg(
        F.sum(F.col("m") * F.col("n")).alias("total_attestations"),
        F.sum(F.col("m") * F.col("tok")).alias("tokenized_count"),
        F.sum(F.col("m") * F.col("reg")).alias("regular_count"),
        F.min("first").alias("first_attestation"),
        F.max("last").alias("last_attestation"),
    )
    out = agg.select(
        "schema_name",
        "credential_pda",
        "total_attestations",
        "tokenized_count",
        "regular_count",
        round_half_even(percent(F.col("tokenized_count"), F.col("total_attestations")), 1).alias("tokenization_rate"),
        "first_attestation",
        "last_attestation",
    )
    return _ordered(out, ["total_attestations"])


def schema_complexity(t: RawTables, corrected: bool = False) -> DataFrame:
    """Per schema definition: size, usage and attestations per field.

    Every definition is kept. An unused definition counts one attestation
    (its unmatched pair), or zero when ``corrected``.
    """
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_tokenized") == 1).alias("tok"),
    )
    d = _defs_groups(
        t,
        F.col("name").alias("schema_name"),
        "schema_pda",
        F.size("field_names").alias("field_count"),
        F.length("layout_buffer").alias("layout_len"),
        fields_text().alias("field_structure"),
    )
    unmatched = F.lit(0 if corrected else 1)
    joined = d.join(per_schema, "schema_pda", "left")
    total = (F.col("m") * F.coalesce(F.col("n"), unmatched)).cast("long")
    tok = (F.col("m") * F.coalesce(F.col("tok"), F.lit(0))).cast("long")
    out = joined.select(
        "schema_name",
        "field_count",
        (F.col("layout_len") / F.lit(2.0)).alias("layout_size_bytes"),
        total.alias("total_attestations"),
        tok.alias("tokenized_attestations"),
        F.when(
            F.col("field_count") > 0,
            round_half_even(total.cast("double") / F.col("field_count").cast("double"), 2),
        ).alias("attestations_per_field"),
        "field_structure",
    )
    return _ordered(out, ["total_attestations"])


def daily_activity(t: RawTables) -> DataFrame:
    """Per UTC day: creations, issues, tokenizations, closures, all rows."""
    itype = F.col("instruction_type")
    agg = all_rows(t).groupBy(utc_date("timestamp").alias("date")).agg(
        F.count_if(itype == "createCredential").alias("credentials_created"),
        F.count_if(itype == "createSchema").alias("schemas_created"),
        F.count_if(itype == "createAttestation").alias("regular_attestations"),
        F.count_if(itype == "createTokenizedAttestation").alias("tokenized_attestations"),
        F.count_if(itype == "tokenizeSchema").alias("schemas_tokenized"),
        F.count_if(itype.startswith("close")).alias("closures"),
        F.count(F.lit(1)).alias("total_activity"),
    )
    return agg.orderBy(F.col("date").desc())


def closure_patterns(t: RawTables) -> DataFrame:
    """Per UTC day: closes, regular and tokenized, tokenized share."""
    itype = F.col("instruction_type")
    agg = (
        t.attestations.where(itype.isin(*CLOSE_TYPES))
        .groupBy(utc_date("timestamp").alias("closure_date"))
        .agg(
            F.count(F.lit(1)).alias("attestations_closed"),
            F.count_if(itype == "closeAttestation").alias("regular_closed"),
            F.count_if(itype == "closeTokenizedAttestation").alias("tokenized_closed"),
        )
    )
    return agg.withColumn(
        "tokenized_closure_rate",
        round_half_even(percent(F.col("tokenized_closed"), F.col("attestations_closed")), 1),
    ).orderBy(F.col("closure_date").desc())


# ---------------------------------------------------------------- claim content


def attestation_data_inspection(t: RawTables, limit: int = 15) -> DataFrame:
    """The latest issue pairs with a claim sample, its size and format."""
    d = defs(t).select("schema_pda", F.col("name").alias("schema_name"))
    # Claims may be long: only their samples leave the task that reads them.
    sampled = issued(t).select(
        "schema_pda",
        "attestation_pda",
        "authority",
        utf8_prefix("claim_data", 200).alias("claim_sample"),
        byte_length("claim_data").alias("claim_length"),
        data_format("claim_data").alias("data_format"),
        "expiry",
        "is_tokenized",
        "timestamp",
    )
    # No row behind this many later ones of its own schema can be shown. Tasks
    # drop such rows before the shuffle, so a hot schema never meets the join.
    later = F.rank().over(Window.partitionBy("schema_pda").orderBy(F.desc("timestamp")))
    latest = sampled.withColumn("later", later).where(F.col("later") <= limit)
    out = latest.join(d, "schema_pda").select("schema_name", *sampled.columns[1:])
    return _ordered(out, ["timestamp"], limit)


def content_analysis_by_schema(t: RawTables) -> DataFrame:
    """Per schema definition: claim sizes and JSON / hex format counts."""
    size = byte_length("claim_data")
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(size).alias("size_sum"),
        F.min(size).alias("min_claim_size"),
        F.max(size).alias("max_claim_size"),
        F.count_if(looks_like_json("claim_data")).alias("json"),
        F.count_if(looks_like_hex("claim_data")).alias("hex"),
    )
    d = _defs_groups(t, F.col("name").alias("schema_name"), "schema_pda", fields_text().alias("expected_fields"))
    m, n = F.col("m"), F.col("n")
    total = (m * n).cast("long")
    json_count = (m * F.col("json")).cast("long")
    out = d.join(per_schema, "schema_pda").select(
        "schema_name",
        total.alias("total_attestations"),
        (F.col("size_sum").cast("double") / n.cast("double")).alias("avg_claim_size"),
        "min_claim_size",
        "max_claim_size",
        json_count.alias("json_format_count"),
        (m * F.col("hex")).cast("long").alias("hex_format_count"),
        round_half_even(percent(json_count, total), 1).alias("json_percentage"),
        "expected_fields",
    )
    return _ordered(out, ["total_attestations"])


# Keys counted in JSON-looking claims, each matched with its double quotes.
CLAIM_KEYS = ("address", "name", "date", "id", "company", "verification")


def claim_data_patterns(t: RawTables) -> DataFrame:
    """Per schema definition: JSON-looking claims and common keys in them."""
    claims = issued(t).where(looks_like_json("claim_data"))
    per_schema = claims.groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("claim_data").contains(f'"{k}"')).alias(f"k_{k}") for k in CLAIM_KEYS],
        F.max("claim_data").alias("max_claim"),
    )
    d = _defs_groups(t, F.col("name").alias("schema_name"), "schema_pda")
    m = F.col("m")
    out = d.join(per_schema, "schema_pda").select(
        "schema_name",
        (m * F.col("n")).cast("long").alias("json_attestations"),
        *[(m * F.col(f"k_{k}")).cast("long").alias(f"contains_{k}") for k in CLAIM_KEYS],
        utf8_prefix("max_claim", 300).alias("sample_json_data"),
    )
    return _ordered(out, ["json_attestations"])


def data_size_complexity(t: RawTables) -> DataFrame:
    """Issues bucketed by claim byte size."""
    size = byte_length("claim_data")
    category = (
        F.when(size < 100, F.lit("Small (< 100 chars)"))
        .when(size < 500, F.lit("Medium (100-500 chars)"))
        .when(size < 1000, F.lit("Large (500-1000 chars)"))
        .otherwise(F.lit("Very Large (1000+ chars)"))
    )
    agg = (
        issued(t)
        .select(category.alias("data_size_category"), size.alias("size"), "is_tokenized", "schema_pda")
        .groupBy("data_size_category")
        .agg(
            F.count(F.lit(1)).alias("attestation_count"),
            F.avg("size").alias("avg_size"),
            F.count_if(F.col("is_tokenized") == 1).alias("tokenized_count"),
            F.count_distinct("schema_pda").alias("unique_schemas"),
        )
    )
    out = agg.withColumn(
        "tokenization_rate", round_half_even(percent(F.col("tokenized_count"), F.col("attestation_count")), 1)
    )
    return out.orderBy(F.col("avg_size").asc(), F.col("data_size_category").asc())


def _validity_stats() -> list[Column]:
    """Per-group pieces of the validity length in days (expiry > 0)."""
    valid = F.col("expiry") > 0
    secs = F.col("expiry").cast("decimal(20,0)") - F.unix_seconds("timestamp").cast("decimal(20,0)")
    return [
        F.sum(F.when(valid, secs)).alias("v_sum"),
        F.count_if(valid).alias("v_n"),
        F.min(F.when(valid, secs)).alias("v_min"),
        F.max(F.when(valid, secs)).alias("v_max"),
    ]


def _avg_days() -> Column:
    return F.when(
        F.col("v_n") > 0,
        exact_quotient(F.col("v_sum"), F.col("v_n").cast("decimal(38,0)") * F.lit(SECONDS_PER_DAY)),
    )


def expiry_patterns(t: RawTables, as_of: datetime | str) -> DataFrame:
    """Per schema definition: never-expiring, valid and expired issues at
    ``as_of``, and validity length in days."""
    now = as_epoch_seconds(as_of)
    e = F.col("expiry")
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(e == 0).alias("never"),
        F.count_if((e > 0) & (e > F.lit(now))).alias("valid"),
        F.count_if((e > 0) & (e <= F.lit(now))).alias("expired"),
        *_validity_stats(),
    )
    d = _defs_groups(t, F.col("name").alias("schema_name"), "schema_pda")
    m = F.col("m")
    out = d.join(per_schema, "schema_pda").select(
        "schema_name",
        (m * F.col("n")).cast("long").alias("total_attestations"),
        (m * F.col("never")).cast("long").alias("never_expires"),
        (m * F.col("valid")).cast("long").alias("currently_valid"),
        (m * F.col("expired")).cast("long").alias("expired"),
        _avg_days().alias("avg_validity_days"),
        seconds_to_days(F.col("v_min")).alias("min_validity_days"),
        seconds_to_days(F.col("v_max")).alias("max_validity_days"),
    )
    return _ordered(out, ["total_attestations"])


# Case-sensitive substrings of the comma-joined field names that mark a
# schema as holding identity data, and employment data.
IDENTITY_KEYWORDS = ("name", "id", "document", "birth", "nationality", "gender")
PROFESSIONAL_KEYWORDS = ("company", "position", "job", "career", "work", "employment")


def _field_match(keywords: tuple[str, ...]) -> Column:
    joined = fields_text(",")
    cond = F.lit(False)
    for k in keywords:
        cond = cond | joined.contains(k)
    return cond


def identity_attestations(t: RawTables) -> DataFrame:
    """Issues under schemas whose field names suggest identity data."""
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_tokenized") == 1).alias("tok"),
        F.sum(byte_length("claim_data")).alias("size_sum"),
        F.min("timestamp").alias("first_identity_attestation"),
        F.max("timestamp").alias("latest_identity_attestation"),
    )
    d = _defs_groups(
        t,
        F.col("name").alias("schema_name"),
        "schema_pda",
        fields_text().alias("identity_fields"),
        where=_field_match(IDENTITY_KEYWORDS),
    )
    m = F.col("m")
    out = d.join(per_schema, "schema_pda").select(
        "schema_name",
        (m * F.col("n")).cast("long").alias("identity_attestations"),
        "identity_fields",
        (m * F.col("tok")).cast("long").alias("tokenized_identities"),
        (F.col("size_sum").cast("double") / F.col("n").cast("double")).alias("avg_identity_data_size"),
        "first_identity_attestation",
        "latest_identity_attestation",
    )
    return _ordered(out, ["identity_attestations"])


def professional_attestations(t: RawTables) -> DataFrame:
    """Issues under schemas whose field names suggest employment data."""
    per_schema = issued(t).groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_tokenized") == 1).alias("tok"),
        F.count_distinct("authority").alias("issuing_authorities"),
        *_validity_stats(),
    )
    d = _defs_groups(
        t,
        F.col("name").alias("schema_name"),
        "schema_pda",
        fields_text().alias("professional_fields"),
        where=_field_match(PROFESSIONAL_KEYWORDS),
    )
    m = F.col("m")
    out = d.join(per_schema, "schema_pda").select(
        "schema_name",
        (m * F.col("n")).cast("long").alias("professional_attestations"),
        "professional_fields",
        (m * F.col("tok")).cast("long").alias("tokenized_professional"),
        "issuing_authorities",
        _avg_days().alias("avg_validity_days"),
    )
    return _ordered(out, ["professional_attestations"])


# ---------------------------------------------------------------- tokenization


def minted(t: RawTables) -> DataFrame:
    return t.attestations.where(
        (F.col("instruction_type") == "createTokenizedAttestation") & (F.col("token_name") != "")
    )


def tokenized_analysis(t: RawTables) -> DataFrame:
    """Per token name and symbol: mints, recipients, schemas, span."""
    agg = minted(t).groupBy("token_name", "token_symbol").agg(
        F.count(F.lit(1)).alias("attestation_count"),
        F.count_distinct("recipient").alias("unique_recipients"),
        F.count_distinct("schema_pda").alias("schemas_used"),
        F.avg(F.col("mint_account_space").cast("double")).alias("avg_mint_space"),
        F.min("timestamp").alias("first_tokenized"),
        F.max("timestamp").alias("last_tokenized"),
    )
    return _ordered(agg, ["attestation_count"])


def tokenized_recipients(t: RawTables) -> DataFrame:
    """Per schema name, token name and symbol: mints, recipients, claims.

    Minted rows are first counted per schema, token, recipient and mint. Each
    count meets each distinct name its schema was defined with, weighted by
    how many definition rows carry that name, which gives the pair counts.
    The first 200 bytes of the greatest claim are the greatest of all first
    200 bytes, so no full claim is shuffled.
    """
    d = _defs_groups(t, "schema_pda", F.col("name").alias("schema_name"))
    counted = (
        minted(t)
        .groupBy("schema_pda", "token_name", "token_symbol", "recipient", "attestation_mint")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(byte_length("claim_data")).alias("size"),
            F.max(F.substring(F.encode("claim_data", "UTF-8"), 1, 200)).alias("sample"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    pairs = F.sum(F.col("n") * F.col("m"))
    agg = (
        counted.join(d, "schema_pda")
        .groupBy("schema_name", "token_name", "token_symbol")
        .agg(
            pairs.alias("tokenized_attestations"),
            F.count_distinct("recipient").alias("unique_recipients"),
            F.count_distinct("attestation_mint").alias("unique_mints"),
            (F.sum(F.col("size") * F.col("m")).cast("double") / pairs.cast("double")).alias("avg_claim_size"),
            F.max("sample").alias("sample"),
            F.min("first").alias("first_issued"),
            F.max("last").alias("last_issued"),
        )
    )
    out = agg.select(
        "schema_name",
        "token_name",
        "token_symbol",
        F.col("tokenized_attestations").cast("long").alias("tokenized_attestations"),
        "unique_recipients",
        "unique_mints",
        "avg_claim_size",
        F.make_valid_utf8(F.col("sample").cast("string")).alias("sample_claim_data"),
        "first_issued",
        "last_issued",
    )
    return _ordered(out, ["tokenized_attestations"])


def tokenization_impact(t: RawTables, corrected: bool = False) -> DataFrame:
    """Per schema tokenization: tokenized issues under the schema, their
    recipients and mints, and days from tokenization to the latest one.

    A tokenization with no matching attestation reports counts 1, 1, 1 and
    days measured to 1970-01-01, or 0, 0, 0 and NULL when ``corrected``.
    """
    d = defs(t).select("schema_pda", F.col("name").alias("schema_name"))
    groups = (
        t.tokenization.select("schema_pda", F.col("max_size").alias("token_max_size"), "timestamp")
        .join(d, "schema_pda")
        .groupBy("schema_pda", "schema_name", "token_max_size", F.col("timestamp").alias("tokenization_date"))
        .agg(F.count(F.lit(1)).alias("m"))
    )
    per_schema = (
        t.attestations.where(F.col("is_tokenized") == 1)
        .groupBy("schema_pda")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("recipient").alias("recipients"),
            F.count_distinct("attestation_mint").alias("mints"),
            F.max("timestamp").alias("latest"),
        )
    )
    joined = groups.join(per_schema, "schema_pda", "left")
    hit = F.col("n").isNotNull()
    m = F.col("m")
    if corrected:
        created = F.when(hit, m * F.col("n")).otherwise(F.lit(0))
        recipients = F.when(hit, F.col("recipients")).otherwise(F.lit(0))
        mints = F.when(hit, F.col("mints")).otherwise(F.lit(0))
        days = F.when(hit, unix_day("latest") - unix_day("tokenization_date"))
    else:
        created = F.when(hit, m * F.col("n")).otherwise(m)
        recipients = F.when(hit, F.col("recipients")).otherwise(F.lit(1))
        mints = F.when(hit, F.col("mints")).otherwise(F.lit(1))
        days = F.when(hit, unix_day("latest")).otherwise(F.lit(0)) - unix_day("tokenization_date")
    out = joined.select(
        "schema_pda",
        "schema_name",
        F.col("token_max_size").cast("decimal(20,0)").alias("token_max_size"),
        created.cast("long").alias("tokenized_attestations_created"),
        recipients.cast("long").alias("unique_token_recipients"),
        mints.cast("long").alias("unique_token_mints"),
        "tokenization_date",
        days.cast("long").alias("days_of_activity"),
    )
    return _ordered(out, ["tokenized_attestations_created"])


def schema_version_adoption(t: RawTables) -> DataFrame:
    """Per new schema version: attestations issued under its address.

    A schema changed with changeSchemaVersion gets a new address that has
    no createSchema row, so the definition-joined reports drop its
    attestations. This report starts from the version rows instead: one row
    per distinct (existing schema, new schema, credential, field list), with
    the first time that version was created and the issues under the new
    address (0 and no times when there are none).
    """
    versions = (
        t.schemas.where(F.col("instruction_type") == "changeSchemaVersion")
        .groupBy(
            "existing_schema_pda",
            F.col("schema_pda").alias("new_schema_pda"),
            "credential_pda",
            fields_text().alias("field_structure"),
        )
        .agg(F.min("timestamp").alias("version_created"))
    )
    per_schema = issued(t).groupBy(F.col("schema_pda").alias("new_schema_pda")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_tokenized") == 1).alias("tok"),
        F.min("timestamp").alias("first_attestation"),
        F.max("timestamp").alias("last_attestation"),
    )
    out = versions.join(per_schema, "new_schema_pda", "left").select(
        "existing_schema_pda",
        "new_schema_pda",
        "credential_pda",
        "field_structure",
        "version_created",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_attestations"),
        F.coalesce(F.col("tok"), F.lit(0)).cast("long").alias("tokenized_attestations"),
        "first_attestation",
        "last_attestation",
    )
    return _ordered(out, ["total_attestations"])


def attestation_lifetimes(t: RawTables) -> DataFrame:
    """Per schema: attestations issued, how many were closed and how long
    they lived, in days.

    An attestation's life begins with its first issue under a schema and ends
    with the first close that is not earlier, so one issued or closed several
    times is counted once. Closes of
    attestations issued before the data starts have no issue and are left
    out. Lifetimes are (first close - first issue) in seconds / 86400.
    """
    first_issue = issued(t).groupBy("schema_pda", "attestation_pda").agg(F.min("timestamp").alias("issued_at"))
    closes = (
        t.attestations.where(F.col("instruction_type").isin(*CLOSE_TYPES))
        .select(F.col("attestation_pda").alias("closed_pda"), F.col("timestamp").alias("close_time"))
        .distinct()
    )
    later = (F.col("attestation_pda") == F.col("closed_pda")) & (F.col("close_time") >= F.col("issued_at"))
    joined = (
        first_issue.join(closes, later, "left")
        .groupBy("schema_pda", "attestation_pda", "issued_at")
        .agg(F.min("close_time").alias("closed_at"))
    )
    closed = F.col("closed_at").isNotNull()
    seconds = (F.unix_seconds("closed_at") - F.unix_seconds("issued_at")).cast("long")
    agg = joined.groupBy("schema_pda").agg(
        F.count(F.lit(1)).alias("attestations"),
        F.count_if(closed).alias("closed"),
        F.sum(F.when(closed, seconds)).alias("s_sum"),
        F.min(F.when(closed, seconds)).alias("s_min"),
        F.max(F.when(closed, seconds)).alias("s_max"),
    )
    out = agg.select(
        "schema_pda",
        "attestations",
        "closed",
        (F.col("attestations") - F.col("closed")).alias("still_open"),
        F.when(F.col("closed") > 0, exact_quotient(F.col("s_sum"), F.col("closed") * F.lit(SECONDS_PER_DAY))).alias(
            "avg_lifetime_days"
        ),
        seconds_to_days(F.col("s_min")).alias("min_lifetime_days"),
        seconds_to_days(F.col("s_max")).alias("max_lifetime_days"),
    )
    return _ordered(out, ["attestations"])
