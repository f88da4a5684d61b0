"""The reports as plain SQL over the five raw tables (DuckDB dialect).

Each constant states, in the most literal form, what the report of the same
name in :mod:`attestlake.plans.reports` returns: attestation/definition
pairs are formed with real joins, unmatched left-join rows are counted the
way the reports define. The DataFrame versions compute the same results
without materialising the pairs; the test suite runs both on the same raw
tables and compares them.

Conventions: tables are registered as ``credentials_raw``, ``schemas_raw``,
``attestations_raw``, ``tokenization_raw`` and ``events_raw``; ``$as_of``
is a TIMESTAMP parameter (UTC); ``utf8_prefix(text, n)`` is a function
returning the first ``n`` bytes of the text's UTF-8 form, a cut character
becoming U+FFFD.
"""

_ALL_ROWS = """
    SELECT 'credentials' AS table_name, slot, timestamp, instruction_type FROM credentials_raw
    UNION ALL SELECT 'schemas', slot, timestamp, instruction_type FROM schemas_raw
    UNION ALL SELECT 'attestations', slot, timestamp, instruction_type FROM attestations_raw
    UNION ALL SELECT 'tokenization', slot, timestamp, instruction_type FROM tokenization_raw
    UNION ALL SELECT 'events', slot, timestamp, instruction_type FROM events_raw
"""

_ISSUED = "(SELECT * FROM attestations_raw WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation'))"
_DEFS = "(SELECT * FROM schemas_raw WHERE instruction_type = 'createSchema')"
_MINTED = (
    "(SELECT * FROM attestations_raw WHERE instruction_type = 'createTokenizedAttestation' AND token_name <> '')"
)

TABLE_STATUS = f"""
SELECT table_name, max(slot) AS latest_slot, max(timestamp) AS latest_timestamp,
       count(*)::BIGINT AS total_records
FROM ({_ALL_ROWS}) GROUP BY table_name
ORDER BY latest_slot DESC, table_name
"""

DATA_SUMMARY = f"""
SELECT count(*)::BIGINT AS total_instructions,
       count(DISTINCT instruction_type)::BIGINT AS unique_instruction_types,
       coalesce(min(timestamp), TIMESTAMP '1970-01-01 00:00:00') AS earliest_data,
       coalesce(max(timestamp), TIMESTAMP '1970-01-01 00:00:00') AS latest_data
FROM ({_ALL_ROWS})
"""

INSTRUCTION_DISTRIBUTION = f"""
SELECT instruction_type, count(*)::BIGINT AS count,
       count(*)::DOUBLE * 100.0::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS percentage
FROM ({_ALL_ROWS}) GROUP BY instruction_type
ORDER BY count DESC, instruction_type
"""

TOP_AUTHORITIES = """
SELECT authority, count(*)::BIGINT AS total_credentials,
       count(DISTINCT name)::BIGINT AS unique_credential_names,
       min(timestamp) AS first_created, max(timestamp) AS last_created
FROM credentials_raw WHERE instruction_type = 'createCredential'
GROUP BY authority
ORDER BY total_credentials DESC, authority, unique_credential_names, first_created, last_created
LIMIT 10
"""

COMPLEX_SCHEMAS = f"""
SELECT name, len(field_names)::INTEGER AS field_count,
       length(layout_buffer) / 2.0::DOUBLE AS layout_size_bytes,
       array_to_string(field_names, ', ') AS fields, timestamp AS created_at
FROM {_DEFS}
ORDER BY field_count DESC, layout_size_bytes DESC, name, fields, created_at
LIMIT 10
"""

RECENT_ACTIVITY = """
SELECT CAST(timestamp AS DATE) AS date,
       count_if(instruction_type = 'createAttestation')::BIGINT AS regular_attestations,
       count_if(instruction_type = 'createTokenizedAttestation')::BIGINT AS tokenized_attestations,
       count_if(instruction_type LIKE 'close%')::BIGINT AS closed_attestations,
       count(*)::BIGINT AS total_attestation_instructions
FROM attestations_raw
WHERE timestamp >= $as_of - INTERVAL 30 DAY
GROUP BY date ORDER BY date DESC LIMIT 10
"""

DATA_FRESHNESS = """
WITH latest AS (
    SELECT 'Credentials' AS table_name, max(timestamp) AS ts, count(*) AS n FROM credentials_raw
    UNION ALL SELECT 'Schemas', max(timestamp), count(*) FROM schemas_raw
    UNION ALL SELECT 'Attestations', max(timestamp), count(*) FROM attestations_raw
    UNION ALL SELECT 'Tokenization', max(timestamp), count(*) FROM tokenization_raw
    UNION ALL SELECT 'Events', max(timestamp), count(*) FROM events_raw
), behind AS (
    SELECT table_name, coalesce(ts, TIMESTAMP '1970-01-01 00:00:00') AS latest_timestamp, n::BIGINT AS records_count
    FROM latest
)
SELECT table_name, latest_timestamp, records_count,
       (epoch($as_of) - epoch(latest_timestamp))::BIGINT AS seconds_behind,
       CASE WHEN epoch($as_of) - epoch(latest_timestamp) > 300 THEN '🔴 Stale'
            WHEN epoch($as_of) - epoch(latest_timestamp) > 60 THEN '🟡 Slightly Behind'
            ELSE '🟢 Fresh' END AS status
FROM behind ORDER BY seconds_behind, table_name
"""

LATEST_ATTESTATIONS = """
SELECT slot, timestamp, credential_pda, schema_pda, authority, claim_data, expiry
FROM attestations_raw
ORDER BY slot DESC, timestamp, credential_pda, schema_pda, authority, claim_data, expiry
LIMIT 10
"""

CORE_INSTRUCTION_COUNTS = """
SELECT instruction_type, count(*)::BIGINT AS count FROM (
    SELECT instruction_type FROM credentials_raw
    UNION ALL SELECT instruction_type FROM schemas_raw
    UNION ALL SELECT instruction_type FROM attestations_raw
) GROUP BY instruction_type ORDER BY count DESC, instruction_type
"""


def _footprint(pad: str) -> str:
    return f"""
    SELECT authority, credential_pda, {pad} AS schema_pda, {pad} AS attestation_pda
    FROM credentials_raw WHERE instruction_type = 'createCredential'
    UNION ALL SELECT authority, credential_pda, schema_pda, {pad} FROM {_DEFS}
    UNION ALL SELECT authority, credential_pda, schema_pda, attestation_pda FROM {_ISSUED}
    """


def _authority_counts(pad: str) -> str:
    return f"""
    SELECT authority, count(DISTINCT credential_pda)::BIGINT AS c, count(DISTINCT schema_pda)::BIGINT AS s,
           count(DISTINCT attestation_pda)::BIGINT AS a
    FROM ({_footprint(pad)}) GROUP BY authority
    """


def _influence(pad: str) -> str:
    return f"""
    SELECT authority, c AS credentials_controlled, s AS schemas_managed, a AS attestations_issued,
           round_even(s::DOUBLE / greatest(c, 1) * 100, 0) / 100 AS schemas_per_credential,
           round_even(a::DOUBLE / greatest(s, 1) * 100, 0) / 100 AS attestations_per_schema,
           round_even(c * ln(s + 1) * ln(a + 1) * 100, 0) / 100 AS influence_score
    FROM ({_authority_counts(pad)})
    ORDER BY influence_score DESC, authority, credentials_controlled, schemas_managed, attestations_issued,
             schemas_per_credential, attestations_per_schema
    """


def _overview(pad: str) -> str:
    return f"""
    SELECT authority, c AS credentials_controlled, s AS schemas_managed, a AS attestations_issued,
           s::DOUBLE / greatest(c, 1) AS schemas_per_credential,
           a::DOUBLE / greatest(s, 1) AS attestations_per_schema
    FROM ({_authority_counts(pad)})
    ORDER BY attestations_issued DESC, schemas_managed DESC, credentials_controlled DESC, authority,
             schemas_per_credential, attestations_per_schema
    LIMIT 10
    """


def _totals(pad: str) -> str:
    return f"""
    SELECT authority, c AS credentials, s AS schemas, a AS attestations
    FROM ({_authority_counts(pad)})
    ORDER BY attestations DESC, authority, credentials, schemas
    LIMIT 10
    """


AUTHORITY_INFLUENCE = _influence("''")
AUTHORITY_INFLUENCE_CORRECTED = _influence("NULL")
AUTHORITY_OVERVIEW = _overview("''")
AUTHORITY_OVERVIEW_CORRECTED = _overview("NULL")
AUTHORITY_TOTALS = _totals("''")
AUTHORITY_TOTALS_CORRECTED = _totals("NULL")

SCHEMA_PERFORMANCE = f"""
SELECT s.name AS schema_name, s.credential_pda, count(*)::BIGINT AS total_attestations,
       count_if(a.is_tokenized = 1)::BIGINT AS tokenized_count,
       count_if(a.is_tokenized = 0)::BIGINT AS regular_count,
       round_even(count_if(a.is_tokenized = 1)::DOUBLE * 100 / count(*) * 10, 0) / 10 AS tokenization_rate,
       min(a.timestamp) AS first_attestation, max(a.timestamp) AS last_attestation
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
GROUP BY s.name, s.credential_pda
ORDER BY total_attestations DESC, schema_name, credential_pda, tokenized_count, regular_count,
         tokenization_rate, first_attestation, last_attestation
"""


def _schema_complexity(total: str) -> str:
    return f"""
    SELECT s.name AS schema_name, len(s.field_names)::INTEGER AS field_count,
           length(s.layout_buffer) / 2.0::DOUBLE AS layout_size_bytes,
           {total}::BIGINT AS total_attestations,
           count(CASE WHEN a.is_tokenized = 1 THEN 1 END)::BIGINT AS tokenized_attestations,
           CASE WHEN len(s.field_names) = 0 THEN NULL
                ELSE round_even({total}::DOUBLE / len(s.field_names) * 100, 0) / 100 END AS attestations_per_field,
           array_to_string(s.field_names, ', ') AS field_structure
    FROM {_DEFS} s LEFT JOIN {_ISSUED} a ON s.schema_pda = a.schema_pda
    GROUP BY s.name, s.schema_pda, len(s.field_names), length(s.layout_buffer), array_to_string(s.field_names, ', ')
    """


# An unmatched definition still forms one joined row, counted as one.
SCHEMA_COMPLEXITY = _schema_complexity("count(*)")
SCHEMA_COMPLEXITY_CORRECTED = _schema_complexity("count(a.schema_pda)")

DAILY_ACTIVITY = f"""
SELECT CAST(timestamp AS DATE) AS date,
       count_if(instruction_type = 'createCredential')::BIGINT AS credentials_created,
       count_if(instruction_type = 'createSchema')::BIGINT AS schemas_created,
       count_if(instruction_type = 'createAttestation')::BIGINT AS regular_attestations,
       count_if(instruction_type = 'createTokenizedAttestation')::BIGINT AS tokenized_attestations,
       count_if(instruction_type = 'tokenizeSchema')::BIGINT AS schemas_tokenized,
       count_if(instruction_type LIKE 'close%')::BIGINT AS closures,
       count(*)::BIGINT AS total_activity
FROM ({_ALL_ROWS}) GROUP BY date ORDER BY date DESC
"""

CLOSURE_PATTERNS = """
SELECT CAST(timestamp AS DATE) AS closure_date, count(*)::BIGINT AS attestations_closed,
       count_if(instruction_type = 'closeAttestation')::BIGINT AS regular_closed,
       count_if(instruction_type = 'closeTokenizedAttestation')::BIGINT AS tokenized_closed,
       round_even(count_if(instruction_type = 'closeTokenizedAttestation')::DOUBLE * 100 / count(*) * 10, 0) / 10
           AS tokenized_closure_rate
FROM attestations_raw WHERE instruction_type IN ('closeAttestation', 'closeTokenizedAttestation')
GROUP BY closure_date ORDER BY closure_date DESC
"""

_IS_HEX = "(claim_data <> '' AND length(claim_data) % 2 = 0 AND regexp_full_match(claim_data, '[0-9a-fA-F]+'))"

ATTESTATION_DATA_INSPECTION = f"""
SELECT s.name AS schema_name, a.attestation_pda, a.authority,
       utf8_prefix(a.claim_data, 200) AS claim_sample, strlen(a.claim_data)::BIGINT AS claim_length,
       CASE WHEN a.claim_data LIKE '{{%' THEN 'JSON' WHEN {_IS_HEX} THEN 'HEX' ELSE 'TEXT' END AS data_format,
       a.expiry, a.is_tokenized, a.timestamp
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
ORDER BY timestamp DESC, schema_name, attestation_pda, authority, claim_sample, claim_length, data_format,
         expiry, is_tokenized
LIMIT 15
"""

CONTENT_ANALYSIS_BY_SCHEMA = f"""
SELECT s.name AS schema_name, count(*)::BIGINT AS total_attestations,
       avg(strlen(a.claim_data))::DOUBLE AS avg_claim_size,
       min(strlen(a.claim_data))::BIGINT AS min_claim_size, max(strlen(a.claim_data))::BIGINT AS max_claim_size,
       count_if(a.claim_data LIKE '{{%')::BIGINT AS json_format_count,
       count_if({_IS_HEX})::BIGINT AS hex_format_count,
       round_even(count_if(a.claim_data LIKE '{{%')::DOUBLE * 100 / count(*) * 10, 0) / 10 AS json_percentage,
       array_to_string(s.field_names, ', ') AS expected_fields
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
GROUP BY s.name, s.schema_pda, array_to_string(s.field_names, ', ')
"""

CLAIM_DATA_PATTERNS = f"""
SELECT s.name AS schema_name, count(*)::BIGINT AS json_attestations,
       count_if(contains(a.claim_data, '"address"'))::BIGINT AS contains_address,
       count_if(contains(a.claim_data, '"name"'))::BIGINT AS contains_name,
       count_if(contains(a.claim_data, '"date"'))::BIGINT AS contains_date,
       count_if(contains(a.claim_data, '"id"'))::BIGINT AS contains_id,
       count_if(contains(a.claim_data, '"company"'))::BIGINT AS contains_company,
       count_if(contains(a.claim_data, '"verification"'))::BIGINT AS contains_verification,
       utf8_prefix(max(a.claim_data), 300) AS sample_json_data
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
WHERE a.claim_data LIKE '{{%'
GROUP BY s.name, s.schema_pda
"""

DATA_SIZE_COMPLEXITY = f"""
SELECT CASE WHEN strlen(claim_data) < 100 THEN 'Small (< 100 chars)'
            WHEN strlen(claim_data) < 500 THEN 'Medium (100-500 chars)'
            WHEN strlen(claim_data) < 1000 THEN 'Large (500-1000 chars)'
            ELSE 'Very Large (1000+ chars)' END AS data_size_category,
       count(*)::BIGINT AS attestation_count, avg(strlen(claim_data))::DOUBLE AS avg_size,
       count_if(is_tokenized = 1)::BIGINT AS tokenized_count,
       count(DISTINCT schema_pda)::BIGINT AS unique_schemas,
       round_even(count_if(is_tokenized = 1)::DOUBLE * 100 / count(*) * 10, 0) / 10 AS tokenization_rate
FROM {_ISSUED} GROUP BY data_size_category ORDER BY avg_size, data_size_category
"""

_DAYS = "CASE WHEN a.expiry > 0 THEN (a.expiry::HUGEINT - epoch(a.timestamp)::HUGEINT)::DOUBLE / 86400.0 END"

EXPIRY_PATTERNS = f"""
SELECT s.name AS schema_name, count(*)::BIGINT AS total_attestations,
       count_if(a.expiry = 0)::BIGINT AS never_expires,
       count_if(a.expiry > 0 AND a.expiry > epoch($as_of))::BIGINT AS currently_valid,
       count_if(a.expiry > 0 AND a.expiry <= epoch($as_of))::BIGINT AS expired,
       avg({_DAYS}) AS avg_validity_days, min({_DAYS}) AS min_validity_days, max({_DAYS}) AS max_validity_days
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
GROUP BY s.name, s.schema_pda
"""


def _keyword_match(words: tuple[str, ...]) -> str:
    return " OR ".join(f"contains(array_to_string(s.field_names, ','), '{w}')" for w in words)


IDENTITY_ATTESTATIONS = f"""
SELECT s.name AS schema_name, count(*)::BIGINT AS identity_attestations,
       array_to_string(s.field_names, ', ') AS identity_fields,
       count_if(a.is_tokenized = 1)::BIGINT AS tokenized_identities,
       avg(strlen(a.claim_data))::DOUBLE AS avg_identity_data_size,
       min(a.timestamp) AS first_identity_attestation, max(a.timestamp) AS latest_identity_attestation
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
WHERE {_keyword_match(("name", "id", "document", "birth", "nationality", "gender"))}
GROUP BY s.name, s.schema_pda, array_to_string(s.field_names, ', ')
"""

PROFESSIONAL_ATTESTATIONS = f"""
SELECT s.name AS schema_name, count(*)::BIGINT AS professional_attestations,
       array_to_string(s.field_names, ', ') AS professional_fields,
       count_if(a.is_tokenized = 1)::BIGINT AS tokenized_professional,
       count(DISTINCT a.authority)::BIGINT AS issuing_authorities,
       avg({_DAYS}) AS avg_validity_days
FROM {_ISSUED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
WHERE {_keyword_match(("company", "position", "job", "career", "work", "employment"))}
GROUP BY s.name, s.schema_pda, array_to_string(s.field_names, ', ')
"""

TOKENIZED_ANALYSIS = f"""
SELECT token_name, token_symbol, count(*)::BIGINT AS attestation_count,
       count(DISTINCT recipient)::BIGINT AS unique_recipients, count(DISTINCT schema_pda)::BIGINT AS schemas_used,
       avg(mint_account_space)::DOUBLE AS avg_mint_space,
       min(timestamp) AS first_tokenized, max(timestamp) AS last_tokenized
FROM {_MINTED} GROUP BY token_name, token_symbol
ORDER BY attestation_count DESC, token_name, token_symbol, unique_recipients, schemas_used, avg_mint_space,
         first_tokenized, last_tokenized
"""

TOKENIZED_RECIPIENTS = f"""
SELECT s.name AS schema_name, a.token_name, a.token_symbol, count(*)::BIGINT AS tokenized_attestations,
       count(DISTINCT a.recipient)::BIGINT AS unique_recipients,
       count(DISTINCT a.attestation_mint)::BIGINT AS unique_mints,
       avg(strlen(a.claim_data))::DOUBLE AS avg_claim_size,
       utf8_prefix(max(a.claim_data), 200) AS sample_claim_data,
       min(a.timestamp) AS first_issued, max(a.timestamp) AS last_issued
FROM {_MINTED} a JOIN {_DEFS} s ON a.schema_pda = s.schema_pda
GROUP BY s.name, a.token_name, a.token_symbol
ORDER BY tokenized_attestations DESC, schema_name, token_name, token_symbol, unique_recipients, unique_mints,
         avg_claim_size, sample_claim_data, first_issued, last_issued
"""


def _tokenization_impact(corrected: bool) -> str:
    if corrected:
        created, recipients, mints = "count(a.attestation_pda)", "count(DISTINCT a.recipient)", (
            "count(DISTINCT a.attestation_mint)"
        )
        latest = "max(a.timestamp)"
    else:
        # An unmatched tokenization keeps one joined row whose attestation
        # columns hold their type defaults: '' and the epoch.
        created, recipients, mints = (
            "count(coalesce(a.attestation_pda, ''))",
            "count(DISTINCT coalesce(a.recipient, ''))",
            "count(DISTINCT coalesce(a.attestation_mint, ''))",
        )
        latest = "max(coalesce(a.timestamp, TIMESTAMP '1970-01-01 00:00:00'))"
    return f"""
    SELECT t.schema_pda, s.name AS schema_name, t.max_size AS token_max_size,
           {created}::BIGINT AS tokenized_attestations_created,
           {recipients}::BIGINT AS unique_token_recipients,
           {mints}::BIGINT AS unique_token_mints,
           t.timestamp AS tokenization_date,
           date_diff('day', CAST(t.timestamp AS DATE), CAST({latest} AS DATE))::BIGINT AS days_of_activity
    FROM tokenization_raw t
    JOIN {_DEFS} s ON t.schema_pda = s.schema_pda
    LEFT JOIN attestations_raw a ON t.schema_pda = a.schema_pda AND a.is_tokenized = 1
    GROUP BY t.schema_pda, s.name, t.max_size, t.timestamp
    """


TOKENIZATION_IMPACT = _tokenization_impact(False)
TOKENIZATION_IMPACT_CORRECTED = _tokenization_impact(True)

SCHEMA_VERSION_ADOPTION = f"""
WITH v AS (
    SELECT existing_schema_pda, schema_pda AS new_schema_pda, credential_pda,
           array_to_string(field_names, ', ') AS field_structure, min(timestamp) AS version_created
    FROM schemas_raw WHERE instruction_type = 'changeSchemaVersion'
    GROUP BY existing_schema_pda, schema_pda, credential_pda, array_to_string(field_names, ', ')
)
SELECT v.existing_schema_pda, v.new_schema_pda, v.credential_pda, v.field_structure, v.version_created,
       count(a.schema_pda)::BIGINT AS total_attestations,
       count(CASE WHEN a.is_tokenized = 1 THEN 1 END)::BIGINT AS tokenized_attestations,
       min(a.timestamp) AS first_attestation, max(a.timestamp) AS last_attestation
FROM v LEFT JOIN {_ISSUED} a ON a.schema_pda = v.new_schema_pda
GROUP BY v.existing_schema_pda, v.new_schema_pda, v.credential_pda, v.field_structure, v.version_created
ORDER BY total_attestations DESC, existing_schema_pda, new_schema_pda, credential_pda, field_structure,
         version_created, tokenized_attestations, first_attestation, last_attestation
"""

ATTESTATION_LIFETIMES = f"""
WITH i AS (
    SELECT schema_pda, attestation_pda, min(timestamp) AS issued_at FROM {_ISSUED}
    GROUP BY schema_pda, attestation_pda
), c AS (
    SELECT attestation_pda, min(timestamp) AS closed_at FROM attestations_raw
    WHERE instruction_type IN ('closeAttestation', 'closeTokenizedAttestation') GROUP BY attestation_pda
), l AS (
    SELECT i.schema_pda,
           CASE WHEN c.closed_at >= i.issued_at THEN epoch(c.closed_at) - epoch(i.issued_at) END AS secs
    FROM i LEFT JOIN c ON i.attestation_pda = c.attestation_pda
)
SELECT schema_pda, count(*)::BIGINT AS attestations, count(secs)::BIGINT AS closed,
       (count(*) - count(secs))::BIGINT AS still_open,
       avg(secs / 86400.0) AS avg_lifetime_days, min(secs) / 86400.0 AS min_lifetime_days,
       max(secs) / 86400.0 AS max_lifetime_days
FROM l GROUP BY schema_pda
ORDER BY attestations DESC, schema_pda, closed, still_open, avg_lifetime_days, min_lifetime_days,
         max_lifetime_days
"""

# Report name -> SQL.
REPORT_SQL = {
    "table_status": TABLE_STATUS,
    "data_summary": DATA_SUMMARY,
    "instruction_distribution": INSTRUCTION_DISTRIBUTION,
    "top_authorities": TOP_AUTHORITIES,
    "complex_schemas": COMPLEX_SCHEMAS,
    "recent_activity": RECENT_ACTIVITY,
    "data_freshness": DATA_FRESHNESS,
    "latest_attestations": LATEST_ATTESTATIONS,
    "core_instruction_counts": CORE_INSTRUCTION_COUNTS,
    "authority_influence": AUTHORITY_INFLUENCE,
    "authority_influence_corrected": AUTHORITY_INFLUENCE_CORRECTED,
    "authority_overview": AUTHORITY_OVERVIEW,
    "authority_overview_corrected": AUTHORITY_OVERVIEW_CORRECTED,
    "authority_totals": AUTHORITY_TOTALS,
    "authority_totals_corrected": AUTHORITY_TOTALS_CORRECTED,
    "schema_performance": SCHEMA_PERFORMANCE,
    "schema_complexity": SCHEMA_COMPLEXITY,
    "schema_complexity_corrected": SCHEMA_COMPLEXITY_CORRECTED,
    "daily_activity": DAILY_ACTIVITY,
    "closure_patterns": CLOSURE_PATTERNS,
    "attestation_data_inspection": ATTESTATION_DATA_INSPECTION,
    "content_analysis_by_schema": CONTENT_ANALYSIS_BY_SCHEMA,
    "claim_data_patterns": CLAIM_DATA_PATTERNS,
    "data_size_complexity": DATA_SIZE_COMPLEXITY,
    "expiry_patterns": EXPIRY_PATTERNS,
    "identity_attestations": IDENTITY_ATTESTATIONS,
    "professional_attestations": PROFESSIONAL_ATTESTATIONS,
    "tokenized_analysis": TOKENIZED_ANALYSIS,
    "tokenized_recipients": TOKENIZED_RECIPIENTS,
    "tokenization_impact": TOKENIZATION_IMPACT,
    "tokenization_impact_corrected": TOKENIZATION_IMPACT_CORRECTED,
    "schema_version_adoption": SCHEMA_VERSION_ADOPTION,
    "attestation_lifetimes": ATTESTATION_LIFETIMES,
}
