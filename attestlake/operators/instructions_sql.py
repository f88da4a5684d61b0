"""Instruction selection and the fixed-layout decoders as plain SQL.

DuckDB SQL statements of ``classify_instructions``, ``instructions_flat``,
``filter_by_accounts`` (issues under one schema), ``events_raw``,
``tokenization_raw``, ``decode_rejects``, the three hourly rollups and the
reports that read only envelopes and account addresses, read straight from
the three block tables registered as views under their names;
``{program_id}`` and ``{schema}`` are placeholders. Whether a payload
decodes is decided by offset arithmetic over its length prefixes, so the
raw tables here carry envelopes and addresses only. The base58 instruction text is decoded with list arithmetic:
each digit multiplies a little-endian list of 32-bit limbs by 58 and adds
itself, carrying from limb to limb; the limbs are then written out as hex
and every leading ``'1'`` adds one zero byte. The test suite runs these
against the DataFrame jobs.
"""

from __future__ import annotations

# Bitcoin base58 alphabet, in digit order.
_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Type byte (two lower-case hex digits) and name of each instruction.
_TYPE_NAMES = (
    ("00", "createCredential"),
    ("01", "createSchema"),
    ("02", "changeSchemaStatus"),
    ("03", "changeAuthorizedSigners"),
    ("04", "changeSchemaDescription"),
    ("05", "changeSchemaVersion"),
    ("06", "createAttestation"),
    ("07", "closeAttestation"),
    ("09", "tokenizeSchema"),
    ("0a", "createTokenizedAttestation"),
    ("0b", "closeTokenizedAttestation"),
    ("e4", "emitEvent"),
)

_TYPE_CASE = "CASE first_byte " + " ".join(f"WHEN '{b}' THEN '{n}'" for b, n in _TYPE_NAMES) + " ELSE 'unknown' END"

_CANDIDATES = f"""
ins AS (
    SELECT DISTINCT block_number, position, transaction_index, instruction_address, accounts, data
    FROM block_instructions
    WHERE program_id = '{{program_id}}' AND (is_committed IS NULL OR is_committed)
),
blk AS (SELECT block_number, min(block_time) AS block_time FROM blocks GROUP BY block_number),
tx AS (
    SELECT DISTINCT block_number, transaction_index, coalesce(signatures[1], '') AS transaction_hash
    FROM block_transactions
),
digits AS (
    SELECT ins.*, blk.block_time, coalesce(tx.transaction_hash, '') AS transaction_hash,
           length(data) - length(ltrim(data, '1')) AS zero_bytes,
           list_transform(string_split(ltrim(data, '1'), ''), lambda ch: instr('{_ALPHABET}', ch) - 1) AS ds
    FROM ins JOIN blk USING (block_number)
    LEFT JOIN tx USING (block_number, transaction_index)
),
limbs AS (
    SELECT *,
           CASE WHEN ltrim(data, '1') = '' THEN []::UBIGINT[]
                WHEN list_min(ds) < 0 THEN NULL
                ELSE list_reduce(ds, lambda acc, d: list_transform(
                    [list_reduce(acc, lambda st, limb: {{
                        'out': list_append(st.out, (limb * 58 + st.c) % 4294967296),
                        'c': (limb * 58 + st.c) // 4294967296}}, {{'out': []::UBIGINT[], 'c': d::UBIGINT}})],
                    lambda r: CASE WHEN r.c > 0 THEN list_append(r.out, r.c) ELSE r.out END)[1],
                    []::UBIGINT[]) END AS ls
    FROM digits
),
decoded AS (
    SELECT *,
           CASE WHEN ls IS NULL THEN NULL
                ELSE repeat('00', zero_bytes::INTEGER) || regexp_replace(
                    array_to_string(list_transform(list_reverse(ls), lambda l: printf('%08x', l)), ''),
                    '^(00)+', '') END AS hex
    FROM limbs
),
candidates AS (
    SELECT block_number AS slot, make_timestamp(block_time * 1000000) AS timestamp, transaction_hash,
           transaction_index, instruction_address, accounts, data, hex,
           coalesce(substr(hex, 1, 2), '') AS first_byte
    FROM decoded
),
typed AS (SELECT *, {_TYPE_CASE} AS instruction_type FROM candidates)
"""

CLASSIFY_INSTRUCTIONS_SQL = f"""
WITH {_CANDIDATES}
SELECT slot, timestamp, transaction_hash, transaction_index, instruction_address, first_byte, instruction_type
FROM typed
"""

INSTRUCTIONS_FLAT_SQL = f"""
WITH {_CANDIDATES}
SELECT slot, timestamp, instruction_type, transaction_hash, transaction_index, instruction_address, accounts,
       unhex(hex) AS payload
FROM typed WHERE instruction_type <> 'unknown'
"""

FILTER_BY_ACCOUNTS_SQL = f"""
WITH {_CANDIDATES}
SELECT slot, timestamp, instruction_type, transaction_hash, transaction_index, instruction_address, accounts,
       unhex(hex) AS payload
FROM typed WHERE instruction_type = 'createAttestation' AND accounts[4] = '{{schema}}'
"""

EVENTS_RAW_SQL = f"""
WITH {_CANDIDATES}
SELECT slot, timestamp, instruction_type, transaction_hash, coalesce(accounts[1], '') AS event_authority,
       '' AS event_data
FROM typed WHERE instruction_type = 'emitEvent'
"""

# A tokenization needs its eight size bytes after the type byte.
TOKENIZATION_RAW_SQL = f"""
WITH {_CANDIDATES}
SELECT slot, timestamp, instruction_type, transaction_hash,
       coalesce(accounts[4], '') AS schema_pda, coalesce(accounts[3], '') AS credential_pda,
       coalesce(accounts[2], '') AS authority, coalesce(accounts[5], '') AS mint_pda,
       CAST(('0x' || substr(hex, 17, 2) || substr(hex, 15, 2) || substr(hex, 13, 2) || substr(hex, 11, 2)
             || substr(hex, 9, 2) || substr(hex, 7, 2) || substr(hex, 5, 2) || substr(hex, 3, 2))::UBIGINT
            AS DECIMAL(20, 0)) AS max_size,
       coalesce(accounts[6], '') AS sas_pda
FROM typed WHERE instruction_type = 'tokenizeSchema' AND length(hex) >= 18
"""


def statements(program_id: str, schema: str) -> dict[str, str]:
    """The statements above for one program address (and, for the account
    filter, one schema address), by job name."""
    named = {
        "classify_instructions": CLASSIFY_INSTRUCTIONS_SQL,
        "instructions_flat": INSTRUCTIONS_FLAT_SQL,
        "filter_by_accounts": FILTER_BY_ACCOUNTS_SQL,
        "events_raw": EVENTS_RAW_SQL,
        "tokenization_raw": TOKENIZATION_RAW_SQL,
    }
    return {name: sql.replace("{program_id}", program_id).replace("{schema}", schema) for name, sql in named.items()}


def _u32(at: str) -> str:
    """Little-endian u32 at byte offset ``at`` of ``hex``; NULL past the end."""
    o = f"2 * ({at})"
    return (
        f"TRY_CAST('0x' || substr(hex, {o} + 7, 2) || substr(hex, {o} + 5, 2) || substr(hex, {o} + 3, 2)"
        f" || substr(hex, {o} + 1, 2) AS UBIGINT)::BIGINT"
    )


def _after_string(at: str) -> str:
    """Offset just past a length-prefixed string or byte string at ``at``;
    -1 when it does not fit."""
    return f"CASE WHEN ({at}) < 0 OR ({at}) + 4 > n THEN -1 ELSE ({at}) + 4 + {_u32(at)} END"


def _after_strings(at: str) -> str:
    """Offset just past a count-prefixed list of strings at ``at``; -1 when
    it does not fit (each string needs at least its 4 length bytes)."""
    count = _u32(at)
    step = "CASE WHEN o < 0 OR o + 4 > n THEN -1 ELSE o + 4 + " + _u32("o") + " END"
    return (
        f"CASE WHEN ({at}) < 0 OR ({at}) + 4 > n THEN -1 "
        f"WHEN 4 * {count} > n - ({at}) - 4 THEN -1 "
        f"ELSE list_reduce(range({count}), lambda o, i: {step}, ({at}) + 4) END"
    )


def _fits(end: str) -> str:
    return f"(({end}) >= 0 AND ({end}) <= n)"


# Offsets just past each field, layer by layer (-1 once a field does not
# fit), then whether each listed payload holds every field of its layout;
# trailing bytes are allowed. a*: fields from byte 1 (strings, byte strings,
# string lists); b*: issue fields after the 32-byte nonce.
_DECODE_CHECK = f"""
sized AS (SELECT *, length(hex) // 2 AS n FROM typed WHERE instruction_type <> 'unknown' AND hex IS NOT NULL),
s1 AS (SELECT *, {_after_string('1')} AS a1, {_after_string('33')} AS b1 FROM sized),
s2 AS (SELECT *, {_after_string('a1')} AS a2, CASE WHEN b1 < 0 THEN -1 ELSE b1 + 8 END AS b2 FROM s1),
s3 AS (SELECT *, {_after_string('a2')} AS a3, {_after_string('b2')} AS b3 FROM s2),
s4 AS (SELECT *, {_after_strings('a3')} AS a4, {_after_string('b3')} AS b4, {_after_strings('a1')} AS v1 FROM s3),
s5 AS (SELECT *, {_after_string('b4')} AS b5 FROM s4),
checked AS (
    SELECT *, CASE instruction_type
        WHEN 'createCredential' THEN {_fits("CASE WHEN a1 < 0 OR a1 + 4 > n THEN -1 ELSE a1 + 4 + 32 * " + _u32("a1") + " END")}
        WHEN 'createSchema' THEN {_fits("a4")}
        WHEN 'changeSchemaStatus' THEN n >= 2
        WHEN 'changeAuthorizedSigners' THEN {_fits("CASE WHEN n < 5 THEN -1 ELSE 5 + 32 * " + _u32("1") + " END")}
        WHEN 'changeSchemaDescription' THEN {_fits("a1")}
        WHEN 'changeSchemaVersion' THEN {_fits("v1")}
        WHEN 'createAttestation' THEN {_fits("b2")}
        WHEN 'tokenizeSchema' THEN n >= 9
        WHEN 'createTokenizedAttestation' THEN {_fits("CASE WHEN b5 < 0 THEN -1 ELSE b5 + 2 END")}
        ELSE TRUE END AS decodes
    FROM s5
),
ok AS (SELECT * FROM checked WHERE decodes),
credentials_raw AS (
    SELECT slot, timestamp, instruction_type, transaction_hash,
           coalesce(CASE instruction_type WHEN 'createCredential' THEN accounts[2] ELSE accounts[3] END, '')
               AS credential_pda,
           coalesce(CASE instruction_type WHEN 'createCredential' THEN accounts[3] ELSE accounts[2] END, '')
               AS authority
    FROM ok WHERE instruction_type IN ('createCredential', 'changeAuthorizedSigners')
),
schemas_raw AS (
    SELECT slot, timestamp, instruction_type, transaction_hash,
           coalesce(CASE instruction_type WHEN 'changeSchemaStatus' THEN accounts[3]
                                          WHEN 'changeSchemaVersion' THEN accounts[5] ELSE accounts[4] END, '')
               AS schema_pda,
           coalesce(CASE instruction_type WHEN 'changeSchemaStatus' THEN accounts[2] ELSE accounts[3] END, '')
               AS credential_pda,
           coalesce(CASE instruction_type WHEN 'changeSchemaStatus' THEN accounts[1] ELSE accounts[2] END, '')
               AS authority,
           CASE WHEN instruction_type = 'changeSchemaStatus' AND substr(hex, 3, 2) <> '00' THEN 1 ELSE 0 END
               AS is_paused
    FROM ok WHERE instruction_type IN ('createSchema', 'changeSchemaStatus', 'changeSchemaDescription',
                                       'changeSchemaVersion')
),
attestations_raw AS (
    SELECT slot, timestamp, instruction_type, transaction_hash,
           coalesce(CASE WHEN instruction_type LIKE 'close%' THEN accounts[4] ELSE accounts[5] END, '')
               AS attestation_pda,
           coalesce(accounts[3], '') AS credential_pda,
           CASE WHEN instruction_type LIKE 'close%' THEN '' ELSE coalesce(accounts[4], '') END AS schema_pda,
           coalesce(accounts[2], '') AS authority,
           CASE WHEN instruction_type IN ('createTokenizedAttestation', 'closeTokenizedAttestation') THEN 1 ELSE 0 END
               AS is_tokenized
    FROM ok WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation', 'closeAttestation',
                                       'closeTokenizedAttestation')
),
tokenization_raw AS (
    SELECT slot, timestamp, instruction_type, transaction_hash FROM ok WHERE instruction_type = 'tokenizeSchema'
),
events_raw AS (
    SELECT slot, timestamp, instruction_type, transaction_hash FROM ok WHERE instruction_type = 'emitEvent'
)"""

DECODE_REJECTS_SQL = f"""
WITH {_CANDIDATES}, {_DECODE_CHECK}
SELECT slot, timestamp, '' AS instruction_type, transaction_hash, transaction_index, instruction_address, data,
       'data is not base58' AS reason
FROM typed WHERE hex IS NULL
UNION ALL
SELECT slot, timestamp, instruction_type, transaction_hash, transaction_index, instruction_address, data,
       'truncated ' || instruction_type || ' payload' AS reason
FROM checked WHERE NOT decodes
"""


def _hour(ts: str) -> str:
    return f"make_timestamp((epoch({ts})::BIGINT // 3600) * 3600 * 1000000)"


CREDENTIALS_SUMMARY_SQL = f"""
WITH {_CANDIDATES}, {_DECODE_CHECK}
SELECT {_hour("timestamp")} AS hour, authority, count(*)::BIGINT AS total_credentials
FROM credentials_raw WHERE instruction_type = 'createCredential' GROUP BY ALL
"""

SCHEMAS_SUMMARY_SQL = f"""
WITH {_CANDIDATES}, {_DECODE_CHECK}
SELECT {_hour("timestamp")} AS hour, credential_pda, count(*)::BIGINT AS total_schemas,
       count(CASE WHEN is_paused = 0 THEN 1 END)::BIGINT AS active_schemas
FROM schemas_raw WHERE instruction_type = 'createSchema' GROUP BY ALL
"""

ATTESTATIONS_HOURLY_SUMMARY_SQL = f"""
WITH {_CANDIDATES}, {_DECODE_CHECK}
SELECT {_hour("timestamp")} AS hour, schema_pda, count(*)::BIGINT AS total_issued,
       count(CASE WHEN is_tokenized = 1 THEN 1 END)::BIGINT AS tokenized_count
FROM attestations_raw WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation') GROUP BY ALL
"""


def _over_raw_tables(report_sql: str, as_of: str) -> str:
    """A report's SQL over the raw tables derived above from the landed
    block tables (only envelope and account columns are derived, which is
    all these reports read)."""
    body = report_sql.strip().replace("$as_of", f"TIMESTAMP '{as_of}'")
    if body.upper().startswith("WITH "):
        body = ", " + body[5:]
    else:
        body = " " + body
    return f"WITH RECURSIVE {_CANDIDATES}, {_DECODE_CHECK}{body}"


# Reports that read only envelopes and account addresses of the raw tables.
ENVELOPE_REPORTS = (
    "table_status",
    "data_summary",
    "instruction_distribution",
    "core_instruction_counts",
    "daily_activity",
    "closure_patterns",
    "recent_activity",
    "data_freshness",
    "authority_influence",
    "authority_influence_corrected",
    "authority_overview",
    "authority_overview_corrected",
    "authority_totals",
    "authority_totals_corrected",
)


def statements(program_id: str, schema: str, as_of: str) -> dict[str, str]:
    """The statements of this module for one program address (the account
    filter also takes one schema address; clock reports an ``as_of``), by
    job name."""
    from attestlake.plans.report_sql import REPORT_SQL

    named = {
        "classify_instructions": CLASSIFY_INSTRUCTIONS_SQL,
        "instructions_flat": INSTRUCTIONS_FLAT_SQL,
        "filter_by_accounts": FILTER_BY_ACCOUNTS_SQL,
        "events_raw": EVENTS_RAW_SQL,
        "tokenization_raw": TOKENIZATION_RAW_SQL,
        "decode_rejects": DECODE_REJECTS_SQL,
        "credentials_summary": CREDENTIALS_SUMMARY_SQL,
        "schemas_summary": SCHEMAS_SUMMARY_SQL,
        "attestations_hourly_summary": ATTESTATIONS_HOURLY_SUMMARY_SQL,
    }
    for name in ENVELOPE_REPORTS:
        named[name] = _over_raw_tables(REPORT_SQL[name], as_of)
    return {name: sql.replace("{program_id}", program_id).replace("{schema}", schema) for name, sql in named.items()}
