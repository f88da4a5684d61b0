"""Account reads and logged events as plain SQL over the landed tables.

DuckDB SQL statements of what :mod:`attestlake.operators.accounts` returns,
read straight from ``account_snapshots`` and ``program_logs`` (registered
as views under those names); ``{program_id}`` is the program address. Bytes
are handled as lower-case hex text: byte ``i`` (from 0) is the two hex
digits at ``2i + 1``; little-endian integers reverse their bytes before a
hex cast. A 32-byte address is shown in base58 by long division of its four
64-bit limbs by 58, one digit per step of a recursive query, plus one
``'1'`` per leading zero byte. The test suite runs these against the
DataFrame jobs.
"""

from __future__ import annotations

# Bitcoin base58 alphabet, in digit order.
_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _u(hexcol: str, byte: str, n: int) -> str:
    """Unsigned little-endian integer of ``n`` bytes at byte offset ``byte``."""
    parts = " || ".join(f"substr({hexcol}, 2 * ({byte}) + {2 * k + 1}, 2)" for k in reversed(range(n)))
    return f"('0x' || {parts})::UBIGINT"


def _base58(addresses: str) -> str:
    """CTEs turning ``addresses(aid, h)`` (64 hex digits each) into
    ``b58(aid, address)``."""
    limbs = ", ".join(f"('0x' || substr(h, {16 * i + 1}, 16))::UHUGEINT AS l{i}" for i in range(4))
    return f"""
    addr_in AS ({addresses}),
    digits AS (
        SELECT aid, {limbs}, '' AS out, length(h) - length(ltrim(h, '0')) AS zero_hex FROM addr_in
        UNION ALL
        SELECT aid, q0, q1, q2, q3, substr('{_ALPHABET}', (r3 + 1)::INTEGER, 1) || out, zero_hex
        FROM (
            SELECT aid, out, zero_hex,
                   l0 // 58 AS q0, l0 % 58 AS r0,
                   (r0 * 18446744073709551616 + l1) // 58 AS q1, (r0 * 18446744073709551616 + l1) % 58 AS r1,
                   (r1 * 18446744073709551616 + l2) // 58 AS q2, (r1 * 18446744073709551616 + l2) % 58 AS r2,
                   (r2 * 18446744073709551616 + l3) // 58 AS q3, (r2 * 18446744073709551616 + l3) % 58 AS r3
            FROM digits
            WHERE l0 <> 0 OR l1 <> 0 OR l2 <> 0 OR l3 <> 0
        )
    ),
    b58 AS (
        SELECT aid, repeat('1', (zero_hex // 2)::INTEGER) || out AS address
        FROM digits WHERE l0 = 0 AND l1 = 0 AND l2 = 0 AND l3 = 0
    )"""


CLOSE_EVENTS_SQL = f"""
WITH RECURSIVE
src AS (
    SELECT DISTINCT block_number, transaction_index, log_index, lower(substr(message, 3)) AS h
    FROM program_logs
    WHERE program_id = '{{program_id}}' AND kind = 'data'
      AND regexp_full_match(message, '0[xX]([0-9a-fA-F]{{2}})*')
),
sized AS (
    SELECT *, length(h) // 2 AS n FROM src WHERE length(h) // 2 >= 37
),
body AS (
    SELECT *, {_u("h", "33", 4)} AS claim_len FROM sized
),
ok AS (
    SELECT row_number() OVER () AS aid, * FROM body WHERE n >= 37 + claim_len
),
{_base58("SELECT aid, substr(h, 3, 64) AS h FROM ok")}
SELECT ok.block_number, ok.transaction_index, ok.log_index,
       ('0x' || substr(ok.h, 1, 2))::INTEGER AS discriminator,
       b58.address AS schema_pda,
       unhex(substr(ok.h, 75, 2 * ok.claim_len::BIGINT)) AS attestation_data
FROM ok JOIN b58 USING (aid)
"""


def _fields(kind: str) -> str:
    """One row per (read slot, address) of an account type, body as hex."""
    return f"""
    SELECT DISTINCT snapshot_slot, address, lower(hex(data)) AS h FROM account_snapshots
    WHERE account_type = '{kind}' AND owner = '{{program_id}}'
    """


ATTESTATION_ACCOUNTS_SQL = f"""
WITH RECURSIVE
src AS ({_fields("attestation")}),
sized AS (SELECT *, length(h) // 2 AS n FROM src WHERE length(h) // 2 >= 100),
body AS (SELECT *, {_u("h", "96", 4)} AS data_len FROM sized),
ok AS (
    SELECT row_number() OVER () AS rid, * FROM body WHERE n >= 100 + data_len + 32 + 8 + 32
),
addrs AS (
    SELECT rid * 8 + 0 AS aid, substr(h, 1, 64) AS h FROM ok
    UNION ALL SELECT rid * 8 + 1, substr(h, 65, 64) FROM ok
    UNION ALL SELECT rid * 8 + 2, substr(h, 129, 64) FROM ok
    UNION ALL SELECT rid * 8 + 3, substr(h, 2 * (100 + data_len::BIGINT) + 1, 64) FROM ok
    UNION ALL SELECT rid * 8 + 4, substr(h, 2 * (100 + data_len::BIGINT + 32 + 8) + 1, 64) FROM ok
),
{_base58("SELECT * FROM addrs")}
SELECT ok.snapshot_slot, ok.address,
       a0.address AS nonce, a1.address AS credential, a2.address AS schema,
       unhex(substr(ok.h, 201, 2 * ok.data_len::BIGINT)) AS data,
       a3.address AS signer,
       ({_u("ok.h", "100 + ok.data_len::BIGINT + 32", 8)}::HUGEINT
        - CASE WHEN {_u("ok.h", "100 + ok.data_len::BIGINT + 32", 8)} >= 9223372036854775808
               THEN 18446744073709551616 ELSE 0 END)::BIGINT AS expiry,
       a4.address AS token_account
FROM ok
JOIN b58 a0 ON a0.aid = ok.rid * 8 + 0
JOIN b58 a1 ON a1.aid = ok.rid * 8 + 1
JOIN b58 a2 ON a2.aid = ok.rid * 8 + 2
JOIN b58 a3 ON a3.aid = ok.rid * 8 + 3
JOIN b58 a4 ON a4.aid = ok.rid * 8 + 4
"""


def _blob(hexcol: str, byte: str, length: str) -> str:
    return f"unhex(substr({hexcol}, 2 * ({byte}) + 1, 2 * ({length})))"


CREDENTIAL_ACCOUNTS_SQL = f"""
WITH RECURSIVE
src AS ({_fields("credential")}),
sized AS (SELECT *, length(h) // 2 AS n FROM src WHERE length(h) // 2 >= 36),
named AS (SELECT *, {_u("h", "32", 4)}::BIGINT AS name_len FROM sized),
counted AS (
    SELECT *, {_u("h", "36 + name_len", 4)}::BIGINT AS signer_count FROM named WHERE n >= 40 + name_len
),
ok AS (
    SELECT row_number() OVER () AS rid, * FROM counted WHERE n >= 40 + name_len + 32 * signer_count
),
signer_slots AS (SELECT rid, unnest(range(signer_count)) AS idx FROM ok),
addrs AS (
    SELECT rid::VARCHAR || ':a' AS aid, substr(h, 1, 64) AS h FROM ok
    UNION ALL
    SELECT s.rid::VARCHAR || ':' || s.idx::VARCHAR, substr(ok.h, 2 * (40 + ok.name_len + 32 * s.idx) + 1, 64)
    FROM signer_slots s JOIN ok USING (rid)
),
{_base58("SELECT * FROM addrs")},
signers AS (
    SELECT s.rid, list(b.address ORDER BY s.idx) AS authorized_signers
    FROM signer_slots s JOIN b58 b ON b.aid = s.rid::VARCHAR || ':' || s.idx::VARCHAR
    GROUP BY s.rid
)
SELECT ok.snapshot_slot, ok.address, a.address AS authority, {_blob("ok.h", "36", "ok.name_len")} AS name,
       coalesce(signers.authorized_signers, []::VARCHAR[]) AS authorized_signers
FROM ok
JOIN b58 a ON a.aid = ok.rid::VARCHAR || ':a'
LEFT JOIN signers ON signers.rid = ok.rid
"""

SCHEMA_ACCOUNTS_SQL = f"""
WITH RECURSIVE
src AS ({_fields("schema")}),
sized AS (SELECT *, length(h) // 2 AS n FROM src WHERE length(h) // 2 >= 36),
l1 AS (SELECT *, {_u("h", "32", 4)}::BIGINT AS name_len FROM sized WHERE n >= 40),
l2 AS (SELECT *, {_u("h", "36 + name_len", 4)}::BIGINT AS desc_len FROM l1 WHERE n >= 40 + name_len),
l3 AS (
    SELECT *, {_u("h", "40 + name_len + desc_len", 4)}::BIGINT AS layout_len FROM l2
    WHERE n >= 44 + name_len + desc_len
),
l4 AS (
    SELECT *, {_u("h", "44 + name_len + desc_len + layout_len", 4)}::BIGINT AS fields_len FROM l3
    WHERE n >= 48 + name_len + desc_len + layout_len
),
ok AS (
    SELECT row_number() OVER () AS rid, *, 48 + name_len + desc_len + layout_len + fields_len AS tail FROM l4
    WHERE n >= 50 + name_len + desc_len + layout_len + fields_len
),
{_base58("SELECT rid AS aid, substr(h, 1, 64) AS h FROM ok")}
SELECT ok.snapshot_slot, ok.address, b58.address AS credential,
       {_blob("ok.h", "36", "ok.name_len")} AS name,
       {_blob("ok.h", "40 + ok.name_len", "ok.desc_len")} AS description,
       {_blob("ok.h", "44 + ok.name_len + ok.desc_len", "ok.layout_len")} AS layout,
       {_blob("ok.h", "48 + ok.name_len + ok.desc_len + ok.layout_len", "ok.fields_len")} AS field_names,
       ('0x' || substr(ok.h, 2 * ok.tail + 1, 2))::INTEGER <> 0 AS is_paused,
       ('0x' || substr(ok.h, 2 * ok.tail + 3, 2))::INTEGER AS version
FROM ok JOIN b58 ON b58.aid = ok.rid
"""


def statements(program_id: str) -> dict[str, str]:
    """The statements above for one program address, by job name."""
    named = {
        "decode_event_logs": CLOSE_EVENTS_SQL,
        "credential_accounts": CREDENTIAL_ACCOUNTS_SQL,
        "schema_accounts": SCHEMA_ACCOUNTS_SQL,
        "attestation_accounts": ATTESTATION_ACCOUNTS_SQL,
    }
    return {name: sql.replace("{program_id}", program_id) for name, sql in named.items()}
