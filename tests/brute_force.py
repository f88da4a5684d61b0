"""Straightforward single-process decoding of the landed feed, for tests.

Written independently of the library, row by row with plain dictionaries
and ``struct``: it reads the Parquet files with pyarrow, walks every
instruction in Python and builds the raw tables, the rejects and the
instruction labels as lists of tuples. Tests compare the Spark jobs with
it on small inputs.
"""

from __future__ import annotations

import json
import re
import os
import struct
from datetime import datetime, timezone

import pyarrow.parquet as pq

ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

NAMES = {
    0x00: "createCredential",
    0x01: "createSchema",
    0x02: "changeSchemaStatus",
    0x03: "changeAuthorizedSigners",
    0x04: "changeSchemaDescription",
    0x05: "changeSchemaVersion",
    0x06: "createAttestation",
    0x07: "closeAttestation",
    0x09: "tokenizeSchema",
    0x0A: "createTokenizedAttestation",
    0x0B: "closeTokenizedAttestation",
    0xE4: "emitEvent",
}


def b58_to_bytes(text: str) -> bytes | None:
    value = 0
    for ch in text:
        digit = ALPHABET.find(ch)
        if digit < 0:
            return None
        value = value * 58 + digit
    lead = 0
    while lead < len(text) and text[lead] == "1":
        lead += 1
    body = b""
    while value > 0:
        body = bytes([value % 256]) + body
        value //= 256
    return b"\x00" * lead + body


def bytes_to_b58(raw: bytes) -> str:
    value = int.from_bytes(raw, "big")
    out = ""
    while value > 0:
        value, r = divmod(value, 58)
        out = ALPHABET[r] + out
    lead = 0
    while lead < len(raw) and raw[lead] == 0:
        lead += 1
    return "1" * lead + out


class Short(Exception):
    pass


class Cursor:
    def __init__(self, data: bytes, pos: int):
        self.data, self.pos = data, pos

    def raw(self, n):
        if self.pos + n > len(self.data):
            raise Short()
        b = self.data[self.pos : self.pos + n]
        self.pos += n
        return b

    def u8(self):
        return self.raw(1)[0]

    def u16(self):
        return struct.unpack("<H", self.raw(2))[0]

    def u32(self):
        return struct.unpack("<I", self.raw(4))[0]

    def u64(self):
        return struct.unpack("<Q", self.raw(8))[0]

    def i64(self):
        return struct.unpack("<q", self.raw(8))[0]

    def blob(self):
        return self.raw(self.u32())

    def text(self):
        return self.blob().decode("utf-8", errors="replace")

    def addr(self):
        return bytes_to_b58(self.raw(32))

    def many(self, fn):
        return [fn() for _ in range(self.u32())]


def claim_text(raw: bytes) -> str:
    if len(raw) == 0:
        return ""
    text = raw.decode("utf-8", errors="replace")

    def bad(_):
        raise ValueError()

    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=bad)
        return text
    except RecursionError:
        return text if collapses(text) else raw.hex()
    except ValueError:
        return raw.hex()


def collapses(text: str) -> bool:
    """Whether nested text is JSON: its innermost values become 0 again and again."""
    flat = re.sub(r'"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', "s", text)
    flat = re.sub(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null", "0", flat)
    flat, before = re.sub(r"[ \t\n\r]+", "", flat), None
    while flat != before:
        before, flat = flat, re.sub(r"\[([0s](,[0s])*)?\]|\{(s:[0s](,s:[0s])*)?\}", "0", flat)
    return flat in ("0", "s")


def _rows(path):
    return pq.read_table(path).to_pylist()


def landed(folder: str) -> dict[str, list[dict]]:
    return {
        t: _rows(os.path.join(folder, f"{t}.parquet"))
        for t in ("blocks", "block_transactions", "block_instructions", "program_logs", "account_snapshots")
    }


def ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def candidates(data: dict, program: str) -> list[dict]:
    times = {}
    for b in data["blocks"]:
        times.setdefault(b["block_number"], b["block_time"])
    hashes = {}
    for t in data["block_transactions"]:
        key = (t["block_number"], t["transaction_index"])
        if key not in hashes:
            sigs = t["signatures"] or []
            hashes[key] = sigs[0] if sigs else ""
    seen = set()
    out = []
    for ins in data["block_instructions"]:
        key = (ins["block_number"], ins["position"])
        if ins["program_id"] != program or ins["is_committed"] is False:
            continue
        if key in seen:
            continue
        seen.add(key)
        if ins["block_number"] not in times:
            continue
        payload = b58_to_bytes(ins["data"])
        first = "" if not payload else "%02x" % payload[0]
        name = NAMES.get(payload[0], "unknown") if payload else "unknown"
        out.append(
            dict(
                slot=ins["block_number"],
                timestamp=ts(times[ins["block_number"]]),
                transaction_hash=hashes.get((ins["block_number"], ins["transaction_index"]), ""),
                transaction_index=ins["transaction_index"],
                instruction_address=list(ins["instruction_address"]),
                accounts=list(ins["accounts"]),
                data=ins["data"],
                payload=payload,
                first_byte=first,
                instruction_type=name,
            )
        )
    return out


def _acc(accounts, i):
    return accounts[i] if i < len(accounts) else ""


def decode_all(cands: list[dict]):
    """Raw tables (dict of lists of tuples) and rejects."""
    tables = {k: [] for k in ("credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw", "events_raw")}
    rejects = []
    for c in cands:
        env = (c["slot"], c["timestamp"], c["instruction_type"], c["transaction_hash"])
        a = c["accounts"]
        p = c["payload"]
        if p is None:
            rejects.append((c["slot"], c["timestamp"], "", c["transaction_hash"], c["transaction_index"],
                            tuple(c["instruction_address"]), c["data"]))
            continue
        t = c["instruction_type"]
        if t == "unknown":
            continue
        cur = Cursor(p, 1)
        try:
            if t == "createCredential":
                name = cur.text()
                signers = cur.many(cur.addr)
                tables["credentials_raw"].append(env + (_acc(a, 1), _acc(a, 2), name, tuple(signers), ()))
            elif t == "changeAuthorizedSigners":
                signers = cur.many(cur.addr)
                tables["credentials_raw"].append(env + (_acc(a, 2), _acc(a, 1), "", tuple(signers), ()))
            elif t == "createSchema":
                name, desc, layout = cur.text(), cur.text(), cur.blob()
                fields = cur.many(cur.text)
                tables["schemas_raw"].append(env + (_acc(a, 3), _acc(a, 2), _acc(a, 1), name, desc, "", layout.hex(),
                                                    tuple(fields), 0, 0, "", ""))
            elif t == "changeSchemaStatus":
                paused = 1 if cur.u8() != 0 else 0
                tables["schemas_raw"].append(env + (_acc(a, 2), _acc(a, 1), _acc(a, 0), "", "", "", "", (), paused, 0,
                                                    "", ""))
            elif t == "changeSchemaDescription":
                desc = cur.text()
                tables["schemas_raw"].append(env + (_acc(a, 3), _acc(a, 2), _acc(a, 1), "", desc, "", "", (), 0, 0,
                                                    "", ""))
            elif t == "changeSchemaVersion":
                layout = cur.blob()
                fields = cur.many(cur.text)
                tables["schemas_raw"].append(env + (_acc(a, 4), _acc(a, 2), _acc(a, 1), "", "", "", layout.hex(),
                                                    tuple(fields), 0, 0, _acc(a, 3), _acc(a, 4)))
            elif t in ("createAttestation", "createTokenizedAttestation"):
                nonce, claim, expiry = cur.addr(), cur.blob(), cur.i64()
                tok = t == "createTokenizedAttestation"
                if tok:
                    tname, uri, sym, space = cur.text(), cur.text(), cur.text(), cur.u16()
                    extra = (1, tname, uri, sym, space, _acc(a, 7), _acc(a, 6), _acc(a, 10), _acc(a, 9))
                else:
                    extra = (0, "", "", "", 0, "", "", "", "")
                tables["attestations_raw"].append(env + (_acc(a, 4), _acc(a, 2), _acc(a, 3), _acc(a, 1), nonce,
                                                         claim_text(claim), expiry) + extra)
            elif t in ("closeAttestation", "closeTokenizedAttestation"):
                tok = t == "closeTokenizedAttestation"
                tables["attestations_raw"].append(env + (_acc(a, 3), _acc(a, 2), "", _acc(a, 1), "", "", 0,
                                                         1 if tok else 0, "", "", "", 0,
                                                         _acc(a, 7) if tok else "", "", "", ""))
            elif t == "tokenizeSchema":
                size = cur.u64()
                tables["tokenization_raw"].append(env + (_acc(a, 3), _acc(a, 2), _acc(a, 1), _acc(a, 4), size,
                                                         _acc(a, 5)))
            elif t == "emitEvent":
                tables["events_raw"].append(env + (_acc(a, 0), ""))
        except Short:
            rejects.append((c["slot"], c["timestamp"], t, c["transaction_hash"], c["transaction_index"],
                            tuple(c["instruction_address"]), c["data"]))
    return tables, rejects


def account_rows(data: dict, program: str, kind: str) -> list[tuple]:
    seen = set()
    out = []
    for row in data["account_snapshots"]:
        if row["account_type"] != kind or row["owner"] != program:
            continue
        key = (row["snapshot_slot"], row["address"])
        if key in seen:
            continue
        seen.add(key)
        cur = Cursor(row["data"], 0)
        try:
            if kind == "credential":
                vals = (cur.addr(), cur.blob(), tuple(cur.many(cur.addr)))
            elif kind == "schema":
                vals = (cur.addr(), cur.blob(), cur.blob(), cur.blob(), cur.blob(), cur.u8() != 0, cur.u8())
            else:
                vals = (cur.addr(), cur.addr(), cur.addr(), cur.blob(), cur.addr(), cur.i64(), cur.addr())
        except Short:
            continue
        out.append(key + vals)
    return out


def event_rows(data: dict, program: str) -> list[tuple]:
    seen = set()
    out = []
    for row in data["program_logs"]:
        if row["program_id"] != program or row["kind"] != "data":
            continue
        key = (row["block_number"], row["transaction_index"], row["log_index"])
        if key in seen:
            continue
        seen.add(key)
        msg = row["message"]
        if not (msg.startswith("0x") or msg.startswith("0X")):
            continue
        body = msg[2:]
        if len(body) % 2 or any(ch not in "0123456789abcdefABCDEF" for ch in body):
            continue
        cur = Cursor(bytes.fromhex(body), 0)
        try:
            vals = (cur.u8(), cur.addr(), cur.blob())
        except Short:
            continue
        out.append(key + vals)
    return out
