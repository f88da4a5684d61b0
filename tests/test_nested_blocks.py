"""Nested block records flatten to the landed tables and decode."""

from __future__ import annotations

import json
import os

from attestlake.plans.pipeline import SasPipeline
from attestlake.sources.nested import flatten_blocks, read_nested_blocks

# A made-up program address and two made-up blocks; the second is delivered
# twice, the third has no instructions and no transactions.
PROGRAM = "Prog1111111111111111111111111111111111111111"


def _blocks():
    create = {"transactionIndex": 7, "instructionAddress": [0], "programId": PROGRAM, "accounts": ["p", "c", "a"],
              "data": "1DpR9uRAxCzqBREzgkmzuc1XC9A88eJZ1WYAjQCP4RyagojNkaKSkce75EX"}
    status = {"transactionIndex": 9, "instructionAddress": [1, 0], "programId": PROGRAM, "accounts": ["a", "c", "s"],
              "data": "9r", "isCommitted": True}
    other = {"transactionIndex": 9, "instructionAddress": [1], "programId": "Other", "accounts": [], "data": "9r"}
    return [
        {"header": {"number": 10, "hash": "h10", "timestamp": 1750000000},
         "transactions": [{"transactionIndex": 7, "signatures": ["sig7", "sig7b"]}], "instructions": [create]},
        {"header": {"number": 11, "hash": "h11", "timestamp": 1750000400},
         "transactions": [{"transactionIndex": 9, "signatures": []}], "instructions": [other, status]},
        {"header": {"number": 11, "hash": "h11", "timestamp": 1750000400},
         "transactions": [{"transactionIndex": 9, "signatures": []}], "instructions": [other, status]},
        {"header": {"number": 12, "hash": "h12", "timestamp": 1750000800}},
    ]


def test_nested_blocks_flatten_and_decode(spark, scratch):
    path = os.path.join(scratch, "blocks.json")
    with open(path, "w") as fh:
        for b in _blocks():
            fh.write(json.dumps(b) + "\n")
    feed = flatten_blocks(read_nested_blocks(spark, path))
    assert feed.blocks.count() == 4
    rows = sorted((r.block_number, r.position, r.program_id) for r in feed.instructions.collect())
    assert rows == [(10, 0, PROGRAM), (11, 0, "Other"), (11, 0, "Other"), (11, 1, PROGRAM), (11, 1, PROGRAM)]
    tables = SasPipeline(feed, PROGRAM).raw_tables()
    creds = tables.credentials.collect()
    assert [(r.name, r.credential_pda, r.authority, r.transaction_hash) for r in creds] == [("KYC", "c", "a", "sig7")]
    schemas = tables.schemas.collect()
    assert [(r.instruction_type, r.is_paused, r.schema_pda, r.transaction_hash) for r in schemas] == [
        ("changeSchemaStatus", 1, "s", "")
    ]


def test_json_landing_reads_like_parquet(spark, scratch):
    import pyarrow.parquet as pq

    from attestlake.sources.landed import read_blocks
    from landing import PROGRAM as LANDED_PROGRAM, data_dir

    src = data_dir("sf0.001")
    for table in ("blocks", "block_transactions", "block_instructions"):
        frame = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pandas()
        frame.to_json(os.path.join(scratch, f"{table}.json"), orient="records", lines=True)
    from_json = SasPipeline(read_blocks(spark, scratch, fmt="json"), LANDED_PROGRAM).flat()
    from_parquet = SasPipeline(read_blocks(spark, src), LANDED_PROGRAM).flat()
    key = ["slot", "transaction_index", "instruction_type", "transaction_hash"]
    assert sorted(tuple(r) for r in from_json.select(*key).collect()) == sorted(
        tuple(r) for r in from_parquet.select(*key).collect()
    )
