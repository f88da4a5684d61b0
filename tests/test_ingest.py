"""Batch and streaming ingest: idempotent writes, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from landing import PROGRAM, data_dir

from attestlake.plans import ingest
from attestlake.plans.ingest import OUTPUT_NAMES, ingest_blocks, read_outputs
from attestlake.sources.landed import read_blocks
from attestlake.streaming.ingest import ingest_stream


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def _content(spark, root):
    out = {}
    for name, df in read_outputs(spark, root, register_views=False).items():
        out[name] = Counter(tuple(str(v) for v in r) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def batch_root(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="attestlake-batch-")
    counts = _counts(ingest_blocks(read_blocks(spark, data_dir("sf0.001")), PROGRAM, root))
    return root, counts


def test_batch_counts_every_output(batch_root):
    _, counts = batch_root
    assert set(counts) == set(OUTPUT_NAMES)
    assert counts["attestations_raw"] > 0 and counts["credentials_summary"] > 0


def test_batch_rerun_changes_nothing(spark, batch_root):
    root, counts = batch_root
    before = _content(spark, root)
    again = _counts(ingest_blocks(read_blocks(spark, data_dir("sf0.001")), PROGRAM, root))
    assert again == counts
    assert _content(spark, root) == before


def _middle_slot(spark):
    return int(spark.read.parquet(os.path.join(data_dir("sf0.001"), "blocks.parquet")).approxQuantile("block_number", [0.5], 0)[0])


def test_overlapping_ranges_in_any_order_equal_one_run(spark, scratch, batch_root):
    whole, counts = batch_root
    middle = _middle_slot(spark)
    root = os.path.join(scratch, "out")
    ingest_blocks(read_blocks(spark, data_dir("sf0.001"), from_slot=middle), PROGRAM, root)
    got = ingest_blocks(read_blocks(spark, data_dir("sf0.001"), to_slot=middle + 10**6), PROGRAM, root)
    assert _counts(got) == counts
    assert _content(spark, root) == _content(spark, whole)


@pytest.mark.parametrize("lost", ["attestations_raw", "schemas_summary"])
def test_run_after_a_crash_between_writes_completes_the_outputs(spark, scratch, batch_root, monkeypatch, lost):
    whole, _ = batch_root
    root = os.path.join(scratch, "out")
    write = ingest.append_rows

    def failing(df, root, name, *slot, **options):
        if name == lost:
            raise OSError("disk is gone")
        write(df, root, name, *slot, **options)

    monkeypatch.setattr(ingest, "append_rows", failing)
    with pytest.raises(OSError):
        ingest_blocks(read_blocks(spark, data_dir("sf0.001")), PROGRAM, root)
    monkeypatch.undo()
    ingest_blocks(read_blocks(spark, data_dir("sf0.001")), PROGRAM, root)
    assert _content(spark, root) == _content(spark, whole)


def test_unwritten_outputs_read_as_empty(spark, scratch):
    outs = read_outputs(spark, os.path.join(scratch, "nothing"), register_views=False)
    assert set(outs) == set(OUTPUT_NAMES)
    assert all(df.count() == 0 for df in outs.values())


def test_rollups_match_raw_tables(spark, batch_root):
    root, _ = batch_root
    outs = read_outputs(spark, root, register_views=False)
    issued = outs["attestations_raw"].where("instruction_type in ('createAttestation','createTokenizedAttestation')")
    total = outs["attestations_hourly_summary"].agg({"total_issued": "sum"}).first()[0]
    assert total == issued.count()


def _split_landing(src: str, dst: str, parts: int) -> None:
    """Rewrite the three block tables as ``parts`` files each, with
    instructions in reverse block order (blocks arrive late) and a block
    delivered again in the last file."""
    os.makedirs(dst, exist_ok=True)
    for table in ("blocks", "block_transactions", "block_instructions"):
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        if table == "block_instructions":
            t = t.take(list(reversed(range(t.num_rows))))
        folder = os.path.join(dst, f"{table}.parquet")
        os.makedirs(folder, exist_ok=True)
        step = (t.num_rows + parts - 1) // parts
        for i in range(parts):
            piece = t.slice(i * step, step)
            if i == parts - 1:
                # A redelivered copy of the first rows.
                piece = pa.concat_tables([piece, t.slice(0, min(5, t.num_rows))])
            pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_equals_batch_across_micro_batches_and_restart(spark, scratch, batch_root):
    batch_dir, counts = batch_root
    full = os.path.join(scratch, "full")
    _split_landing(data_dir("sf0.001"), full, 4)
    # First run sees only half of the files; the restart picks up the rest.
    landing = os.path.join(scratch, "landing")
    for table in ("blocks", "block_transactions", "block_instructions"):
        os.makedirs(os.path.join(landing, f"{table}.parquet"))
    root = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")

    def land(indexes):
        for table in ("blocks", "block_transactions", "block_instructions"):
            for i in indexes:
                name = f"part-{i:03d}.parquet"
                data = pq.read_table(os.path.join(full, f"{table}.parquet", name))
                pq.write_table(data, os.path.join(landing, f"{table}.parquet", name))

    land([0, 1])
    ingest_stream(spark, landing, root, checkpoint, PROGRAM, max_files_per_trigger=1).collect()
    land([2, 3])
    got = _counts(ingest_stream(spark, landing, root, checkpoint, PROGRAM, max_files_per_trigger=1))
    assert got == counts
    assert _content(spark, root) == _content(spark, batch_dir)
    # A new checkpoint delivers every file again.
    ingest_stream(spark, landing, root, os.path.join(scratch, "checkpoint-2"), PROGRAM)
    assert _content(spark, root) == _content(spark, batch_dir)


def test_reports_read_ingested_tables(spark, batch_root):
    from attestlake.plans import jobs

    root, _ = batch_root
    direct = sorted(tuple(r) for r in jobs.schema_performance(spark, data_dir("sf0.001")).collect())
    spark.conf.set("spark.attestlake.tablesRoot", root)
    try:
        ingested = sorted(tuple(r) for r in jobs.schema_performance(spark, data_dir("sf0.001")).collect())
    finally:
        spark.conf.unset("spark.attestlake.tablesRoot")
    assert ingested == direct


def test_late_block_counts_in_its_own_hour(spark, scratch):
    """A block that arrives after later hours were rolled up adds to its
    own hour, and only there."""
    src = data_dir("sf0.001")
    ins = pq.read_table(os.path.join(src, "block_instructions.parquet"))
    rows = ins.to_pylist()
    # Pick the block of the first createAttestation-looking program instruction (type byte 06).
    from attestlake.functions.base58 import b58decode

    late = next(
        r["block_number"] for r in rows
        if r["program_id"] == PROGRAM and (b58decode(r["data"]) or b"\x00")[:1] == b"\x06"
    )
    landing = os.path.join(scratch, "landing")
    for table in ("blocks", "block_transactions", "block_instructions"):
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        keep = [r for r in t.to_pylist() if r["block_number"] != late]
        held = [r for r in t.to_pylist() if r["block_number"] == late]
        folder = os.path.join(landing, f"{table}.parquet")
        os.makedirs(folder)
        pq.write_table(pa.Table.from_pylist(keep, schema=t.schema), os.path.join(folder, "part-000.parquet"))
        os.makedirs(os.path.join(scratch, "held", table), exist_ok=True)
        pq.write_table(pa.Table.from_pylist(held, schema=t.schema), os.path.join(scratch, "held", table, "p.parquet"))
    root, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def hourly():
        df = read_outputs(spark, root, register_views=False)["attestations_hourly_summary"]
        return {(r.hour, r.schema_pda): r.total_issued for r in df.collect()}

    ingest_stream(spark, landing, root, checkpoint, PROGRAM).collect()
    before = hourly()
    for table in ("blocks", "block_transactions", "block_instructions"):
        data = pq.read_table(os.path.join(scratch, "held", table, "p.parquet"))
        pq.write_table(data, os.path.join(landing, f"{table}.parquet", "part-001.parquet"))
    ingest_stream(spark, landing, root, checkpoint, PROGRAM).collect()
    after = hourly()
    changed = {k for k in set(before) | set(after) if before.get(k, 0) != after.get(k, 0)}
    assert changed, "the late block's issues must be counted"
    block_time = next(r["block_time"] for r in pq.read_table(os.path.join(src, "blocks.parquet")).to_pylist()
                      if r["block_number"] == late)
    hour = dt.datetime.fromtimestamp(block_time - block_time % 3600, tz=dt.timezone.utc).replace(tzinfo=None)
    assert all(k[0] == hour for k in changed)
    assert all(after[k] > before.get(k, 0) for k in changed)


def test_written_files_hold_the_transaction_hash(spark, batch_root):
    root, _ = batch_root
    written = spark.read.parquet(os.path.join(root, "attestations_raw"))
    assert written.where("length(transaction_hash) > 80").count() > 0.9 * written.count()
    read = read_outputs(spark, root, register_views=False)["attestations_raw"]
    assert Counter(r[0] for r in written.select("transaction_hash").collect()) == Counter(
        r[0] for r in read.select("transaction_hash").collect()
    )


def test_a_later_transaction_completes_the_hash(spark, scratch, batch_root):
    whole, _ = batch_root
    feed, root = read_blocks(spark, data_dir("sf0.001")), os.path.join(scratch, "out")
    nothing = ingest.empty_feed(spark)
    ingest_blocks(type(feed)(feed.blocks, nothing.transactions, feed.instructions), PROGRAM, root)
    assert read_outputs(spark, root, register_views=False)["attestations_raw"].where("transaction_hash != ''").count() == 0
    ingest_blocks(type(feed)(nothing.blocks, feed.transactions, nothing.instructions), PROGRAM, root)
    assert _content(spark, root) == _content(spark, whole)
