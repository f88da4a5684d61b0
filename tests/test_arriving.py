"""Instructions as ingest takes them in: context by place, and none lost without a block."""

import re

from attestlake.operators.instructions import arriving_candidates, program_candidates
from attestlake.sources.landed import BLOCK_INSTRUCTIONS, BLOCK_TRANSACTIONS, BLOCKS, BlockFeed


def feed(spark):
    # Made up for the test: block 2 and the transaction (1, 1) never arrive, block 1 comes twice.
    one = [(1, 0, 0, [0], "P", ["a"], "2", True), (1, 1, 1, [1], "P", ["b"], "3", None)]
    rest = [(2, 0, 0, [0], "P", ["c"], "4", True), (1, 2, 0, [2], "Q", ["d"], "5", True)]
    return BlockFeed(
        spark.createDataFrame([(1, "h", 60), (1, "h", 60)], BLOCKS),
        spark.createDataFrame([(1, 0, ["s"]), (1, 0, ["s"])], BLOCK_TRANSACTIONS),
        spark.createDataFrame(one + one + rest, BLOCK_INSTRUCTIONS),
    )


def test_instructions_without_block_are_kept_apart(spark):
    rows = arriving_candidates(feed(spark), "P")
    held = rows.where("timestamp IS NOT NULL")
    assert sorted(held.collect()) == sorted(program_candidates(feed(spark), "P").collect())
    assert sorted(r[:2] for r in held.select("position", "transaction_hash").collect()) == [(0, "s"), (1, "")]
    assert [r[:] for r in rows.where("timestamp IS NULL").select("slot", "data").collect()] == [(2, "4")]


def test_whole_instructions_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = arriving_candidates(feed(spark), "P")
        plan = rows._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.M)
    assert len(moved) > 1 and sum("data#" in columns for columns in moved) == 1
