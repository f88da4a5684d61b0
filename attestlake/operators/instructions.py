"""From the landed block feed to one row per attestation-program instruction.

Steps, all DataFrame operations:

1. keep committed instructions of one program (``is_committed`` true or
   NULL) -- these predicates reach the Parquet scan;
2. count a redelivered block once: instruction rows equal in
   ``(block_number, position)`` are copies (partial aggregation drops most
   copies before the shuffle);
3. attach the block time (inner join: an instruction whose block row never
   arrived is not part of the feed) and the first signature of the owning
   transaction, matched on ``(block_number, transaction_index)``, else '';
4. decode the base58 data once into ``payload`` and label the first byte.

The two joins are equi-joins on the block key; with adaptive execution on,
Spark broadcasts a side only when its measured size is under the broadcast
threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.functions.base58 import base58_decode
from attestlake.layouts import SAS_BY_NAME, SAS_INSTRUCTIONS, InstructionLayout
from attestlake.sources.landed import BlockFeed

UNKNOWN = "unknown"

FLAT_COLUMNS = [
    "slot",
    "timestamp",
    "instruction_type",
    "transaction_hash",
    "transaction_index",
    "instruction_address",
    "accounts",
    "payload",
]


def is_committed() -> Column:
    """Whether an instruction took effect; the feed leaves this NULL for some that did."""
    return F.col("is_committed") | F.col("is_committed").isNull()


def select_instructions(instructions: DataFrame, program_id: str) -> DataFrame:
    """Committed instructions of one program, one row per (block, position)."""
    return (
        instructions.where((F.col("program_id") == F.lit(program_id)) & is_committed())
        .select("block_number", "position", "transaction_index", "instruction_address", "accounts", "data")
        # Copies of a redelivered block are identical rows, so de-duplicating
        # whole rows keeps one per (block_number, position). Grouping by every
        # column with no aggregate buffer stays a hash aggregate whose partial
        # step drops copies inside each input partition before the shuffle,
        # so even a block delivered many times does not pile up on one task
        # (a key-only dropDuplicates would also carry the array columns
        # through a sort-based aggregate).
        .distinct()
    )


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per block number with its time as a UTC timestamp."""
    return (
        blocks.select("block_number", "block_time")
        .dropDuplicates(["block_number"])
        .select("block_number", F.timestamp_seconds("block_time").alias("timestamp"))
    )


def transaction_hashes(transactions: DataFrame) -> DataFrame:
    """First signature of each (block, transaction index), '' if none.

    Grouping by the join keys tells the optimizer that they are unique, so a
    plan that never reads the hash loses the join and the scan with it.
    """
    signature = F.coalesce(F.get(F.col("signatures"), 0), F.lit(""))
    return transactions.groupBy("block_number", "transaction_index").agg(F.min(signature).alias("transaction_hash"))


def attach_context(
    instructions: DataFrame, blocks: DataFrame, transactions: DataFrame, keep_blockless: bool = False
) -> DataFrame:
    """Add ``slot``, ``timestamp`` and ``transaction_hash`` to instructions.

    Those without a block are left out, or kept with a NULL ``timestamp``.
    """
    with_time = instructions.join(block_times(blocks), "block_number", "left" if keep_blockless else "inner")
    with_tx = with_time.join(transaction_hashes(transactions), ["block_number", "transaction_index"], "left")
    return with_tx.withColumn("transaction_hash", F.coalesce("transaction_hash", F.lit(""))).withColumnRenamed(
        "block_number", "slot"
    )


def type_names(layouts: Sequence[InstructionLayout] = SAS_INSTRUCTIONS) -> Column:
    """map<first byte as lower-case hex, instruction name> literal."""
    pairs = []
    for layout in layouts:
        pairs += [F.lit(layout.discriminator.hex()), F.lit(layout.name)]
    return F.create_map(*pairs)


def classify(df: DataFrame, layouts: Sequence[InstructionLayout] = SAS_INSTRUCTIONS) -> DataFrame:
    """Add ``first_byte`` (two hex digits, '' for empty or undecodable data)
    and ``instruction_type`` ('unknown' for an unlisted byte)."""
    first = F.coalesce(F.lower(F.hex(F.substring(F.col("payload"), 1, 1))), F.lit(""))
    return df.withColumn("first_byte", first).withColumn(
        "instruction_type", F.coalesce(F.try_element_at(type_names(layouts), F.col("first_byte")), F.lit(UNKNOWN))
    )


def program_candidates(feed: BlockFeed, program_id: str) -> DataFrame:
    """Every committed instruction of the program in a delivered block.

    Columns: slot, position, timestamp, transaction_hash, transaction_index,
    instruction_address, accounts, data, payload (NULL when ``data`` is not
    base58), first_byte, instruction_type. Base58 decoding runs once per
    instruction, after de-duplication.
    """
    selected = select_instructions(feed.instructions, program_id)
    return _with_payload(attach_context(selected, feed.blocks, feed.transactions))


def arriving_candidates(feed: BlockFeed, program_id: str) -> DataFrame:
    """As :func:`program_candidates`, with the instructions whose block is still
    missing, which have a NULL ``timestamp``.

    Time and hash are looked up for the places of transactions alone, so whole
    instructions are shuffled once, however large their data. The price is a
    second scan of the feed.
    """
    place = ["block_number", "transaction_index"]
    places = feed.instructions.where((F.col("program_id") == F.lit(program_id)) & is_committed()).select(*place).distinct()
    context = attach_context(places, feed.blocks, feed.transactions, keep_blockless=True)
    selected = select_instructions(feed.instructions.repartition(*place), program_id)
    with_ctx = selected.join(context.withColumnRenamed("slot", "block_number"), place, "left")
    return _with_payload(with_ctx.withColumnRenamed("block_number", "slot"))


def _with_payload(with_ctx: DataFrame) -> DataFrame:
    decoded = with_ctx.withColumn("payload", base58_decode("data"))
    return classify(decoded).select(
        "slot",
        "position",
        "timestamp",
        "transaction_hash",
        "transaction_index",
        "instruction_address",
        "accounts",
        "data",
        "payload",
        "first_byte",
        "instruction_type",
    )


def classify_instructions(candidates: DataFrame) -> DataFrame:
    """Every candidate with its first byte and type name."""
    return candidates.select(
        "slot", "timestamp", "transaction_hash", "transaction_index", "instruction_address", "first_byte",
        "instruction_type",
    )


def instructions_flat(candidates: DataFrame) -> DataFrame:
    """Candidates whose first byte names a known instruction."""
    return candidates.where(F.col("instruction_type") != F.lit(UNKNOWN)).select(*FLAT_COLUMNS)


def filter_by_accounts(
    flat: DataFrame,
    instruction_type: str,
    accounts: Mapping[str, Sequence[str]],
    layouts: Mapping[str, InstructionLayout] = SAS_BY_NAME,
) -> DataFrame:
    """Instructions of one type whose named accounts hold given addresses.

    Each name resolves to a position through the type's layout (positions
    0 to 9 only); the account there must exist and equal one of the listed
    addresses exactly. Several names combine with AND; an empty list
    matches nothing; an empty mapping keeps every row of the type. Long
    lists become a hash-set lookup (``InSet``) evaluated in generated code.
    """
    layout = layouts[instruction_type]
    cond = F.col("instruction_type") == F.lit(instruction_type)
    for name, addresses in accounts.items():
        pos = layout.position(name)
        if pos > 9:
            raise ValueError(f"account {name!r} is at position {pos}; only positions 0 to 9 can be filtered")
        addresses = list(addresses)
        if not addresses:
            return flat.where(F.lit(False))
        cond = cond & F.coalesce(F.get(F.col("accounts"), pos).isin(addresses), F.lit(False))
    return flat.where(cond)
