"""Who relates to whom: trust between addresses, issuers run by one operator, schemas that ask for the same data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attestlake.layouts import SAS_INSTRUCTIONS
from attestlake.operators.components import connected_components
from attestlake.operators.tables import RawTables
from attestlake.plans.registry import schema_registry
from attestlake.sources.scratch import materialise

PASSED_ON = 0.85
# Ranks are final once no member's changes by a larger share of it.
SETTLED = 1e-6


def authority_rank(t: RawTables, passed_on: float = PASSED_ON) -> DataFrame:
    """Rank of every address by who attested it, where well-attested authorities count for more.

    Every tokenized attestation is a vote of its authority for its recipient. A
    member has an equal part of 1 - ``passed_on``, and is passed ``passed_on`` of
    the ranks of those who vote for it, shared by votes. Members without votes
    of their own pass theirs to all alike.

    Most addresses only receive. What they pass on follows from the sum of all
    ranks, which is 1, so the repeated steps are over the authorities alone.
    """
    votes = materialise(
        t.placed("attestations_raw")
        .where("instruction_type = 'createTokenizedAttestation'")
        .where("authority != '' AND recipient != '' AND authority != recipient")
        .groupBy("authority", "recipient")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    given = votes.groupBy("authority").agg(F.sum("votes").alias("given"))
    received = votes.groupBy(F.col("recipient").alias("address")).agg(F.sum("votes").alias("votes"))
    members = materialise(
        given.withColumnRenamed("authority", "address")
        .join(received, "address", "full")
        .select("address", F.col("given").isNotNull().alias("is_authority"), F.coalesce("votes", F.lit(0)).alias("votes"))
    )
    n = members.count()
    shares = materialise(votes.join(given, "authority").select("authority", "recipient", (F.col("votes") / F.col("given")).alias("share")))
    voters = members.where("is_authority").select("address")
    between = materialise(shares.join(voters.withColumnRenamed("address", "recipient"), "recipient", "left_semi"))

    def passed(edges: DataFrame, ranks: DataFrame) -> DataFrame:
        return (
            edges.join(ranks.withColumnRenamed("address", "authority"), "authority")
            .groupBy(F.col("recipient").alias("address"))
            .agg(F.sum(F.col("share") * F.col("trust_rank")).alias("passed"))
        )

    def to_all(of_voters: float) -> float:
        return ((1 - passed_on) + passed_on * (1 - of_voters)) / max(n, 1)

    ranks = voters.withColumn("trust_rank", F.lit(1 / max(n, 1)))
    of_voters, change = voters.count() / max(n, 1), 1.0
    while change > SETTLED:
        rank = F.lit(to_all(of_voters)) + passed_on * F.coalesce("passed", F.lit(0.0))
        ranks = materialise(
            ranks.withColumnRenamed("trust_rank", "before")
            .join(passed(between, ranks), "address", "left")
            .select("address", rank.alias("trust_rank"), "before")
        )
        shift = F.max(F.abs(F.col("trust_rank") - F.col("before")) / F.col("trust_rank"))
        of_voters, change = (v or 0.0 for v in ranks.agg(F.sum("trust_rank"), shift).first())
        ranks = ranks.drop("before")
    rank = F.lit(to_all(of_voters)) + passed_on * F.coalesce("passed", F.lit(0.0))
    return members.join(passed(shares, ranks), "address", "left").select("address", "is_authority", "votes", rank.alias("trust_rank"))


def similar_schemas(t: RawTables, tenths: int = 7) -> DataFrame:
    """Pairs of field sets that share at least ``tenths`` of ten of their names.

    Names are ordered from the rarest on. Of two sets that overlap this much, a
    rare name near the beginning of one is near that of the other, so only sets
    that share such a name are compared, and never all pairs.
    """
    fields = F.array_sort(F.array_distinct("field_names")).alias("fields")
    sets = materialise(
        schema_registry(t).where(F.size("field_names") > 0).groupBy(fields).agg(F.count(F.lit(1)).alias("schemas"))
    )
    names = sets.select("fields", F.explode("fields").alias("name"))
    frequency = names.groupBy("name").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("fields").orderBy("held", "name"))
    # With n names, at least ceil(n * tenths / 10) are shared, so one of the first others + 1 is.
    size = F.size("fields")
    first = size - F.ceil(size * tenths / F.lit(10.0)) + 1
    prefixes = names.join(frequency, "name").withColumn("place", place).where(F.col("place") <= first)
    prefixes = prefixes.select("name", "fields")
    a, b = (prefixes.select("name", F.col("fields").alias(f"fields_{side}")) for side in "ab")
    pairs = (
        a.join(b, "name")
        .where("fields_a < fields_b")
        .where(F.least(F.size("fields_a"), F.size("fields_b")) * 10 >= F.greatest(F.size("fields_a"), F.size("fields_b")) * tenths)
        .select("fields_a", "fields_b")
        .distinct()
    )
    shared = F.size(F.array_intersect("fields_a", "fields_b"))
    either = F.size("fields_a") + F.size("fields_b") - shared
    found = pairs.where(shared * 10 >= either * tenths).withColumn("overlap", shared / either)
    for side in "ab":
        found = found.join(sets.select(F.col("fields").alias(f"fields_{side}"), F.col("schemas").alias(f"schemas_{side}")), f"fields_{side}")
    return found.select("fields_a", "fields_b", "overlap", "schemas_a", "schemas_b")


def issuer_groups(flat: DataFrame) -> DataFrame:
    """Addresses that act as one operator, as they pay for each other's instructions.

    ``flat`` are instructions with their type and accounts. Each links its payer
    with its authority, if it names both; groups are what such links connect
    over any number of steps. One row per address: the group's smallest address,
    its size, whether the address is an authority, and how many of the group are.
    """
    paid = [layout for layout in SAS_INSTRUCTIONS if {"payer", "authority"} <= set(layout.accounts)]

    def account(name: str) -> Column:
        positions = F.create_map(*[F.lit(v) for layout in paid for v in (layout.name, layout.position(name))])
        return F.get("accounts", positions[F.col("instruction_type")])

    # One row for each two addresses, however often one pays for the other.
    links = materialise(
        flat.where(F.col("instruction_type").isin([layout.name for layout in paid]))
        .select(account("payer").alias("a"), account("authority").alias("b"))
        .where("a != '' AND b != ''")
        .distinct()
    )
    addresses = (
        links.select(F.col("a").alias("address"), F.lit(False).alias("is_authority"))
        .union(links.select("b", F.lit(True)))
        .groupBy("address")
        .agg(F.max("is_authority").alias("is_authority"))
    )
    roots = connected_components(links).select(F.col("node").alias("address"), "root")
    members = materialise(
        addresses.join(roots, "address", "left").select("address", F.coalesce("root", "address").alias("group_address"), "is_authority")
    )
    groups = members.groupBy("group_address").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_if("is_authority").alias("group_authorities")
    )
    return members.join(groups, "group_address").select(
        "address", "group_address", "group_size", "is_authority", "group_authorities"
    )
