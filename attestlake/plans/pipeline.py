"""Assemble the decode pipeline: block feed -> candidates -> raw tables.

``SasPipeline`` holds the lazily built stages for one feed and program, so
that several outputs of one job share a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from attestlake.operators.instructions import classify_instructions, instructions_flat, program_candidates
from attestlake.operators.tables import PLACE, RawTables, decode_rejects, decode_sas
from attestlake.sources.landed import BlockFeed


class SasPipeline:
    def __init__(self, feed: BlockFeed, program_id: str):
        self.feed = feed
        self.program_id = program_id

    @cached_property
    def candidates(self) -> DataFrame:
        return program_candidates(self.feed, self.program_id)

    @cached_property
    def decoded(self) -> DataFrame:
        """Candidates with decoded ``args`` and ``decode_error``."""
        return decode_sas(self.candidates)

    def classify(self) -> DataFrame:
        return classify_instructions(self.candidates)

    def flat(self) -> DataFrame:
        return instructions_flat(self.candidates)

    def raw_tables(self) -> RawTables:
        return RawTables.from_candidates(self.candidates)

    def rejects(self) -> DataFrame:
        return decode_rejects(self.decoded).drop(PLACE[0])
