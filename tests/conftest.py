from __future__ import annotations

import os
import sys
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)

from landing import AS_OF, PROGRAM, START  # tests/ is on the path from here on


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("attestlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="attestlake-ckpt-"))
    session.conf.set("spark.attestlake.programId", PROGRAM)
    session.conf.set("spark.attestlake.asOf", AS_OF)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="attestlake-test-")


@pytest.fixture()
def tables(spark):
    """Build raw tables from rows that name only the columns that matter."""
    from attestlake.operators.tables import TABLE_NAMES, RawTables
    from attestlake.plans.ingest import _placed_schemas

    blank = {"string": "", "int": 0, "bigint": 0, "timestamp": START, "decimal(20,0)": 0}

    def build(**events):
        frames = []
        for name in TABLE_NAMES:
            schema = _placed_schemas(spark)[name]
            rows = []
            for event in events.get(name, []):
                event = {"timestamp": START + timedelta(hours=event["slot"]), **event}
                rows.append([event.get(f.name, blank.get(f.dataType.simpleString(), [])) for f in schema.fields])
            frames.append(spark.createDataFrame(rows, schema))
        return RawTables.of(*frames)

    return build
