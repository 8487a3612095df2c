"""Version keys that last, and facts that find the version valid at their time."""

from __future__ import annotations

import datetime as dt
import random
from lakeload.operators.version_keys import VersionKeys

DAY = dt.datetime(2020, 1, 1)


def versions(spark, rows):
    return spark.createDataFrame([(k, DAY + dt.timedelta(days=d)) for k, d in rows], "k long, effective timestamp")


def numbers(keys):
    return {(r.k, (r.effective - DAY).days): r.sk for r in keys.table.read().collect()}


def test_a_version_keeps_its_number(spark, scratch):
    keys = VersionKeys(spark, scratch, "k", buckets=4)
    keys.add(versions(spark, [(i, 0) for i in range(30)]))
    first = numbers(keys)
    # Later batches bring versions, repeat some, and no longer have others.
    keys.add(versions(spark, [(i, d) for i in range(20, 60) for d in (0, 3)] * 2))
    second = numbers(keys)
    assert first.items() <= second.items() and len(second) == 30 + 30 + 40
    assert len(set(second.values())) == len(second) and min(second.values()) > 0
    before = keys.table.versions()
    keys.add(versions(spark, [(i, 0) for i in range(30)]))
    assert numbers(keys) == second and keys.table.versions() == before
