"""Sessions of audit records, whatever the order in which they arrive."""

import datetime as dt

import pytest

from cratedig.plans import jobs
from cratedig.streaming import sessions as SS
from cratedig.testing import diff
from tests.conftest import data_dir
from tests.fixtures import frame


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_sql(spark, sf):
    assert diff(jobs.audit_sessions(spark, data_dir(sf)), SS.AUDIT_SESSIONS_SQL, data_dir(sf)) == ""


def test_late_records_join_sessions(spark, scratch):
    """Made-up records in two deliveries; the stream stops in between."""
    def at(hour, minute):
        return dt.datetime(2024, 3, 31, hour, minute)

    def arrive(*records):
        rows = [(table, "INSERT", actor, ts, at(20, 0)) for actor, table, ts in records]
        frame(spark, "audit_changes", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in/audit_changes.parquet")
        return {tuple(r) for r in jobs.audit_sessions(spark, f"{scratch}/in", f"{scratch}/run").collect()}

    first = arrive(("ann", "owns", at(1, 10)), ("ann", "owns", at(1, 50)), ("ann", "wants", at(3, 20)), ("bo", "owns", at(1, 0)), ("bo", "owns", at(2, 0)), (None, "owns", at(1, 0)))
    bo = {("bo", at(1, 0), at(1, 0), 1, 1), ("bo", at(2, 0), at(2, 0), 1, 1)}
    assert first == {("ann", at(1, 10), at(1, 50), 2, 1), ("ann", at(3, 20), at(3, 20), 1, 1)} | bo
    assert arrive(("ann", "owns", at(2, 50)), ("ann", "users", at(0, 30))) == {("ann", at(0, 30), at(1, 50), 3, 2), ("ann", at(2, 50), at(3, 20), 2, 2)} | bo
    assert arrive(("ann", "owns", at(2, 20))) == {("ann", at(0, 30), at(3, 20), 6, 3)} | bo
