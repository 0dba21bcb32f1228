"""Streams: arrival-order numbering, restarts without double counting, late records, atomic uploads."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StringType, StructField, StructType
from cratedig.plans import jobs
from cratedig.streaming import audit as SA
from cratedig.streaming import owns as SO
from cratedig.streaming.batch_log import TableLog
from cratedig.streaming.sources import stream_table
from tests.fixtures import OWNED, catalog, feeds, frame, write_feeds

D = dt.datetime


def _arrive(spark, folder, name, rows, idx):
    """Add one file of rows to the table folder the stream watches."""
    frame(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _run(start, *args):
    q = start(*args)
    q.awaitTermination()


def test_audit_stream_numbers_in_arrival_order_across_restarts(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    first = [
        ("owns", "INSERT", "noa", D(2024, 1, 2), D(2024, 1, 2, 0, 5)),
        ("owns", "INSERT", "noa", D(2024, 1, 2), D(2024, 1, 2, 0, 5)),
        ("wants", "DELETE", "sol", D(2024, 1, 1), D(2024, 1, 3)),
        (None, "UPDATE", "sol", D(2024, 1, 1), D(2024, 1, 3)),
        ("users", "UPDATE", "x" * 101, D(2024, 1, 1), D(2024, 1, 3)),
    ]
    _arrive(spark, src, "audit_changes", first, 0)
    changes = stream_table(spark, src, "audit_changes")
    _run(SA.start_audit_stream, changes, sink, ckpt)
    log = SA.audit_log(spark, sink)
    assert sorted((r.id, r.table_name) for r in log.collect()) == [(1, "owns"), (2, "owns"), (3, "wants")]
    late = [("albums", "insert", "loader", D(2023, 6, 1), D(2024, 2, 1))]
    _arrive(spark, src, "audit_changes", late, 1)
    _run(SA.start_audit_stream, stream_table(spark, src, "audit_changes"), sink, ckpt)
    _run(SA.start_audit_stream, stream_table(spark, src, "audit_changes"), sink, ckpt)
    rows = sorted((r.id, r.table_name) for r in SA.audit_log(spark, sink).collect())
    assert rows == [(1, "owns"), (2, "owns"), (3, "wants"), (4, "albums")]
    quarantine = spark.read.parquet(f"{sink}/quarantine/*")
    assert sorted(r.failed_rule for r in quarantine.collect()) == ["actor_too_long", "table_name_null"]


def test_daily_activity_counts_late_records_once(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _arrive(spark, src, "audit_changes", [("owns", "INSERT", "noa", D(2024, 3, 1, 10), D(2024, 3, 1, 10))] * 2, 0)
    _run(SA.start_daily_activity, stream_table(spark, src, "audit_changes"), sink, ckpt)
    late = [("owns", "INSERT", "sol", D(2024, 3, 1, 23), D(2024, 5, 1)), ("owns", "DELETE", "sol", D(2024, 5, 1), D(2024, 5, 1))]
    _arrive(spark, src, "audit_changes", late, 1)
    _run(SA.start_daily_activity, stream_table(spark, src, "audit_changes"), sink, ckpt)
    _run(SA.start_daily_activity, stream_table(spark, src, "audit_changes"), sink, ckpt)
    got = {(str(r.change_date), r.operation): r.n_changes for r in SA.daily_activity(spark, sink).collect()}
    assert got == {("2024-03-01", "INSERT"): 3, ("2024-05-01", "DELETE"): 1}


def test_owned_stream_equals_batch_build_and_stops_on_unknown_edition(spark, scratch):
    f = feeds(spark)
    cat = catalog(spark)
    src = f"{scratch}/in"
    for i, row in enumerate(f["owned_feed"].collect()):
        _arrive(spark, src, "owned_feed", [tuple(row)], i)
    stream = stream_table(spark, src, "owned_feed", max_files_per_trigger=3)
    _run(SO.start_owned_stream, stream, f["member_feed"], cat.editions, f"{scratch}/sink", f"{scratch}/ckpt")
    got = SO.owns_table(spark, f"{scratch}/sink")
    assert got.exceptAll(cat.owns).count() == 0 and cat.owns.exceptAll(got).count() == 0
    _arrive(spark, src, "owned_feed", [("noa", "Low Tide", "1971", "1999", "UK", "Vinyl", "NM")], 99)
    with pytest.raises(StreamingQueryException):
        _run(SO.start_owned_stream, stream_table(spark, src, "owned_feed"), f["member_feed"], cat.editions,
             f"{scratch}/sink", f"{scratch}/ckpt")


def test_owned_stream_year_errors_only_for_known_members(spark, scratch):
    f = feeds(spark)
    cat = catalog(spark)
    src = f"{scratch}/in"
    rows = [tuple(r) for r in f["owned_feed"].collect()] + [("ghost", "Low Tide", "19x1", "1984", "UK", "Vinyl", "M")]
    _arrive(spark, src, "owned_feed", rows, 0)
    _run(SO.start_owned_stream, stream_table(spark, src, "owned_feed"), f["member_feed"], cat.editions,
         f"{scratch}/sink", f"{scratch}/ckpt")
    got = SO.owns_table(spark, f"{scratch}/sink")
    assert got.exceptAll(cat.owns).count() == 0 and cat.owns.exceptAll(got).count() == 0
    _arrive(spark, src, "owned_feed", [("noa", "Low Tide", "19x1", "1984", "UK", "Vinyl", "M")], 1)
    with pytest.raises(StreamingQueryException):
        _run(SO.start_owned_stream, stream_table(spark, src, "owned_feed"), f["member_feed"], cat.editions,
             f"{scratch}/sink", f"{scratch}/ckpt")


def test_jobs_go_on_in_the_folder_of_a_stopped_run(spark, scratch):
    """Every stream job, run again with its folder, adds what arrived since and repeats nothing."""
    src = write_feeds(spark, f"{scratch}/in", owned_feed=OWNED[:4])
    _arrive(spark, src, "audit_changes", [("owns", "INSERT", "noa", D(2024, 1, 2), D(2024, 1, 2))] * 2, 0)
    header = (1, 1, "usuario;titulo;ano;edicion;pais;formato;estado")
    _arrive(spark, src, "upload_lines", [header, (1, 2, "noa;Low Tide;1971;1984;UK;Vinyl;EX")], 0)
    runs = {job: f"{scratch}/{job.__name__}" for job in
            (jobs.audit_stream, jobs.audit_daily_activity, jobs.owned_stream_upsert, jobs.upload_stream_merge)}
    for job, run in runs.items():
        job(spark, src, run=run)
    # A marker that a crash left unfinished lies beside the finished ones under a temporary name.
    with open(f"{runs[jobs.audit_stream]}/sink/_commits/.{1:020d}.json.0", "w"):
        pass
    _arrive(spark, src, "audit_changes", [("wants", "DELETE", "sol", D(2024, 1, 2), D(2024, 1, 3))], 1)
    _arrive(spark, src, "upload_lines", [(2, *header[1:]), (2, 2, "noa;Low Tide;1971;1984;UK;Vinyl;G")], 1)
    _arrive(spark, src, "owned_feed", OWNED[4:], 1)
    for _ in range(2):
        got = {job: job(spark, src, run=run) for job, run in runs.items()}
    log = sorted((r.id, r.table_name) for r in got[jobs.audit_stream].collect())
    assert log == [(1, "owns"), (2, "owns"), (3, "wants")]
    assert sorted(r.n_changes for r in got[jobs.audit_daily_activity].collect()) == [1, 2]
    owns, want = got[jobs.owned_stream_upsert], catalog(spark).owns
    assert owns.exceptAll(want).count() == 0 and want.exceptAll(owns).count() == 0
    low_tide = got[jobs.upload_stream_merge].where("username = 'noa' AND title = 'Low Tide'").collect()
    assert [r.grade for r in low_tide] == ["G"]


def test_table_log_reads_few_folders_after_many_batches(spark, scratch):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    log = TableLog(f"{scratch}/sink", ["k"], schema, compact_every=2)
    assert log.table(spark).count() == 0
    for i in range(6):
        log.upsert(spark, i, spark.createDataFrame([("all", i), (f"only {i}", i)], schema))
    assert {(r.k, r.n) for r in log.table(spark).collect()} == {("all", 5), *((f"only {i}", i) for i in range(6))}
    assert len(log.last_meta(spark)["folders"]) <= 2


def test_table_of_one_folder_is_read_as_it_is(spark, scratch):
    log = TableLog(f"{scratch}/log", ["k"], StructType([StructField("k", StringType()), StructField("v", LongType())]))
    log.upsert(spark, 0, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"))
    assert "Exchange" not in log.table(spark)._jdf.queryExecution().executedPlan().toString()
    log.upsert(spark, 1, spark.createDataFrame([("b", 3)], "k string, v long"))
    assert sorted(map(tuple, log.table(spark).collect())) == [("a", 1), ("b", 3)]
