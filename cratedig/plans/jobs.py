"""Runnable jobs: each reads the input tables under one folder and returns its result.

Every function takes (spark, base) where `base` holds one Parquet table per
input (<base>/disc_feed.parquet, ...). Parameters default to the standard
report parameters; pass others by keyword.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import accounts as AC
from cratedig.operators import affinity as AF
from cratedig.operators import album_documents as AD
from cratedig.operators import analytics as A
from cratedig.operators import audit as U
from cratedig.operators import catalog_requests as CR
from cratedig.operators import closest as CL
from cratedig.operators import feed_files as FF
from cratedig.operators import feed_quality as Q
from cratedig.operators import integrity as C
from cratedig.operators import normalize as N
from cratedig.operators import ownership_cube as OC
from cratedig.operators import people as PE
from cratedig.operators import reports as R
from cratedig.operators import snapshot_diff as D
from cratedig.operators import stats_upkeep as ST
from cratedig.operators import swaps as SP
from cratedig.operators import uploads as UP
from cratedig.plans import load as L
from cratedig.plans import script as P
from cratedig.plans.catalog import Catalog, Feeds, catalog_from_dir
from cratedig.schema import CATALOG_REQUESTS_SCHEMA, EDITION_KEY, FEED_CHANGES_SCHEMA, FEED_LINES_SCHEMA, FEED_SCHEMAS, INPUT_SCHEMAS, Reference
from cratedig.sources import snapshot as S
from cratedig.sources.feeds import read_table, table_path
from cratedig.streaming import audit as SA
from cratedig.streaming import owns as SO
from cratedig.streaming import sessions as SS
from cratedig.streaming import uploads as SU
from cratedig.streaming import wish_alerts as SW
from cratedig.streaming.sources import stream_table
from cratedig.workspace import new_run_dir, written

# Standard report parameters.
OWNER = "Amparo Villalba Roca"
WISHER = "Ciro Lasheras Mola"
NAME_LIKE = "%G_mez Garc_a%"
GRADES = ("NM", "M")


# Catalog tables ---------------------------------------------------------------

def build_bands(spark: SparkSession, base: str) -> DataFrame:
    return N.build_bands(read_table(spark, base, "disc_feed"))


def build_albums(spark: SparkSession, base: str) -> DataFrame:
    return N.build_albums(read_table(spark, base, "disc_feed"))


def build_album_genres(spark: SparkSession, base: str) -> DataFrame:
    return N.build_album_genres(read_table(spark, base, "disc_feed"))


def build_album_genres_trimmed(spark: SparkSession, base: str) -> DataFrame:
    return N.build_album_genres(read_table(spark, base, "disc_feed"), trim=True)


def build_tracks(spark: SparkSession, base: str) -> DataFrame:
    return N.build_tracks(read_table(spark, base, "track_feed"), read_table(spark, base, "disc_feed"))


def build_editions(spark: SparkSession, base: str) -> DataFrame:
    return N.build_editions(read_table(spark, base, "edition_feed"), read_table(spark, base, "disc_feed"))


def build_users(spark: SparkSession, base: str) -> DataFrame:
    return N.build_users(read_table(spark, base, "member_feed"))


def _checked_table(spark: SparkSession, base: str, name: str, ref: Reference) -> DataFrame:
    """Build one catalog table once into <run>/<name>, then check its reference on the written copy."""
    cat = catalog_from_dir(spark, base)
    path = f"{new_run_dir(spark, name)}/{name}"
    cat.table(name).write.parquet(path)
    written = spark.read.parquet(path)
    C.require_references(cat.with_tables(**{name: written}), [ref])
    return written


def build_owns(spark: SparkSession, base: str) -> DataFrame:
    """Owns, after checking that every kept key is a catalog edition."""
    return _checked_table(spark, base, "owns", Reference("owns", "editions", EDITION_KEY))


def build_wants(spark: SparkSession, base: str) -> DataFrame:
    """Wants, after checking that every kept album key is a catalog album."""
    return _checked_table(spark, base, "wants", Reference("wants", "albums", ("title", "release_year")))


# Standard reports ------------------------------------------------------------

def albums_by_track_count(spark: SparkSession, base: str, more_than: int = 5) -> DataFrame:
    return R.albums_by_track_count(catalog_from_dir(spark, base), more_than)


def owned_by_format(spark: SparkSession, base: str, full_name: str = OWNER, format: str = "Vinyl") -> DataFrame:
    return R.owned_by_format(catalog_from_dir(spark, base), full_name, format)


def longest_albums(spark: SparkSession, base: str) -> DataFrame:
    return R.longest_albums(catalog_from_dir(spark, base))


def wishlist_bands(spark: SparkSession, base: str, full_name: str = WISHER) -> DataFrame:
    return R.wishlist_bands(catalog_from_dir(spark, base), full_name)


def editions_in_year_range(spark: SparkSession, base: str, lo: int = 1970, hi: int = 1972) -> DataFrame:
    return R.editions_in_year_range(catalog_from_dir(spark, base), lo, hi)


def bands_by_genre(spark: SparkSession, base: str, genre: str = "Electronic") -> DataFrame:
    return R.bands_by_genre(catalog_from_dir(spark, base), genre)


def bands_by_genre_distinct(spark: SparkSession, base: str, genre: str = "Electronic") -> DataFrame:
    return R.bands_by_genre(catalog_from_dir(spark, base), genre, distinct=True)


def album_durations(spark: SparkSession, base: str, before: int = 2000) -> DataFrame:
    return R.album_durations(catalog_from_dir(spark, base), before)


def owned_and_wanted(spark: SparkSession, base: str, owner: str = OWNER, wisher: str = WISHER) -> DataFrame:
    return R.owned_and_wanted(catalog_from_dir(spark, base), owner, wisher)


def owned_and_wanted_matching(spark: SparkSession, base: str, owner: str = OWNER, wisher: str = WISHER) -> DataFrame:
    return R.owned_and_wanted(catalog_from_dir(spark, base), owner, wisher, match_album=True)


def owned_by_grade(spark: SparkSession, base: str, name_like: str = NAME_LIKE, grades=GRADES) -> DataFrame:
    return R.owned_by_grade(catalog_from_dir(spark, base), name_like, grades)


def collection_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.collection_stats(catalog_from_dir(spark, base))


def bands_by_edition_count(spark: SparkSession, base: str, more_than: int = 5) -> DataFrame:
    return R.bands_by_edition_count(catalog_from_dir(spark, base), more_than)


def top_collectors(spark: SparkSession, base: str) -> DataFrame:
    return R.top_collectors(catalog_from_dir(spark, base))


def longest_album_per_user(spark: SparkSession, base: str) -> DataFrame:
    return R.longest_album_per_user(catalog_from_dir(spark, base))


def longest_album_per_user_once(spark: SparkSession, base: str) -> DataFrame:
    return R.longest_album_per_user(catalog_from_dir(spark, base), once_per_album=True)


# Collection analytics --------------------------------------------------------

def swap_matches(spark: SparkSession, base: str) -> DataFrame:
    return A.swap_matches(catalog_from_dir(spark, base))


def mutual_swaps(spark: SparkSession, base: str) -> DataFrame:
    return A.mutual_swaps(catalog_from_dir(spark, base))


def swap_plan(spark: SparkSession, base: str) -> DataFrame:
    return SP.swap_plan(catalog_from_dir(spark, base))


def swap_rings(spark: SparkSession, base: str) -> DataFrame:
    return SP.swap_rings(catalog_from_dir(spark, base))


def album_affinity(spark: SparkSession, base: str, min_both: int = 10) -> DataFrame:
    return AF.album_affinity(catalog_from_dir(spark, base), min_both)


def album_documents(spark: SparkSession, base: str) -> DataFrame:
    return AD.album_documents(catalog_from_dir(spark, base))


def ownership_cube(spark: SparkSession, base: str) -> DataFrame:
    """Copies and owners by format, country and decade, and all subtotals; the cells they follow from go to <run>/cells."""
    cells = OC.ownership_cells(catalog_from_dir(spark, base).owns)
    return OC.ownership_cube(written(cells, f"{new_run_dir(spark, 'ownership_cube')}/cells"))


def spare_copies(spark: SparkSession, base: str) -> DataFrame:
    return A.spare_copies(catalog_from_dir(spark, base))


def album_demand(spark: SparkSession, base: str) -> DataFrame:
    return A.album_demand(catalog_from_dir(spark, base))


def most_wanted_albums(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return A.most_wanted_albums(catalog_from_dir(spark, base), k)


def wishlist_availability(spark: SparkSession, base: str) -> DataFrame:
    return A.wishlist_availability(catalog_from_dir(spark, base))


def band_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.band_summary(catalog_from_dir(spark, base))


def genre_ownership(spark: SparkSession, base: str) -> DataFrame:
    return A.genre_ownership(catalog_from_dir(spark, base))


def collector_top_genre(spark: SparkSession, base: str) -> DataFrame:
    return A.collector_top_genre(catalog_from_dir(spark, base))


def format_country_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return A.format_country_breakdown(catalog_from_dir(spark, base))


def grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.grade_distribution(catalog_from_dir(spark, base))


# Feed profiles and integrity -------------------------------------------------

def album_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return Q.album_key_collisions(read_table(spark, base, "disc_feed"))


def shared_emails(spark: SparkSession, base: str) -> DataFrame:
    return Q.shared_emails(N.build_users(read_table(spark, base, "member_feed")))


def same_person(spark: SparkSession, base: str) -> DataFrame:
    return PE.same_person(read_table(spark, base, "member_feed"))


def closest_editions(spark: SparkSession, base: str) -> DataFrame:
    """What owned rows and uploaded lines that name no catalog edition probably meant."""
    parsed, _ = UP.parse_uploads(read_table(spark, base, "upload_lines"))
    described = CL.described_editions(read_table(spark, base, "owned_feed"), parsed)
    return CL.closest_editions(described, catalog_from_dir(spark, base).editions)


def duration_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return Q.duration_anomalies(read_table(spark, base, "track_feed"))


def feed_repeat_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.feed_repeat_counts({n: read_table(spark, base, n) for n in INPUT_SCHEMAS})


def track_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    return Q.track_feed_rejects(read_table(spark, base, "track_feed"), read_table(spark, base, "disc_feed"))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return C.check_not_null(Feeds.from_dir(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Per table whose builder keeps one row per key: keys the feeds supply with conflicting values."""
    feeds = Feeds.from_dir(spark, base)
    disc = feeds["disc_feed"]
    albums = disc.select("title", N.typed_year("release_year"), "cover_url", "band_name")
    checks = [
        ("bands", disc, ["band_name"], ["band_url"]),
        ("albums", albums, ["title", "release_year"], ["cover_url", "band_name"]),
        ("tracks", N.track_rows(feeds["track_feed"], disc), ["track_title", "title", "release_year"], ["duration_s"]),
        ("users", feeds["member_feed"], ["username"], ["full_name", "email", "password"]),
        ("owns", N.owned_rows(feeds["owned_feed"], feeds["member_feed"]), ["username", *EDITION_KEY], ["grade"]),
    ]
    out = None
    for table, rows, key, values in checks:
        part = C.conflict_summary(table, C.key_conflicts(rows, key, values))
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Orphan counts of the seven references.

    The orphan rows themselves are written first, in one job, to <run>/orphans
    (partitioned by child and parent table, each row as JSON); the counts are
    read from that table.
    """
    run = new_run_dir(spark, "check_foreign_key")
    _, found = C.check_foreign_key(catalog_from_dir(spark, base))
    C.orphan_table(found).write.partitionBy("child_table", "parent_table").parquet(f"{run}/orphans")
    schema = "row string, child_table string, parent_table string"
    return C.orphan_counts(spark.read.schema(schema).parquet(f"{run}/orphans"))


# Jobs that write ------------------------------------------------------------

def orphan_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine owned and wished rows of unknown members, then summarise the quarantine.

    The dropped rows are written unchanged to <run>/quarantine/<feed>; the
    summary is computed from the written tables.
    """
    run = new_run_dir(spark, "orphan_feed_rows")
    members = read_table(spark, base, "member_feed")
    feeds = ("owned_feed", "wish_feed")
    S.write_tables({f: Q.orphan_rows(read_table(spark, base, f), members) for f in feeds}, f"{run}/quarantine")
    kept = {f: spark.read.parquet(f"{run}/quarantine/{f}") for f in feeds}
    parts = [
        df.groupBy("username").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(f).alias("feed"), "username", "n_rows")
        for f, df in kept.items()
    ]
    return parts[0].unionByName(parts[1])


def recover_orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Usernames whose rows the load drops, each with the member it seems to mean: case and outer spaces aside."""
    return Q.recover_orphan_rows(*[read_table(spark, base, f) for f in ("owned_feed", "wish_feed", "member_feed")])


def read_feed_csv(spark: SparkSession, base: str) -> DataFrame:
    """Load the six feeds from their CSV files and reconcile them with the Parquet feeds; one row per feed.

    The loaded feeds go to <run>/feeds, and the rows that only one copy has, or has more
    often, to <run>/differences, without passwords.
    """
    run = new_run_dir(spark, "read_feed_csv")
    lines = spark.read.schema(FEED_LINES_SCHEMA).parquet(table_path(base, "feed_lines"))
    S.write_tables({f: FF.feed_from_lines(lines, f) for f in FEED_SCHEMAS}, f"{run}/feeds")
    loaded = {f: spark.read.parquet(f"{run}/feeds/{f}") for f in FEED_SCHEMAS}
    S.write_tables({f: FF.compare_copies(df, read_table(spark, base, f)) for f, df in loaded.items()}, f"{run}/compared")
    compared = {f: spark.read.parquet(f"{run}/compared/{f}") for f in FEED_SCHEMAS}
    S.write_tables({f: df.where("n_first <> n_second").drop("password") for f, df in compared.items()}, f"{run}/differences")
    return reduce(DataFrame.unionByName, [FF.reconciliation(f, df) for f, df in compared.items()])


def load_catalog(spark: SparkSession, base: str, catalog: str | None = None) -> DataFrame:
    """Load the six feeds into a new published snapshot under `catalog`; one row per table with its row count.

    With no location given the snapshot goes to a new run folder.
    """
    result = L.load_catalog(spark, Feeds.from_dir(spark, base), catalog or new_run_dir(spark, "catalog"))
    return result.as_frame(spark)


def catalog_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows added, removed and changed per catalog table by the next delivery of the feeds.

    Both snapshots are published under <run>/catalog. The differing rows go to
    <run>/differences, without passwords, and are counted there.
    """
    run, feeds = new_run_dir(spark, "catalog_snapshot_diff"), Feeds.from_dir(spark, base)
    changes = spark.read.schema(FEED_CHANGES_SCHEMA).parquet(table_path(base, "feed_changes"))
    S.write_tables({f: FF.apply_changes(feeds[f], changes, f) for f in FEED_SCHEMAS}, f"{run}/feeds")
    snapshots = []
    for source in (feeds, Feeds({f: spark.read.parquet(f"{run}/feeds/{f}") for f in FEED_SCHEMAS})):
        tables, path = Catalog(source).tables(), S.new_snapshot_path(f"{run}/catalog")
        S.write_tables(tables, path)
        S.publish(spark, path, {"tables": list(tables)})
        snapshots.append(S.read_snapshot(spark, path))
    earlier, later = snapshots
    S.write_tables({t: D.changed_rows(t, earlier[t], later[t]) for t in earlier}, f"{run}/differences")
    counts = [D.change_counts(t, earlier[t], spark.read.parquet(f"{run}/differences/{t}")) for t in earlier]
    return reduce(DataFrame.unionByName, counts)


def stats_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Bring the stored collection statistics up to date with the next delivery; one row per member who has or had any.

    Counts by year and statistics are published as snapshots under <run>/statistics, before and after. The
    next delivery goes on from the later counts.
    """
    run, feeds = new_run_dir(spark, "stats_from_changes"), Feeds.from_dir(spark, base)

    def publish(by_year: DataFrame) -> dict[str, DataFrame]:
        path = S.new_snapshot_path(f"{run}/statistics")
        counts = written(by_year, f"{path}/by_year")
        S.write_tables({"statistics": ST.statistics(counts)}, path)
        S.publish(spark, path, {"tables": ["by_year", "statistics"]})
        return S.read_snapshot(spark, path)

    before = publish(ST.editions_by_year(N.build_owns(feeds["owned_feed"], feeds["member_feed"])))
    lines = spark.read.schema(FEED_CHANGES_SCHEMA).parquet(table_path(base, "feed_changes"))
    changed = {f: written(FF.changed_records(lines, f), f"{run}/changed/{f}") for f in ("owned_feed", "member_feed")}
    members = feeds["member_feed"], written(FF.apply_changes(feeds["member_feed"], lines, "member_feed"), f"{run}/members")
    moved = written(ST.moved_members(members, changed["member_feed"]), f"{run}/moved")
    # The owned feed is gone through once; the delivery is then applied to the rows that it touches.
    touched = written(ST.touched_rows(feeds["owned_feed"], moved, changed["owned_feed"]), f"{run}/touched")
    after = publish(ST.updated(before["by_year"], ST.changes_by_year((touched, FF.apply_changes(touched, lines, "owned_feed")), members)))
    return ST.compare(before["statistics"], after["statistics"])


def run_catalog_script(spark: SparkSession, base: str, catalog: str | None = None) -> DataFrame:
    """Load the catalog, then write the twelve standard reports beside it; one row per report with its row count."""
    _, reports = P.run_catalog_script(spark, Feeds.from_dir(spark, base), catalog or new_run_dir(spark, "catalog"))
    return P.report_row_counts(reports)


def _append_to_empty_log(spark: SparkSession, base: str) -> str:
    """Append the change records to a new, empty audit log; returns the log path."""
    run = new_run_dir(spark, "audit")
    rows, quarantined = U.append_audit(None, read_table(spark, base, "audit_changes"))
    quarantined.write.parquet(f"{run}/audit_quarantine")
    rows.write.mode("append").parquet(f"{run}/audit_log")
    return f"{run}/audit_log"


def append_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid change records appended to an empty audit log, numbered in time order."""
    return spark.read.parquet(_append_to_empty_log(spark, base))


def audit_report(spark: SparkSession, base: str) -> DataFrame:
    """The audit log built from the change records, with date and time of day apart."""
    return U.audit_report(spark.read.parquet(_append_to_empty_log(spark, base)))


def parse_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of well-formed uploads, split into fields; rejected uploads go to <run>/rejected_uploads."""
    run = new_run_dir(spark, "parse_uploads")
    accepted, rejected = UP.parse_uploads(read_table(spark, base, "upload_lines"))
    rejected.write.parquet(f"{run}/rejected_uploads")
    return accepted


def merge_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Owns after upserting every accepted upload; rejected uploads go to <run>/rejected_uploads.

    The files are parsed and validated once, into <run>/judged_lines; rejections and
    the merge both start from there.
    """
    run = new_run_dir(spark, "merge_uploads")
    cat = catalog_from_dir(spark, base)
    UP.judged_lines(read_table(spark, base, "upload_lines"), cat.users, cat.editions).write.parquet(f"{run}/judged_lines")
    judged = spark.read.parquet(f"{run}/judged_lines")
    UP.rejected_uploads(judged).write.parquet(f"{run}/rejected_uploads")
    rejected = spark.read.parquet(f"{run}/rejected_uploads")
    merged = UP.merge_into_owns(cat.owns, UP.latest_per_key(UP.accepted_rows(judged, rejected)))
    merged.write.parquet(f"{run}/owns")
    return spark.read.parquet(f"{run}/owns")


def delete_restrict(spark: SparkSession, base: str) -> DataFrame:
    """Close the requested accounts unless one still owns or wants something.

    Returns the batch report. If no account is blocked, users without the
    closed accounts are published as a new snapshot under <run>; otherwise
    nothing is written.
    """
    run = new_run_dir(spark, "delete_restrict")
    cat = catalog_from_dir(spark, base)
    report, remaining = AC.delete_restrict(cat.users, cat.owns, cat.wants, read_table(spark, base, "account_requests"))
    report.write.parquet(f"{run}/batch")
    report = spark.read.parquet(f"{run}/batch")
    if report.where(F.col("blocked")).limit(1).count() == 0:
        path = S.new_snapshot_path(f"{run}/users")
        S.write_tables({"users": remaining}, path)
        S.publish(spark, path, {"tables": ["users"]})
    return report


def update_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Rename accounts on request and carry the names into owns and wants, all at once.

    users, owns and wants are published together as one snapshot under <run>,
    with the list of (username, old_username); the report is computed from the
    written tables. A username collision refuses the batch and writes nothing.
    """
    run = new_run_dir(spark, "update_cascade")
    cat = catalog_from_dir(spark, base)
    requests = read_table(spark, base, "account_requests")
    _, users, owns, wants, collisions = AC.update_cascade(cat.users, cat.owns, cat.wants, requests)
    clash = collisions.limit(1).collect()
    if clash:
        raise AC.BatchRefused(f"renames would give two users one username: {clash[0].username}")
    names = AC.renamed(cat.users, AC.rename_mapping(requests, cat.users)).select("username", "old_username")
    path = S.new_snapshot_path(f"{run}/catalog")
    S.write_tables({"users": users, "owns": owns, "wants": wants, "renames": names}, path)
    S.publish(spark, path, {"tables": ["users", "owns", "wants", "renames"]})
    written = S.read_snapshot(spark, path)
    people = written["renames"].join(written["users"], on="username", how="inner").select(
        "username", "old_username", "full_name", "email"
    )
    return AC.rename_report(people, written["owns"], written["wants"])


def _apply_catalog_requests(spark: SparkSession, base: str, job: str, judge, change) -> DataFrame:
    """Judge the requests into <run>/requests, then publish the changed tables as one snapshot under <run>/catalog."""
    run, cat = new_run_dir(spark, job), catalog_from_dir(spark, base)
    requests = spark.read.schema(CATALOG_REQUESTS_SCHEMA).parquet(table_path(base, "catalog_requests"))
    judge(cat, requests).write.parquet(f"{run}/requests")
    verdict = spark.read.parquet(f"{run}/requests")
    tables, path = change(cat, requests, verdict), S.new_snapshot_path(f"{run}/catalog")
    S.write_tables(tables, path)
    S.publish(spark, path, {"tables": list(tables)})
    return verdict


def append_rows(spark: SparkSession, base: str) -> DataFrame:
    """Add requested bands, albums and editions, each batch whole or not at all; one row per request."""
    return _apply_catalog_requests(spark, base, "append_rows", CR.judge_inserts, CR.insert_rows)


def delete_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    """Delete requested bands, albums and editions unless something in the batch is still referred to; one row per request."""
    return _apply_catalog_requests(spark, base, "delete_catalog_rows", CR.judge_deletes, CR.delete_rows)


def rekey_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Correct band names and album keys and carry them to the rows that refer to them; one row per request."""
    return _apply_catalog_requests(spark, base, "rekey_catalog", CR.judge_rekeys, CR.rekey_rows)


# Streams -----------------------------------------------------------------------
#
# Each takes `run`, the folder of its sink and progress. A job started again with the
# folder of a stopped one goes on where that stopped; without one it starts afresh.

def _run_stream(start, run: str) -> str:
    query = start(f"{run}/sink", f"{run}/checkpoint")
    query.awaitTermination()
    return f"{run}/sink"


def _fixed(spark: SparkSession, run: str, name: str, df: DataFrame) -> DataFrame:
    """A table joined by every micro-batch: written once per run folder, and the same after a restart."""
    marker = f"{run}/fixed/{name}.txt"
    path = S.read_text(spark, marker)
    if path is None:
        path = f"{run}/fixed/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        S.write_text(spark, marker, path)
    return spark.read.parquet(path)


def audit_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The audit log built by streaming the change records in arrival order."""
    changes = stream_table(spark, base, "audit_changes")
    sink = _run_stream(lambda s, c: SA.start_audit_stream(changes, s, c), run or new_run_dir(spark, "audit_stream"))
    return SA.audit_log(spark, sink)


def audit_daily_activity(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Valid change records per (date, table, operation), counted by a stream."""
    changes = stream_table(spark, base, "audit_changes")
    run = run or new_run_dir(spark, "audit_daily_activity")
    return SA.daily_activity(spark, _run_stream(lambda s, c: SA.start_daily_activity(changes, s, c), run))


def audit_sessions(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Bursts of valid change records by one actor, kept up by a stream."""
    changes = stream_table(spark, base, "audit_changes")
    run = run or new_run_dir(spark, "audit_sessions")
    return SS.all_sessions(spark, _run_stream(lambda s, c: SS.start_sessions(changes, s, c), run))


def owned_stream_upsert(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Owns built by streaming the owned-copy rows against fixed members and editions."""
    run = run or new_run_dir(spark, "owned_stream_upsert")
    owned = stream_table(spark, base, "owned_feed")
    members = _fixed(spark, run, "members", N.member_names(read_table(spark, base, "member_feed")).distinct())
    editions = _fixed(
        spark, run, "editions", N.build_editions(read_table(spark, base, "edition_feed"), read_table(spark, base, "disc_feed"))
    )
    return SO.owns_table(spark, _run_stream(lambda s, c: SO.start_owned_stream(owned, members, editions, s, c), run))


def upload_stream_merge(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Owns after streaming the upload files into it as they arrive."""
    run = run or new_run_dir(spark, "upload_stream_merge")
    cat = catalog_from_dir(spark, base)
    users = _fixed(spark, run, "users", cat.users.select("username"))
    editions = _fixed(spark, run, "editions", cat.editions)
    lines = stream_table(spark, base, "upload_lines")
    sink = _run_stream(lambda s, c: SU.start_upload_stream(lines, users, editions, s, c), run)
    return SU.merged_owns(spark, cat.owns, sink)


def wish_alerts_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Wishes that uploaded collections of other members meet, found as the uploads arrive."""
    run = run or new_run_dir(spark, "wish_alerts_stream")
    members = _fixed(spark, run, "members", N.member_names(read_table(spark, base, "member_feed")).distinct())
    wants = _fixed(spark, run, "wants", N.build_wants(read_table(spark, base, "wish_feed"), read_table(spark, base, "member_feed")))
    lines = stream_table(spark, base, "upload_lines")
    return SW.all_alerts(spark, _run_stream(lambda s, c: SW.start_wish_alerts(lines, members, wants, s, c), run))
