"""Alerts on wished albums against a plain count over all pairs of wish and offer."""

from collections import defaultdict

import pytest

from cratedig.plans import jobs
from cratedig.sources.feeds import read_table
from tests.conftest import data_dir
from tests.fixtures import frame, write_feeds
from tests.test_csv_dialect import brute_force_split

HEADER = "usuario;titulo;ano;edicion;pais;formato;estado"


def brute_force_alerts(lines, members, wishes):
    uploads = defaultdict(list)
    for line in lines:
        if line.line_no != 1:
            uploads[line.upload_id].append(brute_force_split(line.line))
    offered = defaultdict(list)
    for upload, rows in uploads.items():
        if all(r is not None and len(r) == 7 for r in rows):
            for name, title, year, *_ in rows:
                if name in members and year and year.isascii() and year.isdigit():
                    offered[title, int(year)].append((name, upload))
    found = set()
    for name, title, year in wishes:
        others = [upload for owner, upload in offered[title, int(year)] if owner != name]
        if name in members and others:
            found.add((name, title, int(year), len(others), min(others)))
    return found


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_alerts_match_brute_force(spark, sf):
    base = data_dir(sf)
    members = {r.username for r in read_table(spark, base, "member_feed").collect()} - {None}
    wishes = read_table(spark, base, "wish_feed").collect()
    expected = brute_force_alerts(read_table(spark, base, "upload_lines").collect(), members, wishes)
    got = [tuple(r) for r in jobs.wish_alerts_stream(spark, base).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_alerts_go_on_after_a_stop(spark, scratch):
    src, run = write_feeds(spark, f"{scratch}/in"), f"{scratch}/run"

    def arrive(upload, *rows):
        lines = [(upload, i + 1, line) for i, line in enumerate([HEADER, *rows])]
        frame(spark, "upload_lines", lines).coalesce(1).write.mode("append").parquet(f"{src}/upload_lines.parquet")

    arrive(8, "sol;Low Tide;1971;1;UK;CD;M", "noa;Low Tide;01971;1;UK;CD;M", "noa;Low Tide;1971;2;UK;CD;M", "ghost;Static;1991;1;UK;CD;M")
    assert {tuple(r) for r in jobs.wish_alerts_stream(spark, src, run).collect()} == {("sol", "Low Tide", 1971, 2, 8)}
    arrive(5, "iker;Low Tide;1971;1;UK;CD;M", "iker;Static;1991;1;UK;CD;M")
    arrive(6, "iker;Low Tide;1971;1;UK;CD;M", "malformed")
    for _ in range(2):
        got = {tuple(r) for r in jobs.wish_alerts_stream(spark, src, run).collect()}
    assert got == {("sol", "Low Tide", 1971, 3, 5), ("sol", "Static", 1991, 1, 5)}
