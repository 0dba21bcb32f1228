"""Closing and renaming accounts in bulk."""

import datetime as dt

from cratedig.operators import accounts as AC
from tests.fixtures import catalog, frame

T0 = dt.datetime(2024, 1, 1)


def requests(spark, rows):
    return frame(spark, "account_requests", rows)


def test_close_is_refused_while_an_account_owns_something(spark):
    cat = catalog(spark)
    reqs = requests(spark, [(1, "lua", "close", None, T0), (2, "ghost", "close", None, T0), (3, "iker2", "close", None, T0)])
    report, _ = AC.delete_restrict(cat.users, cat.owns, cat.wants, reqs)
    got = {r.username: (r.n_owns, r.n_wants, r.blocked) for r in report.collect()}
    assert got == {"lua": (1, 0, True), "iker2": (1, 0, True)}


def test_close_removes_accounts_with_nothing(spark):
    owned = [("noa", "Low Tide", "1971", "1984", "UK", "Vinyl", "NM")]
    cat = catalog(spark, owned_feed=owned)
    reqs = requests(spark, [(1, "lua", "close", None, T0), (1, "lua", "close", None, T0)])
    report, remaining = AC.delete_restrict(cat.users, cat.owns, cat.wants, reqs)
    assert [tuple(r) for r in report.collect()] == [("lua", 0, 0, False)]
    assert sorted(r.username for r in remaining.collect()) == ["iker", "iker2", "noa", "sol"]


def test_renames_apply_at_once_and_latest_request_wins(spark):
    cat = catalog(spark)
    reqs = requests(spark, [
        (1, "noa", "rename", "noa_old", T0),
        (2, "noa", "rename", "noa_new", T0 + dt.timedelta(days=1)),
        (3, "sol", "rename", "noa_zzz", T0),
        (4, "sol", "rename", "sol_b", T0),
        (5, "iker", "rename", None, T0),
    ])
    report, users, owns, wants, collisions = AC.update_cascade(cat.users, cat.owns, cat.wants, reqs)
    got = {r.old_username: (r.username, r.n_owns, r.n_wants) for r in report.collect()}
    assert got["noa"] == ("noa_new", 3, 0) and got["sol"] == ("sol_b", 0, 2) and got["iker"] == ("iker", 2, 1)
    assert collisions.count() == 0
    assert owns.where("username = 'noa_new'").count() == 3 and wants.where("username = 'sol_b'").count() == 2


def test_rename_chain_does_not_compose(spark):
    cat = catalog(spark)
    reqs = requests(spark, [(1, "noa", "rename", "x1", T0), (2, "x1", "rename", "x2", T0)])
    report, *_ , collisions = AC.update_cascade(cat.users, cat.owns, cat.wants, reqs)
    assert {r.old_username: r.username for r in report.collect()}["noa"] == "x1"


def test_rename_collision_is_detected(spark):
    cat = catalog(spark)
    reqs = requests(spark, [(1, "noa", "rename", "same", T0), (2, "lua", "rename", "same", T0)])
    *_, collisions = AC.update_cascade(cat.users, cat.owns, cat.wants, reqs)
    assert [r.username for r in collisions.collect()] == ["same"]
