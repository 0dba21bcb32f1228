"""Properties of the builders and batch changes on generated feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cratedig.operators import accounts as AC
from cratedig.operators import normalize as N
from cratedig.schema import CATALOG_TABLES
from tests.fixtures import frame

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.sampled_from(["a", "A", "a ", "é", "Ж", "", "x;y", 'q"'])
years = st.sampled_from(["0", "1970", "01970", "1999"])
disc_rows = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3"]), texts, years, st.just("b"), texts, st.one_of(st.none(), texts),
              st.one_of(st.none(), st.sampled_from(["[]", "['Rock', 'Jazz']", "['Funk / Soul']"])),
              st.one_of(st.none(), texts)),
    min_size=1, max_size=12,
)
owned_rows = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "U1", None]), texts, years, years, texts, texts,
              st.one_of(st.none(), st.sampled_from(["M", "NM", "vg"]))),
    min_size=1, max_size=12,
)


def _keys_unique(df, name):
    key = list(CATALOG_TABLES[name].key)
    return df.groupBy(*key).count().where("count > 1").count() == 0


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@SETTINGS
@given(rows=disc_rows)
def test_album_builders_have_unique_keys_and_ignore_order(spark, rows):
    disc = frame(spark, "disc_feed", rows)
    shuffled = frame(spark, "disc_feed", list(reversed(rows))).repartition(3)
    for name, build in (("bands", N.build_bands), ("albums", N.build_albums), ("album_genres", N.build_album_genres)):
        assert _keys_unique(build(disc), name)
        assert _same(build(disc), build(shuffled))


@SETTINGS
@given(rows=owned_rows)
def test_owns_have_unique_keys_and_ignore_order(spark, rows):
    members = frame(spark, "member_feed", [("N1", "u1", "e1", "p"), ("N2", "u2", "e2", "p")])
    owned = frame(spark, "owned_feed", rows)
    shuffled = frame(spark, "owned_feed", list(reversed(rows))).repartition(4)
    assert _keys_unique(N.build_owns(owned, members), "owns")
    assert _same(N.build_owns(owned, members), N.build_owns(shuffled, members))


@SETTINGS
@given(rows=owned_rows)
def test_rename_then_inverse_changes_nothing(spark, rows):
    members = frame(spark, "member_feed", [("N1", "u1", "e1", "p"), ("N2", "u2", "e2", "p")])
    users, owns = N.build_users(members), N.build_owns(frame(spark, "owned_feed", rows), members)
    wants = N.build_wants(frame(spark, "wish_feed", [("u1", "t", "1970")]), members)
    t0 = dt.datetime(2024, 1, 1)
    forward = frame(spark, "account_requests", [(1, "u1", "rename", "v1", t0)])
    backward = frame(spark, "account_requests", [(2, "v1", "rename", "u1", t0)])
    _, u1, o1, w1, _ = AC.update_cascade(users, owns, wants, forward)
    _, u2, o2, w2, _ = AC.update_cascade(u1, o1, w1, backward)
    assert _same(u2, users) and _same(o2, owns) and _same(w2, wants)
