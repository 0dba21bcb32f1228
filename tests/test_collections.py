"""Affinity, nested documents, ownership cube and double accounts against SQL or plain rules."""

import pytest
from cratedig.operators import album_documents as AD
from cratedig.operators import ownership_cube as OC
from cratedig.operators import people as PE
from cratedig.plans import jobs
from cratedig.testing import diff, duckdb_rows
from tests.conftest import data_dir
from tests.fixtures import frame


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_documents_equal_sql(spark, sf):
    def plain(value):
        return [[str(x) for x in v] if isinstance(v, (tuple, list)) else v for v in value] if isinstance(value, list) else value

    _, expected = duckdb_rows(AD.ALBUM_DOCUMENTS_SQL, data_dir(sf))
    found = [[plain(v) for v in r] for r in jobs.album_documents(spark, data_dir(sf)).collect()]
    assert sorted(found, key=repr) == sorted(([plain(v) if isinstance(v, list) else int(v) if i == 8 else v for i, v in enumerate(r)] for r in expected), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cube_is_close_to_exact(spark, sf):
    _, rows = duckdb_rows(OC.OWNERSHIP_CUBE_SQL, data_dir(sf))
    exact, found = {r[:3]: r[3:] for r in rows}, jobs.ownership_cube(spark, data_dir(sf)).collect()
    assert len(found) == len(exact) == len(rows)
    for format_, country, decade, n_copies, n_owners in found:
        copies, owners = exact[format_, country, decade]
        assert n_copies == copies and abs(n_owners - owners) <= 0.05 * owners


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_same_person_equals_sql(spark, sf):
    assert diff(jobs.same_person(spark, data_dir(sf)), PE.SAME_PERSON_SQL, data_dir(sf)) == ""


def test_chains_and_shared_emails(spark):
    """Names and addresses are made up."""
    rows = [("x", "ann", "A@mail.test ", "p"), ("x", "Bo", "a@MAIL.test", "p"), ("x", "bo ", "c@mail.test", "p"), ("x", "cy", "c@mail.test", "p"), ("x", "di", " ", "p"), ("x", "ed", " ", "p"), ("x", "fay", "f@mail.test", "p"), ("x", "fay", "g@mail.test", "p")]
    rows += [("x", f"club{i}", "club@mail.test", "p") for i in range(300)] + [("x", None, "f@mail.test", "p")]
    found = {r.username: (r.person, r.n_usernames) for r in PE.same_person(frame(spark, "member_feed", rows)).collect()}
    assert found == {**{u: ("Bo", 4) for u in ("ann", "Bo", "bo ", "cy")}, **{f"club{i}": ("club0", 300) for i in range(300)}}
