"""Feeds loaded from lines of CSV files and reconciled with another copy."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cratedig.operators import feed_files as FF
from cratedig.plans import jobs
from cratedig.schema import FEED_LINES_SCHEMA, FEED_SCHEMAS
from tests.conftest import data_dir


def _lines(spark, *lines):
    header = (7, "wish_feed", 1, "usuario;titulo;ano")
    return spark.createDataFrame([header, *[(7, "wish_feed", i + 2, line) for i, line in enumerate(lines)]], FEED_LINES_SCHEMA)


def test_both_copies_of_the_feeds_agree(spark):
    rows = jobs.read_feed_csv(spark, data_dir("sf0.01")).collect()
    assert {r.feed for r in rows} == set(FEED_SCHEMAS)
    for r in rows:
        assert r.n_csv == r.n_parquet == r.n_common == spark.read.parquet(f"{data_dir('sf0.01')}/{r.feed}.parquet").count()


def test_repeats_match_one_to_one(spark):
    loaded = FF.feed_from_lines(_lines(spark, *['sol;Blue "Moon";1971'] * 3, 'sol;"NULL";', "sol;NULL;1"), "wish_feed")
    other = [("sol", "Blue Moon", "1971")] * 2 + [("sol", None, "1"), ("noa", "Tide", "1")]
    compared = FF.compare_copies(loaded, spark.createDataFrame(other, FEED_SCHEMAS["wish_feed"]))
    assert [tuple(r) for r in FF.reconciliation("wish_feed", compared).collect()] == [("wish_feed", 5, 4, 1, 1, 3)]


@pytest.mark.parametrize("line", ["sol;Tide", 'sol;"Tide;1971', "", None])
def test_malformed_line_is_named(spark, line):
    with pytest.raises((PySparkException, Py4JJavaError), match="file 7, line 3"):
        FF.feed_from_lines(_lines(spark, "sol;Tide;1971", line), "wish_feed").collect()


def test_tasks_that_read_keep_no_rows(spark):
    """Rows are counted after they are dealt out: counts made while reading would hold a whole file's rows in memory."""
    rows = spark.read.schema(FEED_SCHEMAS["owned_feed"]).parquet(f"{data_dir('sf0.001')}/owned_feed.parquet")
    plan = FF.compare_copies(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]
