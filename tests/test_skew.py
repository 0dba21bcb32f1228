"""Keys that hold a large share of the rows are spread over many tasks, with unchanged results."""

import pytest
from pyspark.sql import functions as F
from cratedig.operators import normalize as N
from cratedig.operators.relational import fits_broadcast, salted_join
from cratedig.schema import FEED_SCHEMAS


@pytest.fixture()
def no_broadcast(spark):
    """Small test tables joined as large ones are."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _largest_part(df, rows) -> float:
    """The largest share of the chosen rows that lies in one partition."""
    sizes = [r["count"] for r in df.where(rows).groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_of_a_hot_account_are_spread(spark, no_broadcast):
    n = F.col("id")
    owned = spark.range(5000).select(
        F.when(n % 10 == 0, "shop").otherwise(F.concat(F.lit("m"), n % 700)).alias("username"),
        F.concat(F.lit("Album "), n).alias("title"), F.lit("1990").alias("release_year"),
        F.lit("1991").alias("edition_year"), F.lit("UK").alias("country"), F.lit("CD").alias("format"), F.lit("M").alias("grade"),
    )
    # An unknown member's bad year is dropped with its row and fails nothing.
    ghost = spark.createDataFrame([("ghost", "Album 1", "19x0", "1991", "UK", "CD", "M")], FEED_SCHEMAS["owned_feed"])
    names = ["shop", *[f"m{i}" for i in range(0, 700, 2)]]
    members = spark.createDataFrame([(f"Member {u}", u, "a@example.com", "x") for u in names + names], FEED_SCHEMAS["member_feed"])
    kept = N.owned_rows(owned.unionByName(ghost), members)
    assert _largest_part(kept, "username = 'shop'") < 0.5
    assert kept.count() == owned.where(F.col("username").isin(names)).count()


def test_rows_are_dealt_once_to_find_members_and_repeats(spark, no_broadcast):
    """One shuffle of the feed and one of the members: none between finding members and removing repeats."""
    owned = spark.createDataFrame([("a", "T", y, "1991", "UK", "CD", g) for y, g in (("1990", "M"), ("01990", "G"), ("1991", None))], FEED_SCHEMAS["owned_feed"])
    wished = spark.createDataFrame([("a", "T", y) for y in ("1990", "01990", "1991")], FEED_SCHEMAS["wish_feed"])
    members = spark.createDataFrame([("A", "a", "a@example.com", "x")], FEED_SCHEMAS["member_feed"])
    for built in (N.build_owns(owned, members), N.build_wants(wished, members)):
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan
        assert sorted(r.release_year for r in built.collect()) == [1990, 1991]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, no_broadcast, how):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), (None, "n"), ("d", "q")], "k string, w string")
    assert not fits_broadcast(right)
    got, want = salted_join(left, right, ["k"], ["v"], how), left.join(right, "k", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_hot_keys_are_repeated(spark, no_broadcast, how):
    left = spark.createDataFrame([*(("a", i) for i in range(40)), ("b", 3), ("b", 4), (None, 4), ("c", None)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), (None, "n"), ("d", "q")], "k string, w string")
    hot = spark.createDataFrame([("a",)], "k string")
    got, want = salted_join(left, right, ["k"], ["v"], how, keep_salt=True, hot=hot), left.join(right, "k", how)
    assert got.where("k = 'a'").select("_salt").distinct().count() > 1 or how == "left_anti"
    assert got.where("k <> 'a' and _salt <> 0").isEmpty()
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
