"""Sequential ids over many partitions against a brute-force numbering."""

import datetime as dt
import random

import pytest

from cratedig.operators.sequence import with_sequence


@pytest.mark.parametrize("rows_per_partition", [2_000_000, 37])
def test_ids_follow_global_order_with_ties(spark, rows_per_partition):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # Invented change records with many exact ties and one dominant key.
    rows = [("owns", "INSERT", "shop", base) for _ in range(300)] + [
        (rnd.choice(["owns", "wants", "users"]), rnd.choice(["INSERT", "DELETE"]), f"u{rnd.randint(0, 9)}",
         base + dt.timedelta(minutes=rnd.randint(0, 50)))
        for _ in range(700)
    ]
    df = spark.createDataFrame(rows, "table_name string, operation string, actor string, ts timestamp_ntz").repartition(7)
    got = with_sequence(df, ["ts", "table_name", "operation", "actor"], start=11, rows_per_partition=rows_per_partition).collect()
    assert sorted(r.id for r in got) == list(range(11, 1011))
    by_id = [(r.ts, r.table_name, r.operation, r.actor) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted((r[3], r[0], r[1], r[2]) for r in rows)
