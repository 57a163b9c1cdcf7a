"""Repairs of stored tables, on small tables with made-up accounts and labels."""

import datetime as dt
import tempfile
from ledgerspark.operators import repairs
from ledgerspark.sources import versions

DAY = dt.datetime(2024, 1, 1)


def merges(spark, target):
    none = spark.createDataFrame([], "merged_id long, user_id long")
    return dict(map(tuple, versions.latest(spark, f"{target}/merged_accounts", none).collect()))


def test_accounts_merged_before_follow_their_new_owner(spark):
    earlier = spark.createDataFrame([(7, 3), (9, 8)], "merged_id long, user_id long")
    merged = spark.createDataFrame([(3, 1)], "merged_id long, user_id long")
    assert sorted(map(tuple, repairs.all_merges(earlier, merged).collect())) == [(3, 1), (7, 1), (9, 8)]
