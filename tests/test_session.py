from terrapipe.session import SCAN_SHARE, SHUFFLE_SHARES, apply_session_defaults


def test_scan_tasks_stay_small(spark):
    share, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for given, kept in (("128m", str(SCAN_SHARE)), ("1m", "1m")):
            spark.conf.set(share, given)
            apply_session_defaults(spark)
            assert spark.conf.get(share) == kept
    finally:
        spark.conf.set(share, before)


def test_shuffle_shares_are_joined_up_to_the_size_of_a_scan_share(spark):
    share = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(share)
    try:
        for given, kept in (("64m", str(SCAN_SHARE)), ("1m", "1m")):
            spark.conf.set(share, given)
            apply_session_defaults(spark)
            assert spark.conf.get(share) == kept
    finally:
        spark.conf.set(share, before)


def test_shuffles_are_cut_into_many_shares(spark):
    shares, parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.shuffle.partitions"
    before = {key: spark.conf.get(key, None) for key in (shares, parts)}
    try:
        for given, kept in ((12, SHUFFLE_SHARES), (300, 300)):
            spark.conf.unset(shares)
            spark.conf.set(parts, str(given))
            apply_session_defaults(spark)
            plan = spark.range(9).selectExpr("id % 2 AS k").distinct()._jdf.queryExecution().executedPlan().toString()
            assert f", {kept})" in plan
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
