from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small, spread
from flatcast.operators.ordering import rank_within, with_positions


def test_spread_only_touches_under_split_frames(spark):
    target = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, target * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == target
    assert sorted(r[0] for r in spread_out.collect()) == list(range(1000))


def test_shares_of_a_spread_frame_do_not_grow_with_its_splits(spark):
    sizes = [spread(spark.range(0, 400 * splits, 1, splits), 4).rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect() for splits in (1, 3)]
    assert all(sum(s) == 400 * splits and max(s) < 110 for s, splits in zip(sizes, (1, 3)))


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(small, max_rows=9) is small


def test_positions_are_consecutive_in_order_under_any_partitioning(spark):
    rows = [(i % 7, f"k{i:04d}") for i in range(3000)]
    for parts in (1, 5):
        frame = spark.createDataFrame(rows, "g int, k string").repartition(parts)
        got = with_positions(frame, [F.col("g"), F.col("k")]).collect()
        assert sorted(r["_pos"] for r in got) == list(range(3000))
        assert [(r["g"], r["k"]) for r in sorted(got, key=lambda r: r["_pos"])] == sorted(rows)


def test_rank_within_groups(spark):
    # Made-up label counts for the test, with ties broken by label.
    counts = spark.createDataFrame(
        [("city", "b", 5), ("city", "a", 5), ("city", "c", 9), ("street", "x", 1), ("street", "y", 2)],
        "column string, label string, rows long",
    )
    ranked = rank_within(counts, ["column"], [F.col("rows").desc(), F.col("label").asc()], "code").collect()
    assert sorted((r["column"], r["label"], r["code"]) for r in ranked) == [
        ("city", "a", 1), ("city", "b", 2), ("city", "c", 0), ("street", "x", 1), ("street", "y", 0)
    ]
