from pyspark.sql import functions as F

from flatcast.functions.codec import decode_messages, encode_messages
from flatcast.schemas import LISTING_MESSAGE

# Made-up messages for the test, covering each decoding rule.
MESSAGES = [
    (1, '{"id":1,"city":"A","street":"x","floor":3,"rooms":2,"price":5000000}'),
    (2, '{"id":2,"city":"A"}'),
    (3, '{"id":3,"city":"A","extra":1}'),
    (4, '{"id":4,"city":"A","floor":"3","rooms":2}'),
    (5, '{"id":5,"city":7,"floor":3000000000,"rooms":2}'),
    (6, '{"id":6,"city":"A","floor":2.5,"rooms":2}'),
    (7, '{"ID":8,"city":"Казань"}'),
    (8, '{"id":7,"city":"A"'),
    (9, "not json"),
    (10, '[{"id":9}]'),
    (11, "{}"),
    (12, ""),
    (13, None),
    (14, '{"price":5200000.0}'),
    (15, '{"city":"\\u041a\\u0430"}'),
]


def decoded(spark):
    rows = spark.createDataFrame(MESSAGES, "offset long, text string").select(
        F.lit(0).alias("partition"), "offset", F.col("text").cast("binary").alias("value")
    )
    out = decode_messages(rows, LISTING_MESSAGE, malformed_column="malformed").collect()
    return {r["offset"]: r for r in out}


def test_fields_decode_independently(spark):
    d = decoded(spark)
    assert (d[1]["id"], d[1]["city"], d[1]["street"], d[1]["floor"], d[1]["rooms"], d[1]["price"]) == (1, "A", "x", 3, 2, 5000000)
    assert (d[2]["id"], d[2]["city"], d[2]["street"]) == (2, "A", None)
    assert (d[3]["id"], d[3]["city"]) == (3, "A")
    assert (d[4]["id"], d[4]["city"], d[4]["floor"], d[4]["rooms"]) == (4, "A", None, 2)
    assert (d[5]["city"], d[5]["floor"], d[5]["rooms"]) == ("7", None, 2)
    assert (d[6]["floor"], d[6]["rooms"]) == (None, 2)
    assert (d[7]["id"], d[7]["city"]) == (None, "Казань")
    assert d[14]["price"] is None
    assert d[15]["city"] == "Ка"


def test_broken_values_give_all_nulls(spark):
    d = decoded(spark)
    for offset in (8, 9, 10, 11, 12, 13):
        assert all(d[offset][f] is None for f in LISTING_MESSAGE.fieldNames()), offset


def test_malformed_flag(spark):
    d = decoded(spark)
    flagged = {o for o, r in d.items() if r["malformed"]}
    assert flagged == {4, 5, 6, 8, 9, 10, 14}


def test_encoding_leaves_out_nulls_and_round_trips(spark):
    rows = spark.createDataFrame(
        [(1, "Ка\"з\\ань", None, 3, 1, 100), (None, None, None, None, None, None)],
        "id long, city string, street string, floor int, rooms int, price long",
    )
    encoded = encode_messages(rows)
    values = [bytes(r["value"]).decode("utf-8") for r in encoded.collect()]
    assert values == ['{"id":1,"city":"Ка\\"з\\\\ань","floor":3,"rooms":1,"price":100}', "{}"]
    assert all(r["key"] is None for r in encoded.collect())
    back = decode_messages(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), LISTING_MESSAGE, keep=[])
    assert sorted(back.collect(), key=repr) == sorted(rows.collect(), key=repr)


def test_values_that_are_not_one_object_are_malformed(spark):
    # Made-up messages for the test.
    bad = ["{'id':1}", '{"id":1} trailing', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"city":NaN}', "  ", "null", "[1]", "7"]
    bad += ['{"id":1}]}', '{"id":1}],"values":[{"id":2}']
    good = [None, "", "{}", '{"id":1}', ' {"id":1} ', '{"id":1,"city":"]","tags":["x"]}']
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(bad + good)], "offset int, value string")
    found = decode_messages(rows, LISTING_MESSAGE, keep=["offset"], malformed_column="malformed").collect()
    for row in found:
        assert row["malformed"] == (row["offset"] < len(bad)), (bad + good)[row["offset"]]
        if row["malformed"]:
            assert all(row[name] is None for name in LISTING_MESSAGE.fieldNames())
