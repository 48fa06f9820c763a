import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from flatcast.functions.codec import encode_messages
from flatcast.plans.model import fit_price_model
from flatcast.plans.scorer import decode_answers, decoded_requests, price_requests
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import write_batch
from flatcast.streaming.loader import run_listing_ingest, store_listing_batch
from flatcast.streaming.positions import committed_positions, start_position_ledger
from flatcast.streaming.prices import current_city_prices, start_city_prices
from flatcast.streaming.scorer import run_request_scoring, start_direct_scoring

LOAD_DATE = dt.date(2025, 2, 1)
SCHEMA = "id long, city string, street string, floor int, rooms int, price long"


def listing_rows(start, count):
    # Made-up listings for the test, with a null city, a repeat and an over-long street.
    rows = []
    for i in range(start, start + count):
        city = None if i % 13 == 0 else f"city {i % 4}"
        street = "ш" * 101 if i % 17 == 0 else f"street {i % 3}"
        rows.append((i, city, street, i % 20 + 1, i % 5 + 1, 1_000_000 + 1000 * i))
    return rows


def write_messages(spark, topic_path, part, rows, partition=0, first_offset=0):
    frame = spark.createDataFrame(rows, SCHEMA)
    messages = encode_messages(frame).withColumn("_n", F.monotonically_increasing_id())
    ordered = messages.select(
        "key",
        "value",
        F.lit("new_data").alias("topic"),
        F.lit(partition).alias("partition"),
        (F.lit(first_offset) + F.row_number().over(Window.orderBy("_n")) - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    ordered.write.parquet(f"{topic_path}/batch={part}")


def stored(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).select("city", "street", "floor", "rooms", "price", "created_at").collect()), key=repr)


def expected(rows):
    return sorted(((c, s, f, r, p, LOAD_DATE) for _, c, s, f, r, p in rows if s is None or len(s) <= 100), key=repr)


def test_ingest_restart_adds_nothing_twice_and_loses_nothing(spark, scratch):
    topic = Topic("new_data", path=f"{scratch}/topic")
    first, second = listing_rows(0, 40), listing_rows(40, 30)
    write_messages(spark, topic.path, "a", first[:20])
    write_messages(spark, topic.path, "b", first[20:], first_offset=20)
    args = (spark, topic, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    log = run_listing_ingest(*args, load_date=LOAD_DATE, max_per_trigger=1)
    assert len(log.entries) == 2
    assert stored(spark, f"{scratch}/table") == expected(first)
    assert run_listing_ingest(*args, load_date=LOAD_DATE).entries == []
    write_messages(spark, topic.path, "c", second, first_offset=40)
    resumed = run_listing_ingest(*args, load_date=LOAD_DATE)
    assert sum(e["rows_written"] for e in resumed.entries) == len(expected(second))
    assert stored(spark, f"{scratch}/table") == expected(first + second)
    rejects = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted(r["offset"] for r in rejects) == [i for i in range(70) if i % 17 == 0]
    assert {r["reason"] for r in rejects} == {"street_too_long"}


def test_replayed_batch_leaves_one_copy(spark, scratch):
    rows = spark.createDataFrame(listing_rows(0, 10), SCHEMA).withColumn("partition", F.lit(0)).withColumn("offset", F.col("id"))
    rows = rows.withColumn("value", F.lit(b"{}"))
    for _ in range(2):
        store_listing_batch(rows, "s-7", f"{scratch}/table", f"{scratch}/q", LOAD_DATE)
    store_listing_batch(rows, "s-8", f"{scratch}/table", f"{scratch}/q", LOAD_DATE)
    assert spark.read.parquet(f"{scratch}/table").count() == 2 * len(expected(listing_rows(0, 10)))
    answers = spark.createDataFrame([("1", 5, LOAD_DATE)], "id string, prediction long, created_at date")
    for _ in range(3):
        write_batch(answers, f"{scratch}/answers", "b-1", ["created_at"])
    assert spark.read.parquet(f"{scratch}/answers").count() == 1


def test_scoring_stream_equals_batch_scoring(spark, scratch):
    training = spark.createDataFrame(listing_rows(0, 200), SCHEMA).where("city IS NOT NULL AND length(street) <= 100")
    model = fit_price_model(training)
    topic = Topic("requests", path=f"{scratch}/requests")
    requests = [(i, c, s, f, r, None) for i, c, s, f, r, _ in listing_rows(500, 60)] + [(999, "unseen city", "street 1", 3, 2, None)]
    write_messages(spark, topic.path, "a", requests[:30])
    write_messages(spark, topic.path, "b", requests[30:], first_offset=30)
    answers = Topic("answers", path=f"{scratch}/answers")
    args = (spark, topic, model, answers, f"{scratch}/stored", f"{scratch}/rejects", f"{scratch}/checkpoint")
    log = run_request_scoring(*args, write_date=LOAD_DATE, max_per_trigger=1)
    assert len(log.entries) == 2
    batch = price_requests(model, decoded_requests(topic.read(spark)), ["id"])
    want = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in decode_answers(answers.read(spark)).collect()) == want
    table = spark.read.parquet(f"{scratch}/stored").collect()
    assert sorted((int(r["id"]), r["prediction"]) for r in table) == sorted((i, round(p)) for i, p in want)
    assert run_request_scoring(*args, write_date=LOAD_DATE).entries == []
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum(1 for r in requests if r[1] is None)
    direct = start_direct_scoring(spark, topic, model, f"{scratch}/direct", f"{scratch}/direct-checkpoint")
    direct.awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/direct").select("id", "prediction").collect()) == want


def test_position_ledger_survives_a_restart(spark, scratch):
    topic = Topic("new_data", path=f"{scratch}/topic")
    write_messages(spark, topic.path, "a", listing_rows(0, 25), partition=0, first_offset=100)
    write_messages(spark, topic.path, "b", listing_rows(25, 5), partition=1, first_offset=7)
    start_position_ledger(spark, topic, f"{scratch}/ledger", f"{scratch}/checkpoint").awaitTermination()
    write_messages(spark, topic.path, "c", listing_rows(30, 10), partition=0, first_offset=125)
    start_position_ledger(spark, topic, f"{scratch}/ledger", f"{scratch}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in committed_positions(spark, f"{scratch}/ledger").collect())
    assert got == [(0, 135, 35), (1, 12, 5)]


def test_generated_listings_flow_through_the_loader(spark, scratch):
    from flatcast.operators.synthesis import synthesize

    # Made-up dictionaries for the test.
    cities = spark.createDataFrame([("Alpha", "R1"), ("Beta", "R2"), ("Beta", "R2")], "city string, region string")
    streets = spark.createDataFrame([("first",), ("second",)], "street_name string")
    rows = synthesize(spark, cities, streets, 500, seed=3)
    topic = Topic("new_data", path=f"{scratch}/topic")
    assert topic.publish(encode_messages(rows)) == 500
    assert topic.publish(encode_messages(rows.limit(0))) == 0
    run_listing_ingest(spark, topic, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/checkpoint", load_date=LOAD_DATE)
    want = sorted((tuple(r[1:]) + (LOAD_DATE,) for r in rows.collect()), key=repr)
    assert stored(spark, f"{scratch}/table") == want


def test_city_prices_do_not_depend_on_batches_or_restarts(spark, scratch):
    topic = Topic("new_data", path=f"{scratch}/topic")
    rows = listing_rows(0, 90)

    def run(name, **options):
        start_city_prices(spark, topic, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", **options).awaitTermination()
        return sorted(tuple(r)[1:] for r in current_city_prices(spark, f"{scratch}/{name}").collect())

    for part in range(2):
        write_messages(spark, topic.path, part, rows[part * 30 : part * 30 + 30], first_offset=part * 30)
    run("restarted", max_per_trigger=1)
    assert run("restarted") == run("restarted")
    write_messages(spark, topic.path, 2, rows[60:], first_offset=60)
    prices = {}
    for _, city, _, _, _, price in rows:
        prices.setdefault(city, []).append(price)
    want = sorted((city, len(p), sum(p) / len(p)) for city, p in prices.items() if city is not None)
    assert run("restarted", max_per_trigger=1) == want == run("at-once")


def test_a_stored_batch_keeps_raw_bytes_only_of_rejects(spark, scratch, monkeypatch):
    from flatcast.streaming import loader as job

    # Made-up messages: the second has a city over the limit.
    rows = [(0, 1, b"fits", 1, "Bor", "x", 1, 1, 5), (0, 2, b"long", 2, "B" * 101, "x", 1, 1, 5)]
    batch = spark.createDataFrame(rows, "partition int, offset long, value binary, id long, city string, street string, floor int, rooms int, price long")
    held, rejects = [], job.listing_rejects
    monkeypatch.setattr(job, "listing_rejects", lambda b: held.extend(b.select("offset", "value").collect()) or rejects(b))
    report = job.store_listing_batch(batch, "b-1", f"{scratch}/table", f"{scratch}/quarantine", "2025-03-01")
    assert (report["rows_written"], report["rejected"]) == (1, 1)
    assert {r["offset"]: r["value"] for r in held} == {1: None, 2: b"long"}
    assert [bytes(r["value"]) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [b"long"]
