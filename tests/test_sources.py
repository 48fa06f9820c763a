"""Reads over JDBC, checked by the options they ask for, and topics that hold nothing."""

import datetime as dt

from flatcast.plans import scorer
from flatcast.sources.tables import read_jdbc_table, table_path
from flatcast.sources.topics import Topic


class RecordingSession:
    """Stands in for a session whose database answers every query with one pair of dates."""

    def __init__(self):
        self.loads = []

    @property
    def read(self):
        return RecordingReader(self.loads)


class RecordingReader:
    def __init__(self, loads):
        self.loads, self.given = loads, {}

    def format(self, name):
        return self

    def option(self, key, value):
        self.given[key] = value
        return self

    def options(self, **given):
        self.given.update(given)
        return self

    def load(self):
        self.loads.append(self.given)
        return self

    def first(self):
        return {"lo": dt.date(2025, 1, 1), "hi": dt.date(2025, 6, 30)}


def test_bounds_query_and_table_are_separate_loads():
    session = RecordingSession()
    read_jdbc_table(session, "jdbc:x", "flats", {"user": "u"}, num_partitions=3)
    bounds, table = session.loads
    assert "dbtable" not in bounds and "query" not in table
    assert (table["lowerBound"], table["upperBound"], table["numPartitions"]) == ("2025-01-01", "2025-06-30", "3")
    assert bounds["user"] == table["user"] == "u"


def test_topic_without_messages_is_empty(spark, scratch):
    assert Topic("none", path=f"{scratch}/none").read(spark).count() == 0


def test_no_requests_give_no_answers(spark, tables, scratch):
    spark.read.parquet(table_path(tables, "flat_listings")).write.parquet(table_path(scratch, "flat_listings"))
    requests = spark.read.parquet(table_path(tables, "request_messages"))
    requests.limit(0).write.parquet(table_path(scratch, "request_messages"))
    assert scorer.publish_answer_messages(spark, scratch).count() == 0
    assert scorer.fanout_answers(spark, scratch).count() == 0
