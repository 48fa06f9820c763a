"""Message profiles and name suggestions on small made-up input."""

import datetime as dt
import random

import duckdb

from flatcast.operators.similar_names import nearest_names
from flatcast.plans.audit import message_profile, unknown_names
from flatcast.schemas import TOPIC_RECORD


def test_profile_tells_types_by_how_values_are_written(spark):
    # Made-up messages: repeated fields, escapes, numbers of any size, and texts that are not one object.
    values = [
        b'{"id": 1, "id": 2, "id": "3", "ID": null}',
        b' {"\\u0069d": 123456789012345678901234567890, "x": 1e3, "y": 5.0, "o": {"id": true}, "l": [1], "b": false} ',
        b'{"id": 4} {"id": 5}', b'{"id": 6', b'{"id": NaN}', b'[{"id": 7}]', b"8", b"", None, b'{"id": "\xff"}', b"{}",
    ]
    start = dt.datetime(2025, 1, 1)
    records = [(None, v, "new_data", 0, k, start + dt.timedelta(k), 0) for k, v in enumerate(values)]
    found = message_profile(spark.createDataFrame(records, TOPIC_RECORD), ["id"]).collect()
    counts = {(r["field"], r["type"]): (r["messages"], r["first_seen"].day, r["last_seen"].day, r["known"]) for r in found}
    once = (1, 2, 2, False)
    assert counts == {
        ("id", "integer"): (2, 1, 2, True), ("id", "text"): (1, 1, 1, True), ("ID", "null"): (1, 1, 1, False), ("x", "decimal"): once,
        ("y", "decimal"): once, ("o", "object"): once, ("l", "array"): once, ("b", "boolean"): once,
    }
    assert {r["topic"] for r in found} == {"new_data"}


def test_nearest_names_equal_comparing_all(spark):
    choice = random.Random(6)
    name = lambda: "".join(choice.choice("abc") for _ in range(choice.randrange(0, 12)))
    unknown, known = {name() for _ in range(300)}, {name() for _ in range(60)}
    for edits in (0, 1, 3):
        found = nearest_names(
            spark.createDataFrame([(n,) for n in [*unknown, None]], "name string"),
            spark.createDataFrame([(n, n.upper()) for n in known], "name string, spelling string"),
            edits,
        )
        distance = duckdb.connect().execute("SELECT a, b, levenshtein(a, b) FROM unnest(?) x(a), unnest(?) y(b)", [list(unknown), list(known)])
        best = {}
        for a, b, far in distance.fetchall():
            if far <= edits:
                best[a] = min(best.get(a, (far, b.upper())), (far, b.upper()))
        assert {r["name"]: (r["distance"], r["suggestion"]) for r in found.collect()} == best
        assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def test_unknown_names_are_counted_in_one_form(spark):
    names = spark.createDataFrame([(n,) for n in ["Щукино", " щукино", "г. ЩУКИНА", "Shchukino", "elsewhere", "", " ", None]], "city string")
    dictionary = spark.createDataFrame([("Щукино",), ("щукино",), ("Щукино",), ("",), (None,)], "city string")
    found = {r["name"]: (r["listings"], r["suggestion"], r["distance"]) for r in unknown_names(names, dictionary, "г. ").collect()}
    assert found == {"щукина": (1, "Щукино", 1), "shchukino": (1, "Щукино", 0), "elsewhere": (1, None, None)}
