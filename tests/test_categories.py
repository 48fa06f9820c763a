from flatcast.operators.categories import category_codes, fit_location_codes, with_handling


def labels(spark):
    rows = spark.createDataFrame([(v,) for v in ["b", "b", "c", "a", "a", "d", None, ""]], "city string")
    return rows, fit_location_codes(rows, ["city"])


def test_codes_by_falling_count_then_label(spark):
    _, model = labels(spark)
    assert model.labelsArray[0] == ["a", "b", "", "c", "d"]


def test_keep_gives_null_and_unseen_the_extra_code(spark):
    _, model = labels(spark)
    req = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id int, city string")
    out = {r["id"]: r["city_index"] for r in model.transform(req).collect()}
    assert out == {1: 0.0, 2: 5.0, 3: 5.0}


def test_skip_drops_null_and_unseen(spark):
    _, model = labels(spark)
    req = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id int, city string")
    out = [(r["id"], r["city_index"]) for r in with_handling(model, "skip").transform(req).collect()]
    assert out == [(1, 0.0)]


def test_empty_batch_gives_no_rows(spark):
    _, model = labels(spark)
    empty = spark.createDataFrame([], "id int, city string")
    assert with_handling(model, "skip").transform(empty).count() == 0


def test_code_table_agrees_with_the_indexer(spark):
    rows, model = labels(spark)
    table = {r["label"]: (r["code"], r["rows"]) for r in category_codes(rows, ["city"]).collect()}
    assert {label: code for label, (code, _) in table.items()} == {l: i for i, l in enumerate(model.labelsArray[0])}
    assert table["a"][1] == 2 and table[""][1] == 1
