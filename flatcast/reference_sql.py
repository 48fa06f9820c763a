"""Building blocks of the reference SQL (DuckDB dialect) that tests compare queries with.

The decoding fragment states the message rules in SQL: a value that is not
one JSON object gives all-null fields; an integer field takes only a JSON
integer that fits its type; a text field takes a string, or the text of any
other JSON value; malformed means invalid JSON, not an object, or a present
field whose value does not fit.  Null, empty and `{}` values are not
malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

LISTING_FIELDS = [("id", "BIGINT"), ("city", "VARCHAR"), ("street", "VARCHAR"), ("floor", "INTEGER"), ("rooms", "INTEGER"), ("price", "BIGINT")]
REQUEST_FIELDS = [f for f in LISTING_FIELDS if f[0] != "price"]


def _field(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "VARCHAR":
        return f"CASE WHEN is_obj THEN json_extract_string(s, {path}) END AS {name}"
    return f"CASE WHEN is_obj AND json_type(s, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, {path}) AS {kind}) END AS {name}"


def _unfit(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "VARCHAR":
        return "FALSE"
    return (
        f"(CASE WHEN is_obj THEN json_type(s, {path}) IS NOT NULL AND json_type(s, {path}) <> 'NULL' "
        f"AND TRY_CAST(CASE WHEN json_type(s, {path}) IN ('BIGINT', 'UBIGINT') THEN json_extract(s, {path}) END AS {kind}) IS NULL "
        f"ELSE FALSE END)"
    )


def decoded(table: str, fields: Sequence[tuple[str, str]], keep: Sequence[str] = ("partition", '"offset"')) -> str:
    """SELECT of `keep`, the decoded fields and `malformed` over a topic-record table."""
    kept = ", ".join(keep)
    cols = ",\n       ".join(_field(n, k) for n, k in fields)
    unfit = " OR ".join(_unfit(n, k) for n, k in fields)
    return f"""SELECT {kept},
       {cols},
       (s IS NOT NULL AND s <> '' AND (NOT is_json OR NOT is_obj OR {unfit})) AS malformed
FROM (SELECT {kept}, s, is_json, CASE WHEN is_json THEN json_type(s) = 'OBJECT' ELSE FALSE END AS is_obj
      FROM (SELECT {kept}, s, COALESCE(json_valid(s), FALSE) AS is_json
            FROM (SELECT *, decode(value) AS s FROM {table}) r0) r1) r2"""


def decoded_listings(keep: Sequence[str] = ("partition", '"offset"')) -> str:
    return decoded("listing_messages", LISTING_FIELDS, keep)


def decoded_requests(keep: Sequence[str] = ("partition", '"offset"')) -> str:
    return decoded("request_messages", REQUEST_FIELDS, keep)


def in_window(as_of: str | None = None) -> str:
    day = f"DATE '{as_of}'" if as_of else "(SELECT max(created_at) FROM flat_listings)"
    return f"created_at >= {day} - 28"


def training_rows(as_of: str | None = None) -> str:
    """The trainer's rows: 28-day window before `as_of` (default the latest load date), all fields present."""
    return f"""SELECT city, street, floor, rooms, price, created_at FROM flat_listings
WHERE {in_window(as_of)}
  AND city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL"""


def json_object(columns: Sequence[tuple[str, str]]) -> str:
    """A compact JSON object of the columns in order, null fields left out, as UTF-8 bytes."""
    parts = []
    for name, kind in columns:
        text = f"to_json({name})::VARCHAR" if kind == "VARCHAR" else f"CAST({name} AS VARCHAR)"
        parts.append(f"CASE WHEN {name} IS NOT NULL THEN '\"{name}\":' || {text} END")
    return "encode('{' || concat_ws(',', " + ", ".join(parts) + ") || '}')"


def location_codes(training: str) -> str:
    """(column, label, code, rows) of the training rows: falling count, ties by label."""
    return f"""SELECT "column", label, CAST(row_number() OVER (PARTITION BY "column" ORDER BY "rows" DESC, label) - 1 AS INTEGER) AS code, "rows"
FROM (SELECT 'city' AS "column", city AS label, count(*) AS "rows" FROM ({training}) t GROUP BY city
      UNION ALL
      SELECT 'street' AS "column", street AS label, count(*) AS "rows" FROM ({training}) t GROUP BY street) c"""


def clean_name(name: str) -> str:
    """A name in composed Unicode form, without outer white space."""
    space = r"[\s\v\p{Z}\x{85}]"
    return f"regexp_replace(nfc_normalize({name}), '^{space}+|{space}+$', '', 'g')"


def name_key(name: str, kind: str) -> str:
    """Equal for names that match: case does not count, nor does a city's leading mark."""
    key = f"lower({clean_name(name)})"
    return f"regexp_replace({key}, '^г\\. ', '')" if kind == "city" else key


def spellings(kind: str) -> str:
    """`<kind>_spellings`: (key, spelling, region) of a name dictionary, the most frequent ones, ties by code point."""
    table, column, region = ("city_names", "city", "region") if kind == "city" else ("street_names", "street_name", "CAST(NULL AS VARCHAR)")

    def best(value: str) -> str:
        return f"""(SELECT key, {value}, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, {value}) AS place
      FROM {kind}_forms WHERE {value} IS NOT NULL GROUP BY key, {value})"""

    return f"""{kind}_forms AS (SELECT {name_key(column, kind)} AS key, {clean_name(column)} AS spelling, {region} AS region FROM {table}),
     {kind}_spellings AS (SELECT n.key, n.spelling, r.region FROM {best("spelling")} n
      LEFT JOIN {best("region")} r ON r.key = n.key AND r.place = 1 WHERE n.place = 1)"""
