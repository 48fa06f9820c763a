"""Replace personal numbers, dates and addresses with keyed pseudonyms of the same format.

A value becomes a list of symbols, each with its own range: ten for a digit,
26 for a letter, 16 for half an octet of an IP address.  A Feistel network
permutes the list under a secret key: half the symbols are shifted by amounts
that a keyed hash derives from the other half, and the halves change places.
Every round can be undone, so different values of one format never meet, and
equal values get equal pseudonyms in all documents.

Only valid values are replaced: card numbers by their check digit, IP addresses
by their octets, dates by the calendar.  A pseudonym is valid too.

The key reaches the tasks as the result of a subquery, so that query plans, and
logs that hold them, do not show it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# 1900-01-01 to 2099-12-31 has 73,049 days, which is 17 * 4,297.
FIRST_DAY, DAY_RANGES = "1900-01-01", (17, 4297)

# A value stands alone: no letter, digit or joined number on either side.
_EDGE, _END = r"(?<![\p{L}\p{N}_@+]|\p{N}[.-])", r"(?![\p{L}\p{N}_@]|[.-]\p{N})"
# Mail addresses may have letters of all alphabets whose texts put spaces between words.
_LETTER = r"A-Za-z0-9\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{M}"
EMAIL = rf"(?<![{_LETTER}._%+-])[{_LETTER}._%+-]++@[{_LETTER}-]++(?:\.[{_LETTER}-]++)+"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
# Groups of one digit count in numbers of seven digits or more, but not at the end, where another number may follow.
INTERNATIONAL = r"\+(?=\d(?:[ .-]?\d){6})\d{1,3}(?:[ .-]?\d{1,4}){1,4}[ .-]?\d{2,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}"
# With 00 for the plus, only if the country stands apart: 7 to 15 digits follow.
DIALLED = r"00(?=[1-9]\d{0,2}[ .-])\d(?:[ .-]?\d){6,14}(?![ .-]?\d)"
SPACED = r"[2-9]\d{2} [2-9]\d{2} \d{4}"
PHONE = (
    rf"(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
    rf"|{INTERNATIONAL}|{DIALLED}|{SPACED}|\d{{3}}-\d{{2}}-\d{{4}}"
)
# Numbers joined by spaces or hyphens, 13 digits or more in all, up to the next date or phone number.
_NUMBER = r"\d++(?![\p{L}_@]|\.\p{N})"
NUMBERS = rf"(?=\d(?:[ -]?\d){{12}}){_NUMBER}(?:(?:-| (?!(?:{DATE}|{PHONE}){_END})){_NUMBER})*+"
ANY_VALUE = f"{EMAIL}|{_EDGE}(?:{DATE}|{ADDRESS}|{PHONE}|{NUMBERS}){_END}"
# Every text with a value has one of these, which are quicker to look for.
SUSPECT = r"@|\d{3}|\d\.\d|\+\d|\d(?:[ -]?\d){12}"

# First code point and length of ranges that hold nothing but digits or letters:
# digits, A-Z, a-z, other Latin, Greek and Cyrillic letters.
SYMBOLS = (
    (48, 10), (65, 26), (97, 26), (192, 23), (216, 31), (248, 344), (913, 17), (945, 25), (1024, 16), (1040, 64), (1104, 16),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(values: Column, ranges: Column, key: Column, domain: str) -> Column:
    """A keyed permutation of `values`, an array of numbers each below its entry in `ranges`."""
    half = F.floor(F.size(values) / 2).cast("int")
    head = lambda array: F.slice(array, F.lit(1), half)
    tail = lambda array: F.slice(array, half + 1, F.size(array))
    joined = lambda array: F.array_join(array.cast("array<string>"), ",")

    def shifted(state: Column, turn: Column) -> Column:
        """The left half moved by what the keyed hash makes of the right half."""
        message = F.concat_ws("|", F.lit(domain), turn.cast("string"), joined(state["ranges"]), joined(state["right"]))
        digest = F.sha2(F.concat(key, F.lit("|outer|"), F.sha2(F.concat(key, F.lit("|inner|"), message), 512)), 512)
        # Four hex digits for each symbol; 32 symbols before they repeat.
        amount = lambda hexes, at: F.conv(F.substr(hexes, at % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return _let(
            digest,
            lambda d: F.transform(state["left"], lambda v, at: (v + amount(d, at)) % F.get(state["ranges"], at)),
        )

    start = F.struct(
        head(values).alias("left"), head(ranges).alias("ranges"), tail(values).alias("right"), tail(ranges).alias("next")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda state, turn: F.struct(
            state["right"].alias("left"),
            state["next"].alias("ranges"),
            shifted(state, turn).alias("right"),
            state["ranges"].alias("next"),
        ),
        lambda state: F.concat(state["left"], state["right"]),
    )


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def permute_characters(value: Column, key: Column, domain: str) -> Column:
    """`value` with digits and letters permuted; their kinds, places and all other characters stay.

    Separators take no part, so a number written in two ways keeps one pseudonym.
    """

    def symbol(character: Column) -> Column:
        """The character's place in its range of `SYMBOLS`; null for other characters."""
        code = F.ascii(character)
        return F.coalesce(
            *[
                F.when(
                    code.between(first, first + size - 1),
                    F.struct((code - first).alias("value"), F.lit(first).alias("first"), F.lit(size).alias("size")),
                )
                for first, size in SYMBOLS
            ]
        )

    character = lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")

    def refilled(characters: Column, moved: Column) -> Column:
        return F.aggregate(
            characters,
            F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
            lambda done, c: F.when(
                c["symbol"].isNotNull(),
                F.struct(
                    F.concat(done["text"], character(c["symbol"]["first"] + F.get(moved, done["used"]))).alias("text"),
                    (done["used"] + 1).alias("used"),
                ),
            ).otherwise(F.struct(F.concat(done["text"], c["text"]).alias("text"), done["used"].alias("used"))),
            lambda done: done["text"],
        )

    def permuted(characters: Column) -> Column:
        symbols = F.filter(characters["symbol"], lambda s: s.isNotNull())
        moved = permute(F.transform(symbols, lambda s: s["value"]), F.transform(symbols, lambda s: s["size"]), key, domain)
        return _let(moved, lambda m: refilled(characters, m))

    return _let(F.transform(_characters(value), lambda c: F.struct(c.alias("text"), symbol(c).alias("symbol"))), permuted)


def _check_digit(number: Column) -> Column:
    """The last digit that makes a card number valid."""
    digits = F.reverse(_characters(F.regexp_replace(number, r"\D", "")))
    weighed = F.transform(
        digits,
        lambda d, at: F.when(at % 2 == 1, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return ((10 - F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _card(value: Column, key: Column) -> Column:
    body = F.substr(value, F.lit(1), F.length(value) - 1)
    return _let(permute_characters(body, key, "card"), lambda b: F.concat(b, _check_digit(b)))


def _cards_among_numbers(value: Column, key: Column) -> Column:
    """`value`, a run of joined numbers, with every valid card number in it replaced, and how many there were.

    A card number is one or more whole numbers of the run.  Where valid ones
    overlap, the first to begin is taken, with as near to 16 digits as it can have.
    """
    joined = lambda numbers, first, count: F.array_join(F.slice(numbers, first, count), "")

    def valid_from(numbers: Column, first: Column) -> Column:
        """How many numbers the card number that begins at `first` takes; null if there is none."""

        def judged(count: Column) -> Column:
            valid = lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d)
            found = lambda d: F.when(valid(d), F.struct(F.abs(F.length(d) - 16).alias("off"), count.alias("count")))
            return _let(F.regexp_replace(joined(numbers, first, count), r"\D", ""), found)

        longest = F.least(F.lit(19), F.size(numbers) - first + 1)
        return F.array_min(F.transform(F.sequence(F.lit(1), longest), judged))["count"]

    def chosen(counts: Column) -> Column:
        """The card numbers to replace, and the place behind the last."""
        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<first:int,count:int>>").alias("cards"))
        return F.aggregate(
            F.sequence(F.lit(1), F.size(counts)),
            start,
            lambda state, at: _let(
                F.get(counts, at - 1),
                lambda count: F.when(
                    (at >= state["next"]) & count.isNotNull(),
                    F.struct(
                        (at + count).alias("next"),
                        F.array_append(state["cards"], F.struct(at.alias("first"), count.alias("count"))).alias("cards"),
                    ),
                ).otherwise(state),
            ),
        )

    def replaced(numbers: Column, found: Column) -> Column:
        def with_text_before(card: Column, at: Column) -> Column:
            last = F.get(found["cards"], at - 1)
            begin = F.coalesce(last["first"] + last["count"], F.lit(1))
            return F.concat(joined(numbers, begin, card["first"] - begin), _card(joined(numbers, card["first"], card["count"]), key))

        rest = joined(numbers, found["next"], F.size(numbers))
        text = F.concat(F.array_join(F.transform(found["cards"], with_text_before), ""), rest)
        return F.struct(F.when(F.size(found["cards"]) > 0, text).alias("text"), F.size(found["cards"]).alias("n"))

    def searched(numbers: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(1), F.size(numbers)), lambda first: valid_from(numbers, first))
        return _let(_let(counts, chosen), lambda found: replaced(numbers, found))

    # Separators stay with the number after them.
    return _let(F.split(value, "(?=[ -])"), searched)


def _address(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    halves = F.flatten(F.transform(octets, lambda o: F.array(F.floor(o / 16).cast("int"), o % 16)))
    mixed = permute(halves, F.array(*[F.lit(16)] * 8), key, "address")
    joined = lambda m: F.concat_ws(".", *[(F.get(m, F.lit(k)) * 16 + F.get(m, F.lit(k + 1))).cast("string") for k in (0, 2, 4, 6)])
    return F.when(F.forall(octets, lambda o: o <= 255), _let(mixed, joined))


def _date(value: Column, pattern: str, key: Column) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    low, high = DAY_RANGES
    mixed = permute(F.array(day % low, F.floor(day / low).cast("int")), F.array(F.lit(low), F.lit(high)), key, "date")
    moved = lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(m, F.lit(0)) + F.get(m, F.lit(1)) * low)
    return F.when(day.between(0, low * high - 1), F.date_format(_let(mixed, moved), pattern))


def pseudonym(value: Column, key: Column) -> Column:
    """The text that replaces a value found by `ANY_VALUE`, null if nothing in it is valid, and `n`, how many values it held.

    Dates with a slash or dot read day first, or month first where only that is a date.
    """
    local = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^(?:\+|00)\d{1,3}(?!\d)|^\+\d{2}", 0)
    number = F.substr(value, F.length(country) + 1)
    single = (
        F.when(
            value.contains("@"),
            F.concat(permute_characters(local, key, "mail"), F.substr(value, F.length(local) + 1)),
        )
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key))
        .when(
            value.rlike(r"^\d{2}/\d{2}/\d{4}$"),
            F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)),
        )
        .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), F.concat(country, permute_characters(number, key, "phone")))
    )
    counted = lambda text: F.struct(text.alias("text"), text.isNotNull().cast("int").alias("n"))
    numbers = ~value.contains("@") & ~value.rlike(f"^(?:{DATE}|{ADDRESS}|{PHONE})$")
    return F.when(numbers, _cards_among_numbers(value, key)).otherwise(_let(single, counted))


def with_pseudonyms(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the text with pseudonyms, and how many values were replaced.

    Invalid values and all other text stay as they are.  A null text stays null
    with 0 replaced; repeated rows get equal rows.  Whoever has `key` can undo
    the pseudonyms, so it belongs in a secret store.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")
    text = F.col(text_col)
    found = F.when(text.rlike(SUSPECT), F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)))
    spoken = docs.select(F.col(id_col), text.alias("text"), found.alias("_found"), secret.scalar().alias("_key"))
    replaced = lambda v: _let(pseudonym(v, F.col("_key")), lambda p: F.struct(v.alias("old"), p["text"].alias("new"), p["n"].alias("n")))
    spoken = spoken.withColumn("_new", F.transform("_found", replaced))
    between = F.split("text", ANY_VALUE, -1)
    rebuilt = F.concat(
        F.array_join(
            F.transform(
                F.arrays_zip(F.slice(between, F.lit(1), F.size("_new")).alias("before"), F.col("_new").alias("value")),
                lambda part: F.concat(part["before"], F.coalesce(part["value"]["new"], part["value"]["old"])),
            ),
            "",
        ),
        F.element_at(between, -1),
    )
    return spoken.select(
        id_col,
        F.when(F.size("_new") > 0, rebuilt).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate("_new", F.lit(0), lambda total, v: total + v["n"]), F.lit(0)).alias("n_replaced"),
    )
