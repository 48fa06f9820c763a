"""Tell wanted from unwanted URLs with host rules and character language models.

Hand-written rules judge the hosts they name.  The URLs they judge then train
two character models, one of accepted and one of rejected URLs, and the models
judge the rest.

Each model is a variable-order Markov chain over 32 symbols: the chance of a
character blends what followed its last three, two, one and no characters,
each order trusted by how much was seen after that context (Witten-Bell
smoothing).  A URL's score is the mean log-likelihood ratio per character.
The limit is set on a fifth of the judged URLs, held out from the counts,
where the two error rates add up to the least.

With 32 symbols and contexts of three, a model has 32^4 entries whatever the
size of the table, so it can always be sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatcast.session import shared_folder

SYMBOLS = 32
ORDER = 3
# Start of text is 0, letters are 1 to 26, then a digit, slash, dot, hyphen and anything else.
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_PLAIN = _LETTERS + "0123456789/.-"
_CODED = _LETTERS.upper() + "[" * 10 + "\\]^"


class HostRule(NamedTuple):
    """`pattern` is a host and a path prefix, such as `example.net/en/`."""

    verdict: str
    pattern: str


def host_of(url: Column) -> Column:
    """From after `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _LETTERS.upper(), _LETTERS)


def path_of(url: Column) -> Column:
    """From after the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits a URL, as a struct of verdict and pattern; null if none does.

    A rule fits its host and every subdomain when the path starts with the
    rule's.  Of rules of one length the first given wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        name, slash, rest = rule.pattern.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits.append(
            F.when(
                on_host & path.startswith(slash + rest),
                F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern")),
            )
        )
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,pattern:string>")


def _with_grams(frame: DataFrame, url: Column) -> DataFrame:
    """`frame` plus `_grams`: each character of a URL with the three before it, as one number below 32^4."""
    text = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", "")
    coded = F.regexp_replace(F.translate(text, _PLAIN, _CODED), r"(?s)[^A-Z\[\\\]^]", "_")
    codes = F.filter(F.transform(F.split(coded, ""), lambda c: F.ascii(c) - 64), lambda c: c > 0)

    def gram(code: Column, at: Column) -> Column:
        value = code
        for back in range(1, ORDER + 1):
            value = value + F.coalesce(F.get(F.col("_codes"), at - back), F.lit(0)) * SYMBOLS**back
        return value

    return frame.withColumn("_codes", codes).withColumn("_grams", F.transform("_codes", gram)).drop("_codes")


def _smoothed(seen: str, total: str, kinds: str, shorter: Column) -> Column:
    """Witten-Bell: what was seen after this context, topped up by the next shorter one."""
    count, context, distinct = (F.coalesce(F.col(c), F.lit(0)) for c in (seen, total, kinds))
    return F.when(context + distinct > 0, (count + distinct * shorter) / (context + distinct)).otherwise(shorter)


def fit_ratios(judged: DataFrame) -> DataFrame:
    """`gram` and `ratio` for all 32^4 grams: how much likelier it is among accepted URLs (log).

    `judged` has `_grams` and a boolean `accepted`.  Every table joined here
    has at most 32^4 rows, so all but the first are broadcast.
    """
    spark = judged.sparkSession
    shared_folder(spark)
    counts = (
        judged.select("accepted", F.explode("_grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
        .checkpoint()
    )
    shorter = spark.range(1).select(
        F.col("id").alias("tail"), F.lit(1 / SYMBOLS).alias("pa"), F.lit(1 / SYMBOLS).alias("pr")
    )
    for length in range(1, ORDER + 2):
        size = SYMBOLS**length
        seen = counts.groupBy((F.col("gram") % size).cast("long").alias("id")).agg(
            F.sum("a").alias("a"), F.sum("r").alias("r")
        )
        contexts = seen.groupBy(F.floor(F.col("id") / SYMBOLS).alias("context")).agg(
            F.sum("a").alias("na"),
            F.sum("r").alias("nr"),
            F.count_if(F.col("a") > 0).alias("ka"),
            F.count_if(F.col("r") > 0).alias("kr"),
        )
        shorter = (
            spark.range(size)
            .withColumn("context", F.floor(F.col("id") / SYMBOLS))
            .withColumn("tail", F.col("id") % (size // SYMBOLS))
            .join(F.broadcast(shorter), "tail")
            .join(F.broadcast(seen), "id", "left")
            .join(F.broadcast(contexts), "context", "left")
            .select(
                F.col("id").alias("tail"),
                _smoothed("a", "na", "ka", F.col("pa")).alias("pa"),
                _smoothed("r", "nr", "kr", F.col("pr")).alias("pr"),
            )
        )
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("pa") / F.col("pr")).alias("ratio")).checkpoint()


def with_scores(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """`rows` with `_grams` replaced by `score`, their mean ratio to two decimals; null without grams.

    Grams are looked up in a broadcast table, and their sums are complete
    within the task that read the URL, so one small row each is shuffled.
    """
    kept = [c for c in rows.columns if c != "_grams"]
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    grams = numbered.select("_row", *kept, F.explode_outer("_grams").alias("gram"))
    return (
        grams.join(F.broadcast(ratios), "gram", "left")
        .groupBy("_row", *kept)
        .agg(F.round(F.avg("ratio"), 2).alias("score"))
        .drop("_row")
    )


def fit_limit(held_out: DataFrame) -> float | None:
    """The score below which a URL is rejected; None when either kind is missing.

    `held_out` has `score` and `accepted`.  Scores have two decimals and a
    bounded range, so the table of counts by score stays small.
    """
    by_score = held_out.groupBy("score").agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")
    )
    everything = Window.partitionBy(F.lit(0))
    below = Window.partitionBy(F.lit(0)).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    errors = by_score.select(
        ((F.col("score") + F.coalesce(F.lag("score").over(everything.orderBy("score")), F.col("score"))) / 2).alias(
            "limit"
        ),
        (
            F.coalesce(F.sum("a").over(below), F.lit(0)) / F.nullif(F.sum("a").over(everything), F.lit(0))
            + 1
            - F.coalesce(F.sum("r").over(below), F.lit(0)) / F.nullif(F.sum("r").over(everything), F.lit(0))
        ).alias("error"),
    )
    return errors.where("error is not null").agg(F.min_by("limit", F.struct("error", "limit"))).first()[0]


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, host, path, rule, verdict and score.

    `rule` is the pattern that decided, or null when the models did; `score`
    is null where a rule decided.  A URL that is null or has no `://` has an
    empty host and path and fits no rule; one without characters has no score
    and is allowed.  Repeated rows get equal verdicts.  When the rules accept no
    URL or reject none, there is nothing to compare and every other URL is allowed.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    split = pages.select(F.col(id_col), F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"))
    rows = _with_grams(split.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)), F.col("_url"))
    judged = rows.where("_rule is not null").select("_url", "_grams", (F.col("_rule.verdict") == "allow").alias("accepted"))
    for_limit = F.pmod(F.xxhash64("_url"), F.lit(5)) == 0
    ratios = fit_ratios(judged.where(~for_limit))
    limit = fit_limit(with_scores(judged.where(for_limit), ratios))
    open_rows = rows.withColumn("_grams", F.when(F.col("_rule").isNull(), F.col("_grams"))).drop("_url")
    by_model = F.when(F.col("score") < F.lit(limit).cast("double"), "block").otherwise("allow")
    return with_scores(open_rows, ratios).select(
        id_col,
        "host",
        "path",
        F.col("_rule.pattern").alias("rule"),
        F.coalesce("_rule.verdict", by_model).alias("verdict"),
        "score",
    )
