"""Exact medians and percentiles of groups of any size.

Equal values are counted first.  The counts are sorted over many tasks and summed
up along the order, which tells which places of its group each value takes.  So no task
holds a whole group, however uneven the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small
from flatcast.operators.ordering import with_positions

# Rows whose running total one task works out.
RUN_ROWS = 100_000


def with_running_total(frame: DataFrame, order: Sequence[Column], amount: str, name: str, run_rows: int = RUN_ROWS) -> DataFrame:
    """`frame` plus `name`, the sum of `amount` over all rows before in `order`.

    Totals run within stretches of `run_rows` rows, and on over one row for each stretch.
    """
    placed = with_positions(frame, order, "_pos").withColumn("_run", F.floor(F.col("_pos") / run_rows))
    runs = placed.groupBy("_run").agg(F.sum(amount).alias("_sum"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.select("_run", F.sum("_sum").over(before(Window.orderBy("_run"))).alias("_carried"))
    within = F.sum(amount).over(before(Window.partitionBy("_run").orderBy("_pos")))
    total = F.coalesce(within, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return placed.join(broadcast_if_small(carried), "_run").withColumn(name, total).select(*frame.columns, name)


def _placed_values(rows: DataFrame, groups: Sequence[str], value: str, weight: str | None) -> DataFrame:
    """Each distinct non-null `value` of each group, in order: `_first` and `_last` of the places it takes, and the group's `rows`.

    Places count from 0 within the group.  A row stands for `weight` equal rows, or for itself.
    """
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(amount.alias("_n"))
    order = [*[F.col(g).asc_nulls_first() for g in groups], F.col(value).asc()]
    placed = with_running_total(counts, order, "_n", "_before")
    spans = placed.groupBy(*groups).agg(F.min("_before").alias("_start"), F.sum("_n").alias("rows"))
    spans = spans.select(*[F.col(g).alias(f"_of_{g}") for g in groups], "_start", "rows")
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    first = F.col("_before") - F.col("_start")
    return placed.join(broadcast_if_small(spans), same).select(
        *groups, value, "rows", first.alias("_first"), (first + F.col("_n") - 1).alias("_last")
    )


def group_medians(rows: DataFrame, groups: Sequence[str], value: str, name: str = "median", weight: str | None = None) -> DataFrame:
    """(groups, rows, `name`) with the median of the non-null `value`s; an even count takes the mean of the two middle ones.

    With `weight`, a column of counts, each row stands for that many equal ones.
    """
    return _middles(_placed_values(rows, groups, value, weight), groups, value, name)


def _middles(placed: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """(groups, rows, `name`) from values with the places `_first` to `_last` that they take among the `rows` of their group."""
    # The middle places; the same one twice if the count is odd.
    low, high = _holds_middles()
    return (
        placed.where(low | high)
        .groupBy(*groups, "rows")
        .agg((F.sum(F.col(value).cast("double") * (low.cast("int") + high.cast("int"))) / 2).alias(name))
    )


def _holds_middles() -> tuple[Column, Column]:
    """Whether the lower and the upper middle place are among `_first` to `_last`."""
    middle = lambda place: F.floor(place / 2).between(F.col("_first"), F.col("_last"))
    return middle(F.col("rows") - 1), middle(F.col("rows"))


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as `value` rises, and is equal for values about 3 % apart."""
    value = value.cast("double")
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 32)).cast("int")


def rolling_medians(rows: DataFrame, groups: Sequence[str], day: str, value: str, name: str, days: int) -> DataFrame:
    """(groups, `day`, `name`): the median of a group's `value`s of the `days` days before each day on which it has any.

    Made for groups of any size.  Values are first counted by magnitude, and only
    these counts are summed over the days.  They tell in which magnitude each
    median lies, so no other values have to be put in order.  Rows with a null
    group or day are left out.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in (*groups, day, value)])
    sized = rows.where(known).select(*groups, day, value, _magnitude(F.col(value)).alias("_size"))
    daily = sized.groupBy(*groups, day, "_size").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    asked = daily.select(*groups, day).distinct().checkpoint()
    # A group has few counts, so they are brought together once instead of each with its copies for later days.
    together = daily.repartition(*groups) if groups else daily
    later = together.withColumn(day, F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, days))))
    counts = later.join(broadcast_if_small(asked), [*groups, day], "left_semi").groupBy(*groups, day, "_size").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(*groups, day)
    low, high = _holds_middles()
    held = (
        _with_places(counts, whole.orderBy("_size"))
        .withColumn("rows", F.sum("_n").over(whole))
        .where(low | high)
        .select(*groups, F.col(day).alias("_asked"), "_size", "rows", F.col("_first").alias("_start"))
        .checkpoint()
    )

    held = held.withColumn(day, F.explode(F.sequence(F.date_sub("_asked", days), F.date_sub("_asked", 1))))
    keys = [*groups, day, "_size"]
    near = sized.join(broadcast_if_small(held.select(*keys).distinct()), keys, "left_semi").groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    near = held.join(near, keys).groupBy(*groups, "_asked", "_size", "rows", "_start", value).agg(F.sum("_n").alias("_n"))
    placed = _with_places(near, Window.partitionBy(*groups, "_asked", "_size").orderBy(value))
    placed = placed.withColumn("_first", F.col("_start") + F.col("_first")).withColumn("_last", F.col("_start") + F.col("_last"))
    return _middles(placed, [*groups, "_asked"], value, name).select(*groups, F.col("_asked").alias(day), name)


def _with_places(counts: DataFrame, order: WindowSpec) -> DataFrame:
    """`counts` plus the places `_first` to `_last` that each row's `_n` values take in `order`."""
    last = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1
    return counts.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)


def group_percentiles(rows: DataFrame, groups: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """(groups, one column for each of `percents`): the smallest value that at least so many percent of the group's do not exceed."""
    # Whole numbers throughout, as 0.1 * 30 may exceed 3.
    at = {name: F.greatest(F.lit(0), F.floor((F.col("rows") * percent + 99) / 100) - 1) for name, percent in percents.items()}
    held = [F.min(F.when(place.between(F.col("_first"), F.col("_last")), F.col(value))).alias(name) for name, place in at.items()]
    return _placed_values(rows, groups, value, None).groupBy(*groups).agg(*held)
