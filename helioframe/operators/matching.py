"""Pairing the events of two sources one to one.

The closest pairs are chosen first, and a chosen event can't be used again. Instead of going through all
possible pairs in order, each round looks at distinct times only: two times that are closest to each other
pair their events off at once, as nothing else can come before. So many events at one time never meet each
other one by one, and rounds end when no two times are within the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _closest_times(left: DataFrame, right: DataFrame, window_us: int) -> DataFrame:
    """``(a, b, apart, from_a, from_b)``: each time of a side with the closest of the other, and from which
    of them the other is the closest. A time can have two such partners, one before and one after it."""
    a = left.select(F.col("us").alias("a")).distinct().withColumn("cell", F.floor(F.col("a") / F.lit(window_us + 1)))
    b = right.select(F.col("us").alias("b")).distinct().withColumn("cell", F.floor(F.col("b") / F.lit(window_us + 1)))
    near = a.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    apart = F.abs(F.col("a") - F.col("b"))
    pairs = near.join(b, "cell").withColumn("apart", apart).filter(F.col("apart") <= window_us)
    least = {side: F.col("apart") == F.min("apart").over(Window.partitionBy(side)) for side in ("a", "b")}
    return (pairs.withColumns({"from_a": least["a"], "from_b": least["b"]})
            .filter("from_a or from_b").select("a", "b", "apart", "from_a", "from_b"))


def _paired_off(times: DataFrame, left: DataFrame, right: DataFrame, left_order: Sequence[str],
                right_order: Sequence[str]) -> DataFrame:
    """``(left_id, right_id)`` of the events that pair off at the closest times.

    A time and its partners form a group if they have no other: their events pair off in order. Where
    such ties form longer chains, or a partner is closer to another time, only the first events of two times
    can pair off in this round.
    """
    def over(side: str, value) -> F.Column:
        return F.max(F.when(F.col(f"from_{side}"), value)).over(Window.partitionBy(side))

    most = times.withColumns({f"of_{side}": F.count(F.when(F.col(f"from_{side}"), 1)).over(Window.partitionBy(side))
                              for side in ("a", "b")})
    # The most partners that a partner has; one that is closer to another time has too many.
    most = most.withColumns({"chain_a": over("a", F.when(F.col("from_b"), F.col("of_b")).otherwise(9)),
                             "chain_b": over("b", F.when(F.col("from_a"), F.col("of_a")).otherwise(9))})
    # Whether the group is that of time a, that of time b, or this pair alone.
    simple = F.col("from_a") & F.col("from_b") & (
        (F.col("of_a") == 1) & (F.col("chain_b") == 1) | (F.col("of_b") == 1) & (F.col("chain_a") == 1))
    hub = F.when(simple & (F.col("of_b") > 1), F.struct(F.lit(1).alias("side"), F.col("b").alias("us"))).when(
        simple, F.struct(F.lit(0).alias("side"), F.col("a").alias("us")))
    placed = materialize(most.select("a", "b", "apart", hub.alias("hub")))

    def ranked(rows: DataFrame, side: str, order: Sequence[str]) -> DataFrame:
        members = placed.filter("hub is not null").select("hub", F.col(side).alias("us")).distinct()
        place = F.row_number().over(Window.partitionBy("hub").orderBy(*order))
        return rows.join(members, "us").select("hub", place.alias("place"), F.col("id").alias(f"{side}_id"))

    grouped = (ranked(left, "a", left_order).join(ranked(right, "b", right_order), ["hub", "place"])
               .select(F.col("a_id").alias("left_id"), F.col("b_id").alias("right_id")))

    def first(rows: DataFrame, side: str, order: Sequence[str]) -> DataFrame:
        place = F.struct(*order)
        return rows.groupBy(F.col("us").alias(side)).agg(F.min_by("id", place).alias(f"{side}_id"),
                                                         F.min(place).alias(f"{side}_place"))

    chained = (placed.join(first(left, "a", left_order), "a")
               .join(first(right, "b", right_order), "b")
               .withColumn("place", F.struct("apart", "a_place", "b_place")))
    least = {side: F.min("place").over(Window.partitionBy(side)) for side in ("a", "b")}
    heads = (chained.withColumns({"least_a": least["a"], "least_b": least["b"]})
             .filter("hub is null and place = least_a and place = least_b")
             .select(F.col("a_id").alias("left_id"), F.col("b_id").alias("right_id")))
    return grouped.unionByName(heads)


def match_one_to_one(left: DataFrame, right: DataFrame, window_us: int, left_order: Sequence[str],
                     right_order: Sequence[str]) -> DataFrame:
    """``(left_id, right_id)``: pairs of events at most ``window_us`` apart, none of which is used twice.

    Both sides hold ``id`` (unique), ``us`` (the time) and their order columns. Possible pairs count in the
    order of their distance, then ``left_order``, then ``right_order``; each is chosen unless one of its
    events is in a pair before it.
    """
    left, right, chosen = materialize(left), materialize(right), None
    while True:
        times = materialize(_closest_times(left, right, window_us))
        if times.isEmpty():
            return chosen if chosen is not None else times.selectExpr("a as left_id", "b as right_id").limit(0)
        found = materialize(_paired_off(times, left, right, left_order, right_order))
        chosen = found if chosen is None else chosen.unionByName(found)
        left = materialize(left.join(found.select(F.col("left_id").alias("id")), "id", "left_anti"))
        right = materialize(right.join(found.select(F.col("right_id").alias("id")), "id", "left_anti"))
