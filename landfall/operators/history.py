"""What repeated deliveries tell of their keys: version intervals, and changes between full deliveries.

Version intervals say when each state of a key began and when another one replaced it.  Deliveries of a key are ordered by time.  A key may be delivered very often, so its rows are never
sorted in one task: they are split by day, and a day's first row finds its neighbour among the
last rows of earlier days, of which each day has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """``rows`` with ``value`` of the key's previous row in time (``later``: its next one) as ``name``.

    A key has one row for each time.  Without a neighbour the new column is NULL, so ``value`` should
    be a struct if it can be NULL itself.
    """
    def order(column: str) -> Column:
        return F.desc(column) if later else F.asc(column)

    nearest = F.min_by if later else F.max_by
    rows = rows.withColumns({"_day": F.to_date(time), "_value": value})
    within = Window.partitionBy(key, "_day").orderBy(order(time))
    ends = rows.groupBy(key, "_day").agg(nearest("_value", time).alias("_end"))
    before = ends.select(key, "_day", F.lag("_end").over(Window.partitionBy(key).orderBy(order("_day"))).alias("_before"))
    return rows.withColumns({"_beside": F.lag("_value").over(within), "_first": F.row_number().over(within) == 1}).join(
        before, [key, "_day"]).withColumn(name, F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_beside"))).drop(
        "_day", "_value", "_beside", "_first", "_before")


def version_intervals(deliveries: DataFrame, key: str, time: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per version: the key, ``ValidFrom``, ``ValidTo`` (NULL for the latest) and the values.

    Of a key's deliveries at one time the last by ``order`` counts.  A version begins where any value differs
    from the delivery before; NULLs are equal.  Rows without a key or a time are left out.
    """
    content = F.struct(*values)
    states = deliveries.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.max_by(content, F.struct(*order)).alias("state"))
    # As a struct of a struct, the neighbour of a row of NULLs isn't NULL.
    seen = with_neighbour(states, key, time, F.struct("state"), "_previous")
    changes = seen.where(F.col("_previous").isNull() | ~F.col("_previous.state").eqNullSafe(F.col("state"))).drop("_previous")
    return with_neighbour(changes, key, time, F.col(time), "ValidTo", later=True).select(
        key, F.col(time).alias("ValidFrom"), "ValidTo", "state.*")


def delivery_changes(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How each full delivery of a feed differs from the one before it, one row per key.

    ``deliveries`` has a row per feed (``Id``) and file with its ``Columns``, the names of the values; its files are
    put in order by ``LastModifiedDateTime``, then path.  ``rows`` has Id, FullFilePath, RecordNo, Key and ``Values``, an
    array of text.  Of a file's rows with one key the last counts; rows without a key are left out.  The first delivery has
    no changes; after one without rows all keys are new.

    Every row is sent to its own delivery and to the next one, where one grouping compares both: no delivery is joined
    with another, and repeated keys are reduced before the shuffle.
    """
    in_time = Window.partitionBy("Id").orderBy("LastModifiedDateTime", "FullFilePath")
    # One row per file, so a feed's files fit one task.
    numbered = deliveries.select("Id", "FullFilePath", "Columns", F.row_number().over(in_time).alias("_number"))
    sent = rows.where("Key IS NOT NULL").join(numbered.drop("Columns"), ["Id", "FullFilePath"]).select(
        "Id", "Key", "Values", "RecordNo", F.explode(F.array(F.struct("_number", F.lit(True).alias("_own")), F.struct(
            (F.col("_number") + 1).alias("_number"), F.lit(False).alias("_own")))).alias("_to"))

    def last(own: bool) -> Column:
        return F.max_by("Values", F.when(F.col("_to._own") == own, F.col("RecordNo")))

    states = sent.groupBy("Id", F.col("_to._number").alias("_number"), "Key").agg(
        last(True).alias("_after"), last(False).alias("_before"))
    before, after = F.col("_before"), F.col("_after")
    differing = F.array_compact(F.transform("Columns", lambda name, i: F.when(
        ~F.get(before, i).eqNullSafe(F.get(after, i)), name)))
    change = F.when(before.isNull(), "new").when(after.isNull(), "gone").otherwise("changed")
    return states.where(~before.eqNullSafe(after)).join(numbered.where("_number > 1"), ["Id", "_number"]).select(
        "Id", "FullFilePath", "Key", change.alias("Change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("ChangedColumns"))
