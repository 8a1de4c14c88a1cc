"""Jobs on repeated deliveries: the history of members, changes between deliveries, targets without re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import convert
from landfall.jobs import inventory, loads
from landfall.operators import history
from landfall.operators import load as loader
from landfall.operators.history import version_intervals
from landfall.operators.store import ORIGIN
from landfall.session import stored

MEMBERS = ("dw", "Member")
MEMBER_COLUMNS = {"member_id": "bigint", "full_name": "string", "birth_date": "date", "zip": "string",
                  "enrolled": "boolean", "email": "string"}


def delivered_members(run: loads.Run) -> DataFrame:
    """The member target's rows after an active load, with their file's time and their place in it."""
    which = loads.lake_active(run)
    pairs = run.pairs(which)
    ents, matched = loads.selection(run, which, pairs)
    kept = loader.surviving([e for e in ents if e.valid and e.id in matched.ids and e.target == MEMBERS])
    run = run.staged(kept, matched)
    frames = []
    for e in kept:
        frame, _ = loader.entity_frame(run.spark, run.zone, e, matched[e.id], numbered=True)
        rows = convert.target_row(frame, ["FullFilePath", "RecordNo"], e.mapping)
        present = {c.name for c in e.mapping.columns}
        values = [(F.col(f"`{c}`") if c in present else F.lit(None)).cast(t).alias(c) for c, t in MEMBER_COLUMNS.items()]
        frames.append(rows.select(F.lit(e.id).alias("Id"), "FullFilePath", "RecordNo", *values))
    empty = run.spark.createDataFrame([], "Id int, FullFilePath string, RecordNo bigint, " + ", ".join(
        f"{c} {t}" for c, t in MEMBER_COLUMNS.items()))
    return loads.union_all(frames, empty).join(pairs.select("Id", "FullFilePath", "LastModifiedDateTime"), ["Id", "FullFilePath"])


def member_history_with(run: loads.Run) -> DataFrame:
    key, *values = MEMBER_COLUMNS
    return version_intervals(delivered_members(run), key, "LastModifiedDateTime", ["FullFilePath", "RecordNo", "Id"], values)


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a member's record had in the deliveries, with the time it began and the time it was replaced."""
    return member_history_with(loads.table_run(spark, folder))


def delivery_changes_with(run: loads.Run) -> DataFrame:
    which = loads.lake_active(run).where("CreateTable")
    pairs = run.pairs(which)
    ents, matched = loads.selection(run, which, pairs)
    feeds = [e for e in ents if e.valid and e.id in matched.ids]
    run = run.staged(feeds, matched)
    frames = []
    for e in feeds:
        frame, broken = loader.entity_frame(run.spark, run.zone, e, matched[e.id], numbered=True)
        values = F.transform(convert.cell_structs(e.mapping, broken), lambda cell: cell["Value"])
        frames.append(frame.select(F.lit(e.id).alias("Id"), "FullFilePath", "RecordNo", values.alias("Values")))
    rows = loads.union_all(frames, run.spark.createDataFrame([], "Id int, FullFilePath string, RecordNo bigint, Values array<string>"))
    columns = run.spark.createDataFrame([(e.id, [c.name for c in e.mapping.columns]) for e in feeds], "Id int, Columns array<string>")
    return history.delivery_changes(rows.withColumn("Key", F.get("Values", F.lit(0))), pairs.join(columns, "Id"))


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that are new, changed or gone in each delivery of the feeds that replace their targets.

    A key is the first mapped column; values are compared as converted, and rendered as text.
    """
    return delivery_changes_with(loads.table_run(spark, folder))


def redeliveries(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """(Id, FullFilePath, Original) for files that repeat an earlier file of the same entity line by line."""
    same = ["Id", "_lines", "_h1", "_h2"]
    known = pairs.join(contents, "FullFilePath")
    first = known.groupBy(*same).agg(F.min(F.struct("LastModifiedDateTime", "FullFilePath"))["FullFilePath"].alias("Original"))
    return known.join(first, same).where("FullFilePath != Original").select("Id", "FullFilePath", "Original")


def withdraw(run: loads.Run, copies: DataFrame) -> DataFrame:
    """Take the rows of re-delivered files out of all targets.

    ``copies`` has the columns of :func:`redeliveries`.  A target that holds such rows gets a new version without
    them; a second run finds none.  One row per file that had rows in its target.
    """
    entity, path = ORIGIN
    loaded = copies.select(F.col("Id").alias(entity), F.col("FullFilePath").alias(path), "Original")
    reports = []
    for schema, table in run.store.targets():
        rows = run.store.read(schema, table, origin=True)
        if path not in rows.columns:
            continue
        removed = rows.groupBy(entity, path).agg(F.count("*").alias("RowsRemoved")).join(loaded, [entity, path])
        removed = stored(removed, "withdrawn")
        if removed.isEmpty():
            continue
        left = run.store.replace(rows.join(removed, [entity, path], "left_anti"), schema, table)
        reports.append(removed.select(
            F.col(entity).alias("Id"), F.lit(schema).alias("DestinationSchema"), F.lit(table).alias("DestinationTable"),
            F.col(path).alias("FullFilePath"), "Original", "RowsRemoved", F.lit(left).cast("bigint").alias("TargetRows")))
    return loads.union_all(reports, run.spark.createDataFrame(
        [], "Id int, DestinationSchema string, DestinationTable string, FullFilePath string, Original string, "
            "RowsRemoved bigint, TargetRows bigint"))


def withdraw_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all active entities, then take out again what identical copies of earlier files have added."""
    run = loads.table_run(spark, folder)
    which = loads.lake_active(run)
    pairs = run.pairs(which)
    run.load(which, pairs=pairs)
    return withdraw(run, redeliveries(pairs, inventory.repeated_contents(inventory.csv_lines(spark, folder))))
