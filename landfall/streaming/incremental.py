"""Continuous loading: landed files are picked up as they arrive, each exactly once.

The landing root is a Structured Streaming file source (text, one row per physical
line).  Its checkpoint remembers which files were taken, so a stopped job resumes with
the files that arrived since, and a file that lands late, whatever its time stamp, is
still loaded.  Each micro-batch converts its files' records for every eligible entity
(valid mapping, appending rather than recreating) and appends them to the targets as
segments named after the stream and the batch, then writes one audit row per (entity, file) into the
batch's audit partition.  A replayed batch finds its audit partition and is skipped; if
it failed between a target append and the audit, the named segment is found committed
and not written again, so no file is loaded twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import convert
from landfall.functions.csvtext import is_blank, split_fields
from landfall.operators.load import Entity, now
from landfall.session import path_exists, stored
from landfall.sources.landing import hidden_path, path_from_uri, root_path_of

AUDIT_SCHEMA = (
    "StreamId string, BatchId bigint, RunId string, Id int, SourceTable string, DestinationSchema string, "
    "DestinationTable string, SourcePath string, LoadStartDate timestamp_ntz, "
    "LoadEndDate timestamp_ntz, SourceDataCount bigint, DestinationDataCount bigint, "
    "Status string, LoadPosition int"
)
AUDIT_COLUMNS = [column.split()[0] for column in AUDIT_SCHEMA.split(", ")]
# What became of an entity's files in one batch.
OUTCOME_SCHEMA = (
    "Id int, SourceTable string, DestinationSchema string, DestinationTable string, "
    "LoadStartDate timestamp_ntz, LoadEndDate timestamp_ntz, Status string, LoadPosition int"
)
NEVER_TOO_OLD = "36500d"
# A batch costs a few jobs per target whatever it holds, so it is bounded by its size, not by its number of files.
BATCH_BYTES = 1 << 30


def arriving_lines(spark: SparkSession, root: str, bytes_per_batch: int) -> DataFrame:
    """Physical lines of CSV files under ``root`` as they arrive (oldest first): Uri, FileName, Text."""
    root_path = root_path_of(spark, root)
    stream = (
        spark.readStream.format("text").option("lineSep", "\n")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .option("maxBytesPerTrigger", bytes_per_batch).option("maxFileAge", NEVER_TOO_OLD)
        .load(root)
    )
    uri, path = F.col("Uri"), path_from_uri(F.col("Uri"), root_path)
    lines = stream.select(F.col("_metadata.file_path").alias("Uri"), F.col("value").alias("Text"))
    # Decoding a path for every line costs more than reading it, and most URIs show that they needn't be decoded.
    name = F.when(uri.contains("%"), F.substring_index(path, "/", -1)).otherwise(F.substring_index(uri, "/", -1))
    maybe_hidden = uri.contains("/_") | uri.contains("/.")
    return lines.where(~maybe_hidden | ~hidden_path(path)).select("Uri", name.alias("FileName"), "Text")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint from its first start on."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def load_batch(root: str, batch: DataFrame, batch_id: int, entities: list[Entity],
               store, audit_path: str, stream: str) -> None:
    """Convert and append one micro-batch of files that arrived under ``root``; audit every (entity, file).

    The batch belongs to the stream's own session, which is the one its expressions
    are analysed in.
    """
    spark = batch.sparkSession
    if path_exists(spark, f"{audit_path}/StreamId={stream}/BatchId={batch_id}"):
        return
    names = sorted({e.source_table for e in entities if e.source_table is not None})
    batch = batch.where(F.col("FileName").isin(names)).persist()
    try:
        counts = batch.groupBy("Uri", "FileName").agg(F.count_if(~is_blank(F.col("Text"))).alias("SourceDataCount"))
        files = stored(counts.select(
            path_from_uri(F.col("Uri"), root_path_of(spark, root)).alias("FullFilePath"), "FileName", "SourceDataCount"), "arrived")
        # One row per file name that a rule asks for; the files themselves stay in Spark.
        arrived = {r["FileName"]: r["n"] for r in files.groupBy("FileName").agg(F.sum("SourceDataCount").alias("n")).collect()}
        records = batch.where(~is_blank(F.col("Text"))).select("FileName", split_fields(F.col("Text")).alias("Fields"))
        by_target: dict[tuple, list[Entity]] = {}
        for e in entities:
            if e.source_table in arrived:
                by_target.setdefault(e.target, []).append(e)
        outcomes = []
        for target, work in by_target.items():
            frames = []
            for e in work:
                recs = records.where(F.col("FileName") == F.lit(e.source_table))
                frame, _ = convert.evaluate_sources(spark, recs, ["Fields"], e.mapping)
                frames.append(convert.target_row(frame, [], e.mapping))
            df = frames[0]
            for f in frames[1:]:
                df = df.unionByName(f, allowMissingColumns=True)
            start = now(spark)
            written = store.append(df, *target, segment=f"stream-{stream}-batch-{batch_id:012d}")
            end = now(spark)
            ok = written == sum(arrived[e.source_table] for e in work)
            outcomes += [(e.id, e.source_table, e.schema, e.table, start, end, "Success" if ok else "Failed", e.position)
                         for e in work]
        loaded = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
        rows = files.join(F.broadcast(loaded), files["FileName"] == loaded["SourceTable"]).withColumns({
            "StreamId": F.lit(stream), "BatchId": F.lit(batch_id).cast("bigint"), "RunId": F.expr("uuid()"),
            "SourcePath": F.col("FullFilePath"),
            "DestinationDataCount": F.when(F.col("Status") == "Success", F.col("SourceDataCount")),
        })
        rows.select(*AUDIT_COLUMNS).write.mode("append").partitionBy("StreamId", "BatchId").parquet(audit_path)
    finally:
        batch.unpersist()


def run_incremental(spark: SparkSession, root: str, entities: list[Entity], store, audit_path: str,
                    checkpoint: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Load whatever arrived since the last run, then stop (resumable from ``checkpoint``)."""
    eligible = [e for e in entities if e.valid and not e.create]
    query = (
        arriving_lines(spark, root, bytes_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: load_batch(
            root, df, bid, eligible, store, audit_path, stream_id(spark, checkpoint)))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def loaded_files(spark: SparkSession, audit_path: str) -> DataFrame:
    """One row per (entity, file) loaded so far, in the loader's reporting columns."""
    if not path_exists(spark, audit_path):
        return spark.createDataFrame([], AUDIT_SCHEMA).select(
            "Id", "SourceTable", "DestinationSchema", "DestinationTable",
            F.col("SourcePath").alias("FullFilePath"), "SourceDataCount", "DestinationDataCount",
            "Status", "LoadPosition")
    return spark.read.parquet(audit_path).select(
        "Id", "SourceTable", "DestinationSchema", "DestinationTable",
        F.col("SourcePath").alias("FullFilePath"), "SourceDataCount", "DestinationDataCount",
        "Status", "LoadPosition")
