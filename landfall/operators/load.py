"""The loader: convert matched files by mapping and write them to their targets.

A run takes selected entities (with their load positions and mappings), the files each
one matched, a landing zone to read records from, and a target store.  It

1. rejects entities whose mapping is invalid, before any write;
2. stages the records of all matched files in one pass and counts them by file;
3. per target, applies its entities in load order: ``CreateTable`` true empties the
   target before the entity's first file, otherwise rows are appended.  Rows an
   entity writes and a later recreate of the same target erases within the run are
   never written, so each target gets exactly one Spark write per run (a refresh to a
   staged version, or an append);
4. records one audit row per (entity, file): counts, status and wall-clock times.

Only one row per entity reaches the driver; files, their counts and records never do.
Different targets are written by concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import convert
from landfall.functions.csvtext import join_fields
from landfall.functions.convert import EntityMapping
from landfall.operators.store import ORIGIN
from landfall.session import checkpoint_root, scratch_folder
from landfall.sources.zones import staged

AUDIT_COLUMNS = [
    "RunId", "Id", "SourceTable", "DestinationSchema", "DestinationTable", "SourcePath", "LoadStartDate", "LoadEndDate",
    "SourceDataCount", "DestinationDataCount", "Status", "LoadPosition", "QuarantinedCount",
]
RESULT_COLUMNS = [
    "Id", "SourceTable", "DestinationSchema", "DestinationTable", "FullFilePath",
    "SourceDataCount", "DestinationDataCount", "Status", "LoadPosition",
]
MAX_CONCURRENT_TARGETS = 8
LOG = logging.getLogger(__name__)


@dataclass
class Entity:
    id: int
    source_table: str | None
    schema: str | None
    table: str | None
    create: bool
    position: int
    mapping: EntityMapping
    problems: list[str] = field(default_factory=list)

    @property
    def valid(self) -> bool:
        return not self.problems

    @property
    def target(self) -> tuple[str | None, str | None]:
        return (self.schema, self.table)


def collect_entities(plan: DataFrame, problems: DataFrame) -> list[Entity]:
    """Driver-side Entity objects from plan rows (with ``columns`` and ``LoadPosition``).

    Plan rows are configuration: one per selected entity.  Each row's problems are
    joined on first, so one small collect brings everything.
    """
    per_entity = problems.groupBy("Id").agg(F.collect_set("Problem").alias("_problems"))
    out = []
    for r in plan.join(per_entity, "Id", "left").collect():
        out.append(Entity(
            id=r["Id"], source_table=r["SourceTable"], schema=r["DestinationSchema"],
            table=r["DestinationTable"], create=bool(r["CreateTable"]),
            position=r["LoadPosition"],
            mapping=convert.mapping_from_plan_columns(r["columns"]),
            problems=sorted(set(r["_problems"] or [])),
        ))
    return sorted(out, key=lambda e: e.position)


class Matches:
    """The files that entities matched, as (Id, FullFilePath) rows in a scratch folder.

    Only which entities have files (``ids``) reaches the driver.
    """

    def __init__(self, pairs: DataFrame):
        spark = pairs.sparkSession
        folder = scratch_folder(spark, "matches")
        pairs.select("Id", "FullFilePath").distinct().write.parquet(folder)
        self.rows = spark.read.parquet(folder)
        self.ids = {r["Id"] for r in self.rows.select("Id").distinct().collect()}

    def files(self, ids) -> DataFrame:
        """Paths of these entities' files; one that several of them matched may repeat."""
        return self.rows.where(F.col("Id").isin(sorted(ids))).select("FullFilePath")

    def get(self, entity_id: int) -> DataFrame | None:
        """Paths of one entity's files, None if it has none."""
        return self.files([entity_id]) if entity_id in self.ids else None

    def __getitem__(self, entity_id: int) -> DataFrame:
        return self.files([entity_id])


def file_counts(zone, matches: Matches, ids) -> DataFrame:
    """(Id, FullFilePath, SourceDataCount) of these entities' files, all counted in one pass."""
    counts = zone.records(matches.files(ids)).groupBy("FullFilePath").agg(F.count(F.lit(1)).alias("_n"))
    return matches.rows.where(F.col("Id").isin(sorted(ids))).join(counts, "FullFilePath", "left").select(
        "Id", "FullFilePath", F.coalesce("_n", F.lit(0)).alias("SourceDataCount"))


def entity_frame(spark: SparkSession, zone, entity: Entity, files: DataFrame, numbered: bool = False,
                 keep: tuple[str, ...] = ()):
    """Evaluated mapping expressions for an entity's records: (frame, broken flags)."""
    asked = {"numbered": numbered} | ({"placed": True} if "Place" in keep else {})
    recs = zone.records(files, **asked)
    keys = ["FullFilePath"] + (["RecordNo"] if numbered else []) + list(keep)
    frame, broken = convert.evaluate_sources(spark, recs, keys + ["Fields"], entity.mapping)
    return frame, broken


def entity_rows(spark: SparkSession, zone, entity: Entity, files: DataFrame, strict: bool = False,
                keep=None) -> DataFrame:
    """Typed target rows of one entity, its columns named and ordered as mapped, and their ORIGIN."""
    frame, broken = entity_frame(spark, zone, entity, files)
    if keep is not None:
        frame = frame.where(keep(frame, broken))
    rows = convert.target_row(frame, ["FullFilePath"], entity.mapping, strict=strict)
    columns = [F.col(f"`{c}`") for c in rows.columns[1:]]
    return rows.select(*columns, F.lit(entity.id).alias(ORIGIN[0]), F.col("FullFilePath").alias(ORIGIN[1]))


def refresh_target(spark: SparkSession, zone, entity: Entity, files: DataFrame, store) -> int:
    """Replace the entity's target by its converted records, whatever it held; returns how many rows it has now.

    The new table has the mapped columns in order, with their declared types, also without any record.
    After an invalid mapping or a failed conversion the target is as it was before.
    """
    if not entity.valid:
        raise ValueError(f"{entity.schema}.{entity.table} left unchanged, its mapping has {', '.join(entity.problems)}")
    return store.replace(entity_rows(spark, zone, entity, files), *entity.target)


def surviving(entities: list[Entity]) -> list[Entity]:
    """Of one target's entities, in load order, those whose rows it holds after they all ran."""
    last_create = max((i for i, e in enumerate(entities) if e.create), default=0)
    return entities[last_create:]


def entity_cells(spark: SparkSession, zone, entity: Entity, files: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per (file, record, mapping row) with raw, rendered and failure facts."""
    frame, broken = entity_frame(spark, zone, entity, files, numbered=numbered)
    keys = ["FullFilePath"] + (["RecordNo"] if numbered else [])
    return frame.select(
        F.lit(entity.id).alias("Id"),
        F.lit(entity.schema).cast("string").alias("DestinationSchema"),
        F.lit(entity.table).cast("string").alias("DestinationTable"),
        *keys, F.size("Fields").alias("_width"), join_fields(F.col("Fields")).alias("_line"),
        F.inline(convert.cell_structs(entity.mapping, broken)),
    )


def now(spark: SparkSession) -> dt.datetime:
    """The wall-clock time in the session's zone, in which file times are kept too."""
    return spark.sql("SELECT localtimestamp()").first()[0]


@dataclass
class LoadResult:
    audit: DataFrame
    # Per target: entity Ids whose rows the target holds after the run, in load order.
    survivors: dict[tuple, list[int]]
    # Targets this run wrote to that exist afterwards.
    written: list[tuple]
    # Per target whose write failed: the error.  Such a target is as it was before.
    errors: dict[tuple, Exception]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# What became of an entity's files, besides the statuses Failed and Rejected.
WRITTEN, ERASED = "Written", "Erased"


def run_load(
    spark: SparkSession,
    zone,
    entities: list[Entity],
    matches: Matches,
    store,
    audit_path: str | None = None,
    strict: bool = False,
    publish: dict[int, bool] | None = None,
    keep=None,
    set_aside: DataFrame | None = None,
) -> LoadResult:
    """Load ``entities`` (in load order) from their matched files into ``store``.

    ``publish`` (optional) names entities whose rows must not reach the target: they
    are audited as Failed and leave the target as it was before their turn.  ``keep``
    (optional) maps an entity to a Column over its evaluated frame that selects the
    records to write; ``set_aside`` then gives the records held back (Id, FullFilePath, Held).
    """
    with_files = sorted((e for e in entities if e.id in matches.ids), key=lambda e: e.position)
    ids = [e.id for e in with_files]
    zone = staged(spark, zone, matches.files(ids))
    held = set_aside if set_aside is not None else spark.createDataFrame([], "Id int, FullFilePath string, Held bigint")
    counts_folder = scratch_folder(spark, "counts")
    file_counts(zone, matches, ids).join(held, ["Id", "FullFilePath"], "left").fillna(0, ["Held"]).withColumn(
        "_expected", F.col("SourceDataCount") - F.col("Held")).write.parquet(counts_folder)
    files = spark.read.parquet(counts_folder)
    expected = {r["Id"]: r["n"] for r in files.groupBy("Id").agg(F.sum("_expected").alias("n")).collect()}

    outcomes: list[tuple] = []
    by_target: dict[tuple, list[Entity]] = {}
    for e in with_files:
        if e.valid and (publish is None or publish.get(e.id, False)):
            by_target.setdefault(e.target, []).append(e)
        else:
            t = now(spark)
            held_back = publish is not None and not publish.get(e.id, False)
            outcomes.append((e.id, t, t, "Failed" if held_back else "Rejected"))

    jobs = []
    survivors: dict[tuple, list[int]] = {}
    for target, ents in by_target.items():
        kept = surviving(ents)
        survivors[target] = [e.id for e in kept]
        frames = [entity_rows(spark, zone, e, matches[e.id], strict=strict,
                              keep=keep(e) if keep else None) for e in kept]
        # Rows of the others would be erased by the refresh; their files share its outcome.
        jobs.append((target, ents[: -len(kept)], kept, _union(frames), any(e.create for e in ents)))

    def write(job):
        target, erased, kept, df, refresh = job
        start = now(spark)
        counts = error = None
        try:
            if refresh:
                counts = store.replace(df, *target, by=ORIGIN)
            elif any(expected[e.id] for e in kept):  # otherwise the target is left as it is
                counts = store.append(df, *target, by=ORIGIN)
        except Exception as exc:  # a failed write leaves the target as it was
            LOG.error("writing %s failed", target, exc_info=exc)
            error = exc
        end = now(spark)
        rows = [(e.id, start, end, "Failed" if error else WRITTEN if e in kept else ERASED) for e in [*erased, *kept]]
        return rows, counts, store.current(*target) is not None, error

    present = []
    errors: dict[tuple, Exception] = {}
    written = spark.createDataFrame([], f"{ORIGIN[0]} int, {ORIGIN[1]} string, count bigint")
    if jobs:
        with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_TARGETS, len(jobs))) as pool:
            for job, (rows, counts, exists, error) in zip(jobs, pool.map(write, jobs)):
                outcomes.extend(rows)
                if counts is not None:
                    written = written.unionByName(counts)
                if exists:
                    present.append(job[0])
                if error:
                    errors[job[0]] = error
                    survivors[job[0]] = []
    audit = audit_rows(spark, with_files, files, outcomes, written, quarantined=keep is not None)
    if audit_path:
        audit.write.mode("append").parquet(audit_path)
    return LoadResult(audit=audit, survivors=survivors, written=present, errors=errors)


def audit_rows(spark: SparkSession, entities: list[Entity], files: DataFrame, outcomes: list[tuple], written: DataFrame,
               quarantined: bool) -> DataFrame:
    """One audit row per (entity, file); a file succeeds if its committed rows are as many as expected.

    ``outcomes`` has a row per entity, ``files`` and ``written`` have one per entity and file.
    """
    known = {e.id: (e.source_table, e.schema, e.table, e.position) for e in entities}
    per_entity = spark.createDataFrame([(*o, *known[o[0]]) for o in outcomes], (
        "Id int, LoadStartDate timestamp_ntz, LoadEndDate timestamp_ntz, _outcome string, SourceTable string, "
        "DestinationSchema string, DestinationTable string, LoadPosition int"))
    counts = written.toDF("Id", "FullFilePath", "_rows")
    done = F.col("_outcome").isin(WRITTEN, ERASED)
    found = F.when(F.col("_outcome") == WRITTEN, F.coalesce("_rows", F.lit(0))).when(
        F.col("_outcome") == ERASED, F.col("_expected"))
    rows = files.join(per_entity, "Id").join(counts, ["Id", "FullFilePath"], "left").withColumns({
        "RunId": F.expr("uuid()"), "SourcePath": F.col("FullFilePath"), "DestinationDataCount": found,
        "Status": F.when(~done, F.col("_outcome")).when(found == F.col("_expected"), "Success").otherwise("Failed"),
        "QuarantinedCount": F.when(done & F.lit(quarantined), F.col("Held")),
    })
    checkpoint_root(spark)
    # Written once, so that run ids stay as they are.
    return rows.select(*AUDIT_COLUMNS).checkpoint()


def result_rows(audit: DataFrame) -> DataFrame:
    """The per-(entity, file) result of a run, in the loader's reporting columns."""
    return audit.select(
        "Id", "SourceTable", "DestinationSchema", "DestinationTable",
        F.col("SourcePath").alias("FullFilePath"), "SourceDataCount", "DestinationDataCount",
        "Status", "LoadPosition",
    )
