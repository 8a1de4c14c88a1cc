"""Load jobs: run the loader for a selection of entities and report the audit rows.

Every job here works on any landing zone (see :mod:`landfall.sources.zones`).  The
``(spark, folder)`` entry points read the zone from the inventory tables
(landing_files + landed_records) and write targets to a fresh store folder under the
session's checkpoint directory, so each run starts from empty targets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables
from landfall.functions import convert
from landfall.functions.csvtext import join_fields
from landfall.operators import inventory as inv
from landfall.operators import load as loader
from landfall.operators.store import ORIGIN, FolderStore
from landfall.plans import control
from landfall.session import scratch_folder, stored
from landfall.sources.landing import csv_only
from landfall.sources.zones import InferringZone, TableZone, staged

NAMED_TARGET = "Member"


@dataclass
class Run:
    """Everything one load run needs: session, zone, control tables and stores."""

    spark: SparkSession
    zone: object
    entities: DataFrame
    mappings: DataFrame
    store: FolderStore
    audit_path: str

    @classmethod
    def create(cls, spark: SparkSession, zone, entities: DataFrame, mappings: DataFrame,
               store_root: str | None = None) -> "Run":
        root = store_root or scratch_folder(spark, "warehouse")
        return cls(spark, zone, entities, mappings, FolderStore(spark, root), f"{root}/_audit")

    def plan(self) -> DataFrame:
        """All entities with LoadPosition (over all of them) and their ordered mapping."""
        return control.with_load_position(
            control.load_plan(self.entities, self.mappings, with_columns=True))

    def problems(self) -> DataFrame:
        return control.plan_validation(self.entities, self.mappings)

    def csv_files(self) -> DataFrame:
        return csv_only(self.zone.listing())

    def pairs(self, selected: DataFrame) -> DataFrame:
        """(Id, FullFilePath, LastModifiedDateTime) for every matched CSV file."""
        return inv.entity_file_match(selected.select("Id", "SourceTable"), self.csv_files()).select(
            "Id", "FullFilePath", "LastModifiedDateTime")

    def staged(self, ents: list[loader.Entity], matched: loader.Matches, numbered: bool = True,
               placed: bool = False) -> "Run":
        """The same run reading the entities' files from one staged copy."""
        zone = staged(self.spark, self.zone, matched.files([e.id for e in ents]), numbered, placed)
        return Run(self.spark, zone, self.entities, self.mappings, self.store, self.audit_path)

    def selected(self, which: DataFrame) -> list[loader.Entity]:
        return loader.collect_entities(which, self.problems())

    def load(self, selected_plan: DataFrame, pairs: DataFrame | None = None, **kw) -> loader.LoadResult:
        ents = self.selected(selected_plan)
        matched = loader.Matches(pairs if pairs is not None else self.pairs(selected_plan))
        return loader.run_load(self.spark, self.zone, ents, matched, self.store, self.audit_path, **kw)


def table_run(spark: SparkSession, folder: str) -> Run:
    zone = TableZone(spark, tables.landing_files(spark, folder), tables.landed_lines(spark, folder))
    return Run.create(spark, zone, tables.entities(spark, folder), tables.mappings(spark, folder))


# ------------------------------------------------------------------ selections

def lake_active(run: Run) -> DataFrame:
    return control.lake_active_entities(run.plan())


def named(run: Run, name: str) -> DataFrame:
    return control.source_system_filter(control.entities_by_destination(run.plan(), name))


def by_markers(run: Run, markers: DataFrame) -> DataFrame:
    """Entities chosen by marker files: '<stem>.scala' names a target; 'DataLoad' loads all active.

    Adds Marker, the smallest stem that selected each entity.  Marker files are a small
    job folder listing, so whether a 'DataLoad' marker exists is decided on the driver.
    """
    stems = markers.where(F.col("FileName").endswith(".scala")).select(
        F.expr("substring(FileName, 1, length(FileName) - 6)").alias("Marker")).distinct()
    plan = run.plan()
    named_stems = stems.where(F.col("Marker") != F.lit("DataLoad"))
    chosen = control.source_system_filter(plan).join(
        named_stems, plan["DestinationTable"] == named_stems["Marker"])
    if stems.agg(F.bool_or(F.col("Marker") == F.lit("DataLoad"))).collect()[0][0]:
        chosen = chosen.unionByName(control.lake_active_entities(plan).withColumn("Marker", F.lit("DataLoad")))
    return chosen.groupBy(*plan.columns).agg(F.min("Marker").alias("Marker"))


# ------------------------------------------------------------------ runs

def load_active_with(run: Run) -> loader.LoadResult:
    return run.load(lake_active(run))


def load_active(spark: SparkSession, folder: str) -> DataFrame:
    """Load every active lake entity; one result row per (entity, matched file)."""
    return loader.result_rows(load_active_with(table_run(spark, folder)).audit)


def load_with_inference_with(run: Run) -> loader.LoadResult:
    which = lake_active(run)
    pairs = run.pairs(which)
    ents, matched = selection(run, which, pairs)
    files = matched.files([e.id for e in ents if e.valid])
    zone = InferringZone(run.spark, run.zone, files, scratch_folder(run.spark, "types"))
    return loader.run_load(run.spark, zone, ents, matched, run.store, run.audit_path)


def load_with_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Load every active lake entity, with each file's field types inferred before the declared conversion.

    Unlike the other loads, which read fields as text, this one loses what a type doesn't keep, such as leading zeros.
    """
    return loader.result_rows(load_with_inference_with(table_run(spark, folder)).audit)


def load_named_with(run: Run, name: str = NAMED_TARGET) -> loader.LoadResult:
    return run.load(named(run, name))


def load_named(spark: SparkSession, folder: str, name: str = NAMED_TARGET) -> DataFrame:
    return loader.result_rows(load_named_with(table_run(spark, folder), name).audit)


def load_by_marker_with(run: Run, markers: DataFrame) -> DataFrame:
    chosen = by_markers(run, markers)
    result = run.load(chosen.drop("Marker"))
    return loader.result_rows(result.audit).join(chosen.select("Id", "Marker"), "Id")


def load_by_marker(spark: SparkSession, folder: str) -> DataFrame:
    return load_by_marker_with(table_run(spark, folder), tables.markers(spark, folder))


# ------------------------------------------------------------------ cell views

def union_all(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out if out is not None else empty


CELL_SCHEMA = (
    "Id int, DestinationSchema string, DestinationTable string, FullFilePath string, "
    "RecordNo bigint, _width int, _line string, ColumnIndex int, DestinationColumn string, "
    "Raw string, Value string, Failed boolean, SourceNull boolean"
)


def cells(run: Run, ents: list[loader.Entity], matched: loader.Matches, numbered: bool = True) -> DataFrame:
    """Cells of valid entities over their matched files (see loader.entity_cells)."""
    frames = [
        loader.entity_cells(run.spark, run.zone, e, matched[e.id], numbered=numbered)
        for e in ents if e.valid and e.id in matched.ids
    ]
    empty = run.spark.createDataFrame([], CELL_SCHEMA)
    if not numbered:
        empty = empty.drop("RecordNo")
    return union_all(frames, empty)


def selection(run: Run, which: DataFrame, pairs: DataFrame | None = None):
    ents = run.selected(which)
    matched = loader.Matches(pairs if pairs is not None else run.pairs(which))
    return ents, matched


CELL_COLUMNS = ["Id", "DestinationSchema", "DestinationTable", "FullFilePath", "RecordNo",
                "DestinationColumn", "Value"]


def load_active_target_cells_with(run: Run) -> DataFrame:
    which = lake_active(run)
    ents, matched = selection(run, which)
    run = run.staged(ents, matched)
    result = loader.run_load(run.spark, run.zone, ents, matched, run.store, run.audit_path)
    kept = [e for e in ents if e.id in {i for ids in result.survivors.values() for i in ids}]
    return cells(run, kept, matched).select(*CELL_COLUMNS)


def load_active_target_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every target after the active load, one row per (entity, file, record, column)."""
    return load_active_target_cells_with(table_run(spark, folder))


PROJECTED_ENTITY = 105


def mapped_projection_with(run: Run, entity_id: int = PROJECTED_ENTITY) -> DataFrame:
    which = run.plan().where(F.col("Id") == entity_id)
    ents, matched = selection(run, which)
    return cells(run, [e for e in ents if e.valid], matched).select(
        "Id", "FullFilePath", "RecordNo", "DestinationColumn", "Value")


def mapped_projection(spark: SparkSession, folder: str, entity_id: int = PROJECTED_ENTITY) -> DataFrame:
    """One entity's records converted by its mapping, one row per (file, record, column)."""
    return mapped_projection_with(table_run(spark, folder), entity_id)


def derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of mapping rows defined by an expression rather than a bare field."""
    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    derived = {(e.id, c.index) for e in ents for c in e.mapping.columns if not c.bare}
    keys = run.spark.createDataFrame(sorted(derived), "Id int, ColumnIndex int")
    return cells(run.staged(ents, matched), ents, matched).join(F.broadcast(keys), ["Id", "ColumnIndex"]).select(
        "Id", "FullFilePath", "RecordNo", "DestinationColumn", "Value")


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (entity, mapping row): cells, missing source values, failed and converted ones.

    Entities without a matched file have zero counts.
    """
    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    staged_run = run.staged(ents, matched, numbered=False)
    counts = cells(staged_run, ents, matched, numbered=False).groupBy("Id", "ColumnIndex").agg(
        F.count(F.lit(1)).alias("Cells"),
        F.count_if("SourceNull").alias("SourceNulls"),
        F.count_if("Failed").alias("Failed"),
    )
    mapped = spark.createDataFrame(
        [(e.id, e.table, c.index, c.name) for e in ents if e.valid for c in e.mapping.columns],
        "Id int, DestinationTable string, ColumnIndex int, DestinationColumn string")
    return mapped.join(counts, ["Id", "ColumnIndex"], "left").fillna(0, ["Cells", "SourceNulls", "Failed"]).select(
        "Id", "DestinationTable", "DestinationColumn", "Cells", "SourceNulls", "Failed",
        (F.col("Cells") - F.col("SourceNulls") - F.col("Failed")).alias("Converted"),
    )


def typed_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (field text, declared type) of bare-field mappings with its converted value."""
    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    run = run.staged(ents, matched, numbered=False)
    frames, types = [], {}
    for e in ents:
        bare = [c for c in e.mapping.columns if c.bare and c.spark_type is not None]
        if not e.valid or e.id not in matched.ids or not bare:
            continue
        recs = run.zone.records(matched[e.id], numbered=False)
        frames.append(recs.select(F.inline(F.array(*[
            F.struct(F.get(F.col("Fields"), int(c.source.strip()[2:])).alias("Value"),
                     F.lit(c.declared).alias("DeclaredType"))
            for c in bare
        ]))))
        types.update({c.declared: c.spark_type for c in bare})
    empty = run.spark.createDataFrame([], "Value string, DeclaredType string")
    values = union_all(frames, empty).where(F.col("Value").isNotNull()).distinct()
    conv = F.lit(None).cast("string")
    for declared, spark_type in sorted(types.items()):
        conv = F.when(F.col("DeclaredType") == declared,
                      F.col("Value").try_cast(spark_type).cast("string")).otherwise(conv)
    return values.select("Value", "DeclaredType", conv.alias("Converted"))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load clean records; set aside short records and records with a failed value."""
    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    run = run.staged(ents, matched)
    frames = []
    for e in ents:
        if not e.valid or e.id not in matched.ids:
            continue
        frame, broken = loader.entity_frame(run.spark, run.zone, e, matched[e.id], numbered=True)
        short = F.size("Fields") < F.lit(e.mapping.needed)
        bad = convert.any_failed(e.mapping, broken)
        frames.append(frame.where(short | bad).select(
            F.lit(e.id).alias("Id"), "FullFilePath", "RecordNo",
            F.when(short, "short_record").otherwise("bad_value").alias("Reason"),
            join_fields(F.col("Fields")).alias("Line"),
            F.when(short, F.array().cast("array<string>"))
            .otherwise(convert.failed_columns(e.mapping, broken)).alias("BadColumns"),
        ))
    empty = run.spark.createDataFrame(
        [], "Id int, FullFilePath string, RecordNo bigint, Reason string, Line string, BadColumns array<string>")
    quarantined_path = f"{run.store.root}/_quarantine"
    union_all(frames, empty).write.mode("append").parquet(quarantined_path)
    quarantined = run.spark.read.parquet(quarantined_path)
    held = quarantined.groupBy("Id", "FullFilePath").agg(F.count(F.lit(1)).alias("Held"))

    def keep(e):
        return lambda frame, broken: (
            (F.size("Fields") >= F.lit(e.mapping.needed)) & ~convert.any_failed(e.mapping, broken))

    loader.run_load(run.spark, run.zone, ents, matched, run.store, run.audit_path, keep=keep, set_aside=held)
    return quarantined


def strict_cast_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load with strict conversion: an entity publishes only if every value converts."""
    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    run = run.staged(ents, matched, numbered=False)
    with_files = [e for e in ents if e.id in matched.ids]
    bad = {}
    c = cells(run, with_files, matched, numbered=False)
    for r in c.groupBy("Id").agg(F.count_if("Failed").alias("n")).collect():
        bad[r["Id"]] = int(r["n"])
    publish = {e.id: e.valid and bad.get(e.id, 0) == 0 for e in with_files}
    result = loader.run_load(run.spark, run.zone, with_files, matched, run.store, run.audit_path,
                             strict=True, publish=publish)
    publish = {e.id: publish[e.id] and e.target not in result.errors for e in with_files}
    facts = run.spark.createDataFrame(
        [(e.id, bad.get(e.id, 0) if e.valid else None, publish[e.id]) for e in with_files],
        "Id int, BadValues bigint, Published boolean")
    files = result.audit.groupBy("Id", "DestinationSchema", "DestinationTable").agg(
        F.count(F.lit(1)).alias("Files"), F.sum("SourceDataCount").alias("Records"))
    return files.join(facts, "Id")


def multi_file_union(spark: SparkSession, folder: str) -> DataFrame:
    """What feeds each target: entities, (entity, file) pairs, records and distinct rows."""
    from landfall.operators.targets import row_tuples

    run = table_run(spark, folder)
    ents, matched = selection(run, lake_active(run))
    run = run.staged(ents, matched, numbered=False)
    feeding: dict[tuple, list[loader.Entity]] = {}
    for e in ents:
        if e.valid and e.id in matched.ids:
            feeding.setdefault(e.target, []).append(e)
    fed = spark.createDataFrame([(e.id, *t) for t, es in feeding.items() for e in es],
                                "Id int, DestinationSchema string, DestinationTable string")
    base = loader.file_counts(run.zone, matched, matched.ids).join(fed, "Id").groupBy("DestinationSchema", "DestinationTable").agg(
        F.count_distinct("Id").cast("int").alias("Entities"), F.count(F.lit(1)).alias("Files"),
        F.sum("SourceDataCount").alias("Rows"))
    tuples = union_all([
        row_tuples(union_all([loader.entity_rows(run.spark, run.zone, e, matched[e.id]) for e in es], None).drop(*ORIGIN),
                   t[0], t[1])
        for t, es in sorted(feeding.items(), key=lambda kv: str(kv[0]))
    ], spark.createDataFrame([], "DestinationSchema string, DestinationTable string, _row array<string>"))
    distinct = tuples.distinct().groupBy("DestinationSchema", "DestinationTable").agg(
        F.count(F.lit(1)).alias("DistinctRows"))
    return base.join(distinct, ["DestinationSchema", "DestinationTable"], "left").select(
        "DestinationSchema", "DestinationTable", "Entities", "Files", "Rows",
        F.coalesce(F.col("DistinctRows"), F.lit(0)).cast("bigint").alias("DistinctRows"))


def rerun_load_active(spark: SparkSession, folder: str) -> DataFrame:
    """Run the active load twice over the same files; rows per target after each run.

    Both runs read one staged copy of the files.
    """
    run = table_run(spark, folder)
    run = run.staged(*selection(run, lake_active(run)), numbered=False)
    first = load_active_with(run)
    after_first = {t: run.store.row_count(*t) for t in first.written}
    second = load_active_with(run)
    rows = [(t[0], t[1], after_first.get(t, 0), run.store.row_count(*t))
            for t in sorted(set(first.written) | set(second.written), key=str)]
    return run.spark.createDataFrame(
        rows, "DestinationSchema string, DestinationTable string, FirstRunRows bigint, SecondRunRows bigint")


def parquet_target_write(spark: SparkSession, folder: str) -> DataFrame:
    """Run the active load into a warehouse folder; describe every table written."""
    run = table_run(spark, folder)
    result = load_active_with(run)
    rows = []
    for schema, table in sorted(result.written, key=str):
        df = run.store.read(schema, table)
        rows.append((schema, table, [f.name for f in df.schema.fields],
                     [f.dataType.simpleString() for f in df.schema.fields], df.count()))
    return run.spark.createDataFrame(
        rows, "DestinationSchema string, DestinationTable string, Columns array<string>, "
              "Types array<string>, Rows bigint")


def _done_pairs(run: Run, pairs: DataFrame, audit: DataFrame) -> DataFrame:
    ents = run.entities.select("Id", F.col("DestinationTable").alias("_dt"))
    ok = audit.where(F.lower(F.trim(F.col("Status"))) == "success").where(F.col("SourcePath").isNotNull())
    keyed = pairs.join(ents, "Id")
    done = keyed.join(ok.select(F.col("DestinationTable").alias("_dt"), F.col("SourcePath").alias("FullFilePath")).distinct(),
                      ["_dt", "FullFilePath"], "left_semi")
    return done.select("Id", "FullFilePath")


def restart_after_stop_with(run: Run, audit: DataFrame) -> DataFrame:
    which = lake_active(run)
    pairs = run.pairs(which)
    done = _done_pairs(run, pairs, audit)
    pending = pairs.join(done, ["Id", "FullFilePath"], "left_anti")
    creators = which.where(F.col("CreateTable")).select("Id")
    reload_all = pairs.join(pending.select("Id").distinct(), "Id", "left_semi").join(creators, "Id", "left_semi")
    todo = pending.unionByName(reload_all).select("Id", "FullFilePath").distinct()
    result = run.load(which, pairs=todo)
    return loader.result_rows(result.audit)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a stopped run: load only matched files without a successful audit row."""
    return restart_after_stop_with(table_run(spark, folder), tables.audit_log(spark, folder))


def incremental_since_last_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, load only files modified after its target's last successful load."""
    run = table_run(spark, folder)
    audit = tables.audit_log(spark, folder)
    which = lake_active(run)
    marks = audit.where(F.lower(F.trim(F.col("Status"))) == "success").groupBy("DestinationTable").agg(
        F.max("LoadEndDate").alias("_wm"))
    pairs = run.pairs(which).join(which.select("Id", "DestinationTable"), "Id").join(
        marks, "DestinationTable", "left")
    taken = pairs.where(F.col("_wm").isNull() | (F.col("LastModifiedDateTime") > F.col("_wm")))
    return loader.result_rows(run.load(which, pairs=taken.select("Id", "FullFilePath")).audit)


def load_latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each selected entity from its newest matched file only."""
    run = table_run(spark, folder)
    which = lake_active(run)
    newest = run.pairs(which).groupBy("Id").agg(
        F.max(F.struct("LastModifiedDateTime", "FullFilePath"))["FullFilePath"].alias("FullFilePath"))
    return loader.result_rows(run.load(which, pairs=newest).audit)


UPSERT_LOAD_TYPES = ("Incremental", "Delta")


def upsert_frame(run: Run, e: loader.Entity, times: DataFrame, files: DataFrame) -> DataFrame:
    """An entity's typed rows with their delivery order (file time, path, place in the file)."""
    frame, _ = loader.entity_frame(run.spark, run.zone, e, files, keep=("Place",))
    rows = convert.target_row(frame, ["FullFilePath", "Place"], e.mapping)
    return rows.join(times, "FullFilePath").withColumn(
        "_order", F.struct("LastModifiedDateTime", "FullFilePath", "Place")).drop(
        "LastModifiedDateTime", "FullFilePath", "Place")


def merge_by_key(current: DataFrame | None, delivered: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Merge delivered rows into ``current`` by ``keys``: the latest delivery of a key wins.

    Returns the merged target and per-key facts (the keys, Inserted, Updated).  The latest
    version per key is a max over the delivery order, a partial aggregation, so a key
    with a huge share of the rows never sorts in one task.  Rows whose first key column is
    NULL are not merged; in the other key columns NULL equals NULL.
    """
    cols = [c for c in delivered.columns if c != "_order"]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    key = F.struct(*[F.col(f"`{k}`") for k in keys]).alias("_k")
    latest = stored(delivered.where(F.col(f"`{keys[0]}`").isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), "_order").alias("_row"),
        # Tells several versions from one without a distinct count, which would shuffle all rows once more.
        (F.min(content) != F.max(content)).alias("_changed"),
    ), "latest")
    new_rows = latest.select("_row.*")
    changed = F.col("_changed")
    if current is None:
        return new_rows, latest.select("_k.*", F.lit(True).alias("Inserted"), changed.alias("Updated"))
    keyed = current.withColumn("_k", key)
    same_key = F.col("old._k").eqNullSafe(F.col("new._k"))
    kept = keyed.alias("old").join(latest.select("_k").alias("new"), same_key, "left_anti").drop("_k")
    # A target may hold a key several times; it is unchanged if all those rows equal the new one.
    old = keyed.groupBy("_k").agg(F.min(content).alias("_low"), F.max(content).alias("_high"))
    new_hash = F.xxhash64(*[F.col(f"_row.`{c}`") for c in cols])
    differs = (F.col("_low") != new_hash) | (F.col("_high") != new_hash)
    facts = latest.alias("new").join(old.alias("old"), same_key, "left").select(
        "new._k.*", F.col("_low").isNull().alias("Inserted"),
        (F.coalesce(differs, F.lit(False)) | changed).alias("Updated"))
    return kept.unionByName(new_rows), facts


#: Key columns of targets that their first column doesn't identify.
MERGE_KEYS = {("dw", "MemberCoverage"): ("member_id", "plan_code", "coverage_start")}


def keyed_upsert_load(spark: SparkSession, folder: str,
                      merge_keys: dict[tuple[str, str], tuple[str, ...]] = MERGE_KEYS) -> DataFrame:
    """Merge landed rows into targets by key for incremental (appending) entities.

    Entities: those the active load selects, with LoadType Incremental or Delta and
    CreateTable not true.  The other selected entities are loaded in full first, so deliveries
    update the rows they wrote.  ``merge_keys`` names each target's key columns; by default
    the key is the leading mapped column.  Rows with a NULL in the first key column cannot
    be merged and are counted, not written.  Returns one summary row per target; the merged
    target is written as a new version.
    """
    run = table_run(spark, folder)
    active = lake_active(run)
    merged_by_key = F.coalesce(
        F.col("LoadType").isin(list(UPSERT_LOAD_TYPES)) & ~F.coalesce(F.col("CreateTable"), F.lit(False)), F.lit(False))
    which = active.where(merged_by_key)
    pairs = run.pairs(which)
    ents, matched = selection(run, which, pairs)
    by_target: dict[tuple, list[loader.Entity]] = {}
    for e in ents:
        if e.valid and e.id in matched.ids and e.mapping.columns:
            by_target.setdefault(e.target, []).append(e)
    run.load(active.where(~merged_by_key))
    run = run.staged(ents, matched, numbered=False, placed=True)
    out = []
    for target, es in sorted(by_target.items(), key=lambda kv: str(kv[0])):
        keys = merge_keys.get(target) or (es[0].mapping.columns[0].physical_name,)
        times = pairs.where(F.col("Id").isin([e.id for e in es])).select(
            "FullFilePath", "LastModifiedDateTime").distinct()
        delivered = union_all([upsert_frame(run, e, times, matched[e.id]) for e in es], None)
        merged, facts = merge_by_key(run.store.read(*target), delivered, *keys)
        summary = facts.agg(F.count_if("Inserted"), F.count_if("Updated")).collect()[0]
        written = run.store.replace(merged, *target)
        src = delivered.agg(F.count(F.lit(1)), F.count_if(F.col(f"`{keys[0]}`").isNull())).collect()[0]
        out.append((target[0], target[1], ",".join(keys), int(src[0]), int(src[1]), int(summary[0] or 0),
                    int(summary[1] or 0), written))
    return spark.createDataFrame(
        out, "DestinationSchema string, DestinationTable string, KeyColumn string, SourceRows bigint, "
             "NullKeyRows bigint, Inserted bigint, Updated bigint, Rows bigint")


AUDIT_LOG_COLUMNS = ["RunId", "SourceTable", "DestinationTable", "LoadStartDate", "LoadEndDate",
                     "SourceDataCount", "DestinationDataCount", "Status", "SourcePath"]


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the active load and read back the audit table it appended to.

    One row per (entity, file) in the audit log's own layout: a fresh RunId, the file
    and target names, wall-clock start and end of the target's write, both counts, the
    status and the file's path.
    """
    run = table_run(spark, folder)
    load_active_with(run)
    return spark.read.parquet(run.audit_path).select(*AUDIT_LOG_COLUMNS)


def skip_empty_load(spark: SparkSession, folder: str) -> DataFrame:
    """Files without records: audited with zero counts, and no rows appended for them.

    Runs the active load and reports, per (entity, file) with no records, its audit
    status and whether its target exists afterwards (a refresh leaves an empty typed
    table; an append of nothing leaves the target as it was).
    """
    run = table_run(spark, folder)
    result = load_active_with(run)
    existing = spark.createDataFrame([(*t, True) for t in run.store.targets()],
                                     "DestinationSchema string, DestinationTable string, _exists boolean")
    empty = loader.result_rows(result.audit).where(F.col("SourceDataCount") == 0)
    return empty.join(existing, ["DestinationSchema", "DestinationTable"], "left").select(
        "Id", "DestinationSchema", "DestinationTable", "FullFilePath", "Status", "DestinationDataCount",
        F.col("_exists").isNotNull().alias("TargetExists"))


# Reference SQL (DuckDB dialect, tables as views under their own names).  Conversion
# never drops a record, so a load's per-file result is fixed by selection, matching,
# validation and record counts.
def _load_sql(selection: str, pairs_filter: str = "", extra: str = "") -> str:
    from landfall.jobs.control import PLAN_VALIDATION_SQL
    from landfall.jobs.inventory import LISTED_CSV_SQL

    return f"""
WITH positioned AS (
  SELECT *, CAST(row_number() OVER (ORDER BY SequenceofLoad ASC NULLS LAST, Id) AS INT) AS LoadPosition
  FROM load_entities),
chosen AS ({selection}),
invalid AS (SELECT DISTINCT Id FROM ({PLAN_VALIDATION_SQL})),
csv AS ({LISTED_CSV_SQL}),
phys AS (
  SELECT f.FullFilePath, unnest(string_split(r.Line, chr(10))) AS text
  FROM landed_records r JOIN landing_files f USING (FileId)),
counts AS (SELECT FullFilePath, count(*) FILTER (WHERE NOT regexp_matches(text, '^\\s*$')) AS n
           FROM phys GROUP BY FullFilePath),
pairs AS (
  SELECT c.*, f.FullFilePath, f.LastModifiedDateTime
  FROM chosen c JOIN csv f ON f.FileName = c.SourceTable {pairs_filter})
SELECT p.Id, p.SourceTable, p.DestinationSchema, p.DestinationTable, p.FullFilePath,
       coalesce(k.n, 0) AS SourceDataCount,
       CASE WHEN p.Id IN (SELECT Id FROM invalid) THEN NULL ELSE coalesce(k.n, 0) END AS DestinationDataCount,
       CASE WHEN p.Id IN (SELECT Id FROM invalid) THEN 'Rejected' ELSE 'Success' END AS Status,
       p.LoadPosition{extra}
FROM pairs p LEFT JOIN counts k USING (FullFilePath)
"""


_LAKE_ACTIVE = "SELECT * FROM positioned WHERE IsActive AND SourceSystem = 'AzureDatalake'"

LOAD_ACTIVE_SQL = _load_sql(_LAKE_ACTIVE)

LOAD_NAMED_SQL = _load_sql(
    "SELECT * FROM positioned WHERE DestinationTable = 'Member' AND SourceSystem = 'AzureDatalake'")

LOAD_BY_MARKER_SQL = _load_sql(
    """
    SELECT p.*, min(m.stem) AS Marker
    FROM positioned p JOIN (
      SELECT DISTINCT substr(FileName, 1, length(FileName) - 6) AS stem
      FROM job_markers WHERE ends_with(FileName, '.scala')) m
      ON (m.stem = 'DataLoad' AND p.IsActive AND p.SourceSystem = 'AzureDatalake')
      OR (m.stem <> 'DataLoad' AND p.DestinationTable = m.stem AND p.SourceSystem = 'AzureDatalake')
    GROUP BY ALL
    """,
    extra=", p.Marker",
)

LOAD_LATEST_FILES_SQL = _load_sql(
    _LAKE_ACTIVE,
    pairs_filter="""QUALIFY row_number() OVER (PARTITION BY c.Id
                   ORDER BY f.LastModifiedDateTime DESC, f.FullFilePath DESC) = 1""",
)

INCREMENTAL_SINCE_LAST_SUCCESS_SQL = _load_sql(
    _LAKE_ACTIVE,
    pairs_filter="""WHERE f.LastModifiedDateTime > coalesce(
        (SELECT max(a.LoadEndDate) FROM load_audit a
          WHERE a.DestinationTable = c.DestinationTable AND lower(trim(a.Status)) = 'success'),
        TIMESTAMP '0001-01-01')""",
)

RESTART_AFTER_STOP_SQL = _load_sql(
    _LAKE_ACTIVE,
    pairs_filter="""WHERE NOT EXISTS (
        SELECT 1 FROM load_audit a WHERE a.SourcePath = f.FullFilePath
          AND a.DestinationTable = c.DestinationTable AND lower(trim(a.Status)) = 'success')
      OR (c.CreateTable AND EXISTS (
        SELECT 1 FROM csv g WHERE g.FileName = c.SourceTable AND NOT EXISTS (
          SELECT 1 FROM load_audit a WHERE a.SourcePath = g.FullFilePath
            AND a.DestinationTable = c.DestinationTable AND lower(trim(a.Status)) = 'success')))""",
)

RERUN_LOAD_ACTIVE_SQL = f"""
WITH per_file AS ({LOAD_ACTIVE_SQL}),
ent AS (
  SELECT p.Id, p.DestinationSchema, p.DestinationTable, p.LoadPosition, e.CreateTable,
         sum(p.SourceDataCount) AS n
  FROM per_file p JOIN load_entities e USING (Id)
  WHERE p.Status <> 'Rejected'
  GROUP BY ALL),
last AS (SELECT DestinationSchema, DestinationTable,
                max(LoadPosition) FILTER (WHERE CreateTable) AS lp FROM ent GROUP BY ALL),
firsts AS (
  SELECT e.DestinationSchema, e.DestinationTable, l.lp,
         sum(e.n) FILTER (WHERE l.lp IS NULL OR e.LoadPosition >= l.lp) AS FirstRunRows
  FROM ent e JOIN last l USING (DestinationSchema, DestinationTable) GROUP BY ALL)
SELECT DestinationSchema, DestinationTable, FirstRunRows,
       CASE WHEN lp IS NULL THEN 2 * FirstRunRows ELSE FirstRunRows END AS SecondRunRows
FROM firsts WHERE lp IS NOT NULL OR FirstRunRows > 0
"""


def _parquet_target_write_sql() -> str:
    from landfall.jobs.control import TYPE_RESOLUTION_SQL

    order = ("m.ColumnSequence ASC NULLS LAST, m.DestinationColumn ASC NULLS LAST, "
             "m.SourceColumn ASC NULLS LAST, m.DestinationDataType ASC NULLS LAST")
    return f"""
WITH r AS ({RERUN_LOAD_ACTIVE_SQL}),
per_file AS ({LOAD_ACTIVE_SQL}),
ent AS (
  SELECT DISTINCT p.Id, p.DestinationSchema, p.DestinationTable, p.LoadPosition, e.CreateTable, e.SourceSchema
  FROM per_file p JOIN load_entities e USING (Id) WHERE p.Status <> 'Rejected'),
last AS (SELECT DestinationSchema, DestinationTable,
                max(LoadPosition) FILTER (WHERE CreateTable) AS lp FROM ent GROUP BY ALL),
first_kept AS (
  SELECT e.DestinationSchema, e.DestinationTable, arg_min(e.SourceSchema, e.LoadPosition) AS SourceSchema
  FROM ent e JOIN last l USING (DestinationSchema, DestinationTable)
  WHERE l.lp IS NULL OR e.LoadPosition >= l.lp GROUP BY ALL),
types AS ({TYPE_RESOLUTION_SQL}),
cols AS (
  SELECT k.DestinationSchema, k.DestinationTable,
         list(m.DestinationColumn ORDER BY {order}) AS Columns,
         list(t.SparkType ORDER BY {order}) AS Types
  FROM first_kept k
  JOIN field_mappings m ON m.SourceSchema = k.SourceSchema AND m.DestinationSchema = k.DestinationSchema
                       AND m.DestinationTable = k.DestinationTable
  LEFT JOIN types t ON t.DestinationDataType = m.DestinationDataType
  GROUP BY ALL)
SELECT r.DestinationSchema, r.DestinationTable, c.Columns, c.Types, r.FirstRunRows AS Rows
FROM r JOIN cols c USING (DestinationSchema, DestinationTable)
"""


PARQUET_TARGET_WRITE_SQL = _parquet_target_write_sql()
