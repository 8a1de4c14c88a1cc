"""The load plan: which entities load, in what order, with which column mapping.

Inputs are the two control tables as DataFrames:

* entities (one row per load rule): Id, SourceSystem, DestinationSystem, SourceSchema,
  DestinationSchema, SourceTable, DestinationTable, MainContainer, SubContainer,
  LoadType, CreateTable, SequenceofLoad, IsActive;
* mappings (one row per target column): SourceSchema, DestinationSchema,
  DestinationTable, SourceColumn, DestinationColumn, DestinationDataType, ColumnSequence.

An entity's mapping rows are those equal to it on (SourceSchema, DestinationSchema,
DestinationTable); NULL keys match nothing, repeated rows count each time, and entities
sharing the three keys share a mapping.  Control tables are configuration, so the few
global orderings here (load positions) run over a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.types import normalized_declared_col, resolve_type_col

LAKE_SYSTEM = "AzureDatalake"
MAPPING_KEYS = ["SourceSchema", "DestinationSchema", "DestinationTable"]
ENTITY_COLUMNS = [
    "Id", "SourceSystem", "DestinationSystem", "SourceSchema", "DestinationSchema",
    "SourceTable", "DestinationTable", "MainContainer", "SubContainer", "LoadType",
    "CreateTable", "SequenceofLoad", "IsActive",
]


# ---------------------------------------------------------------- entity selection

def active_entities(entities: DataFrame) -> DataFrame:
    """Entities with IsActive true; false and NULL are dropped."""
    return entities.where(F.col("IsActive"))


def entities_by_destination(entities: DataFrame, names: list[str] | str) -> DataFrame:
    """Entities loading one of the given target names: exact, any schema, any flag."""
    names = [names] if isinstance(names, str) else list(names)
    return entities.where(F.col("DestinationTable").isin(names))


def source_system_filter(entities: DataFrame, system: str = LAKE_SYSTEM) -> DataFrame:
    """Entities whose SourceSystem equals ``system`` exactly (case-sensitive)."""
    return entities.where(F.col("SourceSystem") == F.lit(system))


def lake_active_entities(entities: DataFrame, system: str = LAKE_SYSTEM) -> DataFrame:
    """The entities the load-all job selects: active and from the lake system."""
    return source_system_filter(active_entities(entities), system)


def with_load_position(entities: DataFrame) -> DataFrame:
    """Add LoadPosition: 1-based rank by SequenceofLoad (NULLs last), ties by Id.

    Positions are taken over all entities, so later filters keep the relative order.
    """
    order = Window.orderBy(F.asc_nulls_last("SequenceofLoad"), F.asc("Id"))
    return entities.withColumn("LoadPosition", F.row_number().over(order).cast("int"))


def load_order(entities: DataFrame) -> DataFrame:
    return with_load_position(entities).select("Id", "SequenceofLoad", "LoadPosition")


# ---------------------------------------------------------------- mappings

def entity_field_join(entities: DataFrame, mappings: DataFrame) -> DataFrame:
    """Each entity with its mapping rows; entities without any keep one NULL row."""
    m = mappings.select(
        *[F.col(k).alias(f"_m_{k}") for k in MAPPING_KEYS],
        *[c for c in mappings.columns if c not in MAPPING_KEYS],
    )
    cond = [entities[k] == m[f"_m_{k}"] for k in MAPPING_KEYS]
    return entities.join(m, cond, "left").drop(*[f"_m_{k}" for k in MAPPING_KEYS])


def _sort_key() -> Column:
    """Mapping order: ColumnSequence NULLs last, then column, source and type."""
    parts = []
    for name in ["ColumnSequence", "DestinationColumn", "SourceColumn", "DestinationDataType"]:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def _ddl_item() -> Column:
    return F.concat(
        F.coalesce(F.col("DestinationColumn"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("DestinationDataType"), F.lit("")),
    )


def _select_item() -> Column:
    return F.concat(
        F.lit("cast("), F.coalesce(F.col("SourceColumn"), F.lit("")),
        F.lit(" as "), F.coalesce(F.col("DestinationDataType"), F.lit("")),
        F.lit(") as "), F.coalesce(F.col("DestinationColumn"), F.lit("")),
    )


def mapping_lists(mappings: DataFrame) -> DataFrame:
    """One row per mapping key with the ordered column list of its mapping.

    ``columns`` is ARRAY<STRUCT<ColumnSequence, DestinationColumn, SourceColumn,
    DestinationDataType, SparkType, ddl, sel>> in mapping order; ``tableqry`` and
    ``tableselect`` are its DDL and cast-select items joined by ','.
    """
    items = mappings.where(
        F.col("SourceSchema").isNotNull()
        & F.col("DestinationSchema").isNotNull()
        & F.col("DestinationTable").isNotNull()
    ).select(
        *MAPPING_KEYS,
        F.struct(
            _sort_key().alias("k"),
            F.col("ColumnSequence"),
            F.col("DestinationColumn"),
            F.col("SourceColumn"),
            F.col("DestinationDataType"),
            resolve_type_col(F.col("DestinationDataType")).alias("SparkType"),
            _ddl_item().alias("ddl"),
            _select_item().alias("sel"),
        ).alias("item"),
    )
    grouped = items.groupBy(*MAPPING_KEYS).agg(F.array_sort(F.collect_list("item")).alias("columns"))
    return grouped.select(
        *MAPPING_KEYS,
        F.transform("columns", lambda c: c.dropFields("k")).alias("columns"),
        F.array_join(F.transform("columns", lambda c: c["ddl"]), ",").alias("tableqry"),
        F.array_join(F.transform("columns", lambda c: c["sel"]), ",").alias("tableselect"),
        F.size("columns").cast("int").alias("MappedColumns"),
    )


def load_plan(entities: DataFrame, mappings: DataFrame, with_columns: bool = False) -> DataFrame:
    """One row per entity: its 13 columns, tableqry, tableselect and MappedColumns.

    The mapping table is aggregated per key first, then joined to the entities, so the
    (small) aggregate is computed once however many entities share a mapping.  With
    ``with_columns`` the ordered mapping is kept as the ``columns`` array.
    """
    lists = mapping_lists(mappings).select(
        *[F.col(k).alias(f"_m_{k}") for k in MAPPING_KEYS],
        "columns", "tableqry", "tableselect", "MappedColumns",
    )
    cond = [entities[k] == lists[f"_m_{k}"] for k in MAPPING_KEYS]
    plan = entities.join(lists, cond, "left").select(
        *[entities[c] for c in ENTITY_COLUMNS],
        "tableqry", "tableselect",
        F.coalesce(F.col("MappedColumns"), F.lit(0)).cast("int").alias("MappedColumns"),
        "columns",
    )
    return plan if with_columns else plan.drop("columns")


def ddl_column_list(entities: DataFrame, mappings: DataFrame) -> DataFrame:
    return load_plan(entities, mappings).select("Id", "tableqry")


def cast_select_list(entities: DataFrame, mappings: DataFrame) -> DataFrame:
    return load_plan(entities, mappings).select("Id", "tableselect")


# ---------------------------------------------------------------- validation

def type_resolution(mappings: DataFrame) -> DataFrame:
    """Each distinct declared type with the Spark type it loads as (NULL = rejected)."""
    return (
        mappings.where(F.col("DestinationDataType").isNotNull())
        .select("DestinationDataType").distinct()
        .withColumn("SparkType", resolve_type_col(F.col("DestinationDataType")))
        .withColumn("Accepted", F.col("SparkType").isNotNull())
    )


def plan_validation(entities: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every problem that would stop an entity's load, one row per (entity, problem, column).

    Problems: no_mapping, duplicate_column (compared trimmed and case-folded),
    unknown_type (declared type NULL or unresolved) and missing_source (NULL or blank
    SourceColumn).  An entity is valid when it has no row here.
    """
    joined = entity_field_join(
        entities.select("Id", *MAPPING_KEYS),
        mappings.withColumn("_has", F.lit(True)),
    )
    base = joined.select("Id", "DestinationSchema", "DestinationTable", "_has",
                         "SourceColumn", "DestinationColumn", "DestinationDataType")
    null_str = F.lit(None).cast("string")
    no_mapping = base.where(F.col("_has").isNull()).select(
        "Id", "DestinationSchema", "DestinationTable",
        F.lit("no_mapping").alias("Problem"), null_str.alias("Column"))
    folded = F.lower(F.trim(F.col("DestinationColumn")))
    duplicate = (
        base.where(F.col("_has") & F.col("DestinationColumn").isNotNull())
        .groupBy("Id", "DestinationSchema", "DestinationTable", folded.alias("Column"))
        .count().where(F.col("count") >= 2)
        .select("Id", "DestinationSchema", "DestinationTable",
                F.lit("duplicate_column").alias("Problem"), "Column")
    )
    unknown = base.where(
        F.col("_has") & (
            normalized_declared_col(F.col("DestinationDataType")).isNull()
            | resolve_type_col(F.col("DestinationDataType")).isNull()
        )
    ).select("Id", "DestinationSchema", "DestinationTable",
             F.lit("unknown_type").alias("Problem"), F.col("DestinationColumn").alias("Column"))
    missing = base.where(
        F.col("_has") & (F.col("SourceColumn").isNull() | (F.trim(F.col("SourceColumn")) == ""))
    ).select("Id", "DestinationSchema", "DestinationTable",
             F.lit("missing_source").alias("Problem"), F.col("DestinationColumn").alias("Column"))
    return no_mapping.unionByName(duplicate).unionByName(unknown).unionByName(missing).distinct()


def schema_differences(entities: DataFrame, mappings: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Differences between each entity's declared columns and those its target table has now.

    ``table_columns`` has TableSchema, TableName, ColumnName and DataType.  Columns pair up by name,
    trimmed and ignoring case.  Difference: missing (not in the table), extra (not in the mapping) or
    type (another Spark type or text length, or a type without a mapping).
    """
    keys = ["Id", "DestinationSchema", "DestinationTable", "_name"]
    declared = entity_field_join(entities.select("Id", *MAPPING_KEYS), mappings).select(
        *keys[:3], F.lower(F.trim("DestinationColumn")).alias("_name"),
        F.col("DestinationColumn").alias("MappedColumn"), F.col("DestinationDataType").alias("DeclaredType"))
    existing = entities.select(*keys[:3]).join(table_columns.select(
        F.col("TableSchema").alias("DestinationSchema"), F.col("TableName").alias("DestinationTable"),
        F.lower(F.trim("ColumnName")).alias("_name"), F.col("ColumnName").alias("TableColumn"),
        F.col("DataType").alias("TableType")), ["DestinationSchema", "DestinationTable"])
    spark_types = [resolve_type_col(F.col(c)) for c in ("DeclaredType", "TableType")]
    lengths = [F.regexp_extract(normalized_declared_col(F.col(c)), r"\((\d+)\)", 1) for c in ("DeclaredType", "TableType")]
    agree = (spark_types[0] == spark_types[1]) & ((spark_types[0] != "string") | (lengths[0] == lengths[1]))
    difference = (F.when(F.col("TableColumn").isNull(), "missing").when(F.col("MappedColumn").isNull(), "extra")
                  .when(~F.coalesce(agree, F.lit(False)), "type"))
    return declared.join(existing, keys, "full").withColumn("Difference", difference).where("Difference IS NOT NULL").select(
        *keys[:3], "MappedColumn", "TableColumn", "DeclaredType", "TableType", "Difference")


# ---------------------------------------------------------------- scheduling views

def load_waves(selected: DataFrame) -> DataFrame:
    """Waves of selected entities that may load in parallel (same SequenceofLoad).

    Wave is the dense rank of SequenceofLoad (NULLs form the last wave); SharedTarget
    flags entities whose wave holds another entity writing the same target.
    """
    wave = Window.orderBy(F.asc_nulls_last("SequenceofLoad"))
    ranked = selected.withColumn("Wave", F.dense_rank().over(wave).cast("int"))
    per_wave = Window.partitionBy("Wave")
    per_target = Window.partitionBy("Wave", "DestinationSchema", "DestinationTable")
    return ranked.select(
        "Id", "SequenceofLoad", "Wave",
        F.count(F.lit(1)).over(per_wave).cast("int").alias("WaveSize"),
        (
            F.col("DestinationSchema").isNotNull()
            & F.col("DestinationTable").isNotNull()
            & (F.count(F.lit(1)).over(per_target) > 1)
        ).alias("SharedTarget"),
    )


def shared_targets(entities: DataFrame) -> DataFrame:
    """Targets named by two or more entities, with their Ids in load order."""
    positioned = with_load_position(entities)
    grouped = positioned.groupBy("DestinationSchema", "DestinationTable").agg(
        F.count(F.lit(1)).cast("int").alias("Entities"),
        F.array_sort(F.collect_list(F.struct("LoadPosition", "Id"))).alias("_ids"),
        F.sum(F.when(F.col("CreateTable"), 1).otherwise(0)).cast("int").alias("Recreates"),
        F.max_by("Id", F.when(F.col("CreateTable"), F.col("LoadPosition"))).alias("LastRecreate"),
    )
    return grouped.where(
        (F.col("Entities") >= 2)
        & F.col("DestinationSchema").isNotNull()
        & F.col("DestinationTable").isNotNull()
    ).select(
        "DestinationSchema", "DestinationTable", "Entities",
        F.transform("_ids", lambda x: x["Id"]).alias("Ids"),
        "Recreates", F.col("LastRecreate").cast("int").alias("LastRecreate"),
    )
