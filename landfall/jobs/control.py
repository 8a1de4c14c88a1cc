"""Jobs over the control tables: entity selection, load order, plan and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall import tables
from landfall.plans import control

NAMED_TARGET = "Member"


def active_entities(spark: SparkSession, folder: str) -> DataFrame:
    return control.active_entities(tables.entities(spark, folder)).select(
        "Id", "DestinationSchema", "DestinationTable")


def entities_by_destination(spark: SparkSession, folder: str, name: str = NAMED_TARGET) -> DataFrame:
    return control.entities_by_destination(tables.entities(spark, folder), name).select(
        "Id", "DestinationSchema", "DestinationTable", "IsActive")


def source_system_filter(spark: SparkSession, folder: str, system: str = control.LAKE_SYSTEM) -> DataFrame:
    return control.source_system_filter(tables.entities(spark, folder), system).select(
        "Id", "SourceSystem")


def load_order(spark: SparkSession, folder: str) -> DataFrame:
    return control.load_order(tables.entities(spark, folder))


def entity_field_join(spark: SparkSession, folder: str) -> DataFrame:
    return control.entity_field_join(
        tables.entities(spark, folder), tables.mappings(spark, folder)
    ).select("Id", "DestinationTable", "SourceColumn", "DestinationColumn",
             "DestinationDataType", "ColumnSequence")


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    return control.load_plan(tables.entities(spark, folder), tables.mappings(spark, folder))


def ddl_column_list(spark: SparkSession, folder: str) -> DataFrame:
    return control.ddl_column_list(tables.entities(spark, folder), tables.mappings(spark, folder))


def cast_select_list(spark: SparkSession, folder: str) -> DataFrame:
    return control.cast_select_list(tables.entities(spark, folder), tables.mappings(spark, folder))


def type_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return control.type_resolution(tables.mappings(spark, folder))


def plan_validation(spark: SparkSession, folder: str) -> DataFrame:
    return control.plan_validation(tables.entities(spark, folder), tables.mappings(spark, folder))


def load_waves(spark: SparkSession, folder: str) -> DataFrame:
    return control.load_waves(control.lake_active_entities(tables.entities(spark, folder)))


def shared_targets(spark: SparkSession, folder: str) -> DataFrame:
    return control.shared_targets(tables.entities(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating the
# same results; the test suite compares each job with it.
_KEYS_EQUAL = (
    "e.SourceSchema = m.SourceSchema AND e.DestinationSchema = m.DestinationSchema "
    "AND e.DestinationTable = m.DestinationTable"
)
_MAPPING_ORDER = (
    "m.ColumnSequence ASC NULLS LAST, m.DestinationColumn ASC NULLS LAST, "
    "m.SourceColumn ASC NULLS LAST, m.DestinationDataType ASC NULLS LAST"
)

ACTIVE_ENTITIES_SQL = "SELECT Id, DestinationSchema, DestinationTable FROM load_entities WHERE IsActive"

ENTITIES_BY_DESTINATION_SQL = (
    "SELECT Id, DestinationSchema, DestinationTable, IsActive FROM load_entities "
    "WHERE DestinationTable = 'Member'"
)

SOURCE_SYSTEM_FILTER_SQL = "SELECT Id, SourceSystem FROM load_entities WHERE SourceSystem = 'AzureDatalake'"

LOAD_ORDER_SQL = (
    "SELECT Id, SequenceofLoad, CAST(row_number() OVER (ORDER BY SequenceofLoad ASC NULLS LAST, Id) AS INT) "
    "AS LoadPosition FROM load_entities"
)

ENTITY_FIELD_JOIN_SQL = (
    "SELECT e.Id, e.DestinationTable, m.SourceColumn, m.DestinationColumn, m.DestinationDataType, "
    f"m.ColumnSequence FROM load_entities e LEFT JOIN field_mappings m ON {_KEYS_EQUAL}"
)

LOAD_PLAN_SQL = f"""
SELECT e.Id, e.SourceSystem, e.DestinationSystem, e.SourceSchema, e.DestinationSchema, e.SourceTable,
       e.DestinationTable, e.MainContainer, e.SubContainer, e.LoadType, e.CreateTable, e.SequenceofLoad,
       e.IsActive,
       string_agg(coalesce(m.DestinationColumn, '') || ' ' || coalesce(m.DestinationDataType, ''), ','
                  ORDER BY {_MAPPING_ORDER}) FILTER (WHERE m.SourceSchema IS NOT NULL) AS tableqry,
       string_agg('cast(' || coalesce(m.SourceColumn, '') || ' as ' || coalesce(m.DestinationDataType, '')
                  || ') as ' || coalesce(m.DestinationColumn, ''), ',' ORDER BY {_MAPPING_ORDER})
                  FILTER (WHERE m.SourceSchema IS NOT NULL) AS tableselect,
       CAST(count(m.SourceSchema) AS INT) AS MappedColumns
FROM load_entities e LEFT JOIN field_mappings m ON {_KEYS_EQUAL}
GROUP BY ALL
"""

DDL_COLUMN_LIST_SQL = f"SELECT Id, tableqry FROM ({LOAD_PLAN_SQL})"
CAST_SELECT_LIST_SQL = f"SELECT Id, tableselect FROM ({LOAD_PLAN_SQL})"

_NORMALIZED_TYPE = (
    "regexp_replace(regexp_replace(regexp_replace(lower(trim(DestinationDataType)), "
    "'\\s*,\\s*', ',', 'g'), '\\(\\s+', '(', 'g'), '\\s+\\)', ')', 'g')"
)

TYPE_RESOLUTION_SQL = f"""
WITH t AS (SELECT DISTINCT DestinationDataType, {_NORMALIZED_TYPE} AS k
           FROM field_mappings WHERE DestinationDataType IS NOT NULL),
r AS (
  SELECT DestinationDataType, CASE
    WHEN k = 'smallint' THEN 'smallint'
    WHEN k IN ('int', 'integer', 'int4') THEN 'int'
    WHEN k IN ('bigint', 'int8') THEN 'bigint'
    WHEN k = 'real' THEN 'float'
    WHEN k IN ('float', 'double precision') THEN 'double'
    WHEN k IN ('numeric', 'decimal') THEN 'decimal(38,18)'
    WHEN regexp_matches(k, '^(numeric|decimal)\\(\\d+,\\d+\\)$')
         AND CAST(regexp_extract(k, '\\((\\d+),', 1) AS INT) BETWEEN 1 AND 38
         AND CAST(regexp_extract(k, ',(\\d+)\\)', 1) AS INT) <= CAST(regexp_extract(k, '\\((\\d+),', 1) AS INT)
      THEN 'decimal(' || CAST(CAST(regexp_extract(k, '\\((\\d+),', 1) AS INT) AS VARCHAR) || ','
           || CAST(CAST(regexp_extract(k, ',(\\d+)\\)', 1) AS INT) AS VARCHAR) || ')'
    WHEN regexp_matches(k, '^(varchar|char|character varying)\\(\\d+\\)$') THEN 'string'
    WHEN k IN ('text', 'varchar', 'uuid', 'json', 'jsonb') THEN 'string'
    WHEN k IN ('boolean', 'bool') THEN 'boolean'
    WHEN k = 'date' THEN 'date'
    WHEN k IN ('timestamp', 'timestamp without time zone') THEN 'timestamp_ntz'
    WHEN k = 'timestamptz' THEN 'timestamp'
    WHEN k = 'bytea' THEN 'binary'
  END AS SparkType FROM t)
SELECT DestinationDataType, SparkType, SparkType IS NOT NULL AS Accepted FROM r
"""

PLAN_VALIDATION_SQL = f"""
WITH j AS (
  SELECT e.Id, e.DestinationSchema, e.DestinationTable, m.SourceSchema AS mk, m.SourceColumn,
         m.DestinationColumn, m.DestinationDataType
  FROM load_entities e LEFT JOIN field_mappings m ON {_KEYS_EQUAL}),
types AS ({TYPE_RESOLUTION_SQL})
SELECT DISTINCT Id, DestinationSchema, DestinationTable, 'no_mapping' AS Problem, CAST(NULL AS VARCHAR) AS "Column"
  FROM j WHERE mk IS NULL
UNION
SELECT Id, DestinationSchema, DestinationTable, 'duplicate_column', lower(trim(DestinationColumn))
  FROM j WHERE mk IS NOT NULL AND DestinationColumn IS NOT NULL
  GROUP BY Id, DestinationSchema, DestinationTable, lower(trim(DestinationColumn)) HAVING count(*) >= 2
UNION
SELECT j.Id, j.DestinationSchema, j.DestinationTable, 'unknown_type', j.DestinationColumn
  FROM j LEFT JOIN types t ON j.DestinationDataType = t.DestinationDataType
  WHERE j.mk IS NOT NULL AND (j.DestinationDataType IS NULL OR t.SparkType IS NULL)
UNION
SELECT Id, DestinationSchema, DestinationTable, 'missing_source', DestinationColumn
  FROM j WHERE mk IS NOT NULL AND (SourceColumn IS NULL OR trim(SourceColumn) = '')
"""

_SELECTED = "SELECT * FROM load_entities WHERE IsActive AND SourceSystem = 'AzureDatalake'"

LOAD_WAVES_SQL = f"""
WITH s AS ({_SELECTED}),
w AS (SELECT *, CAST(dense_rank() OVER (ORDER BY SequenceofLoad ASC NULLS LAST) AS INT) AS Wave FROM s)
SELECT Id, SequenceofLoad, Wave, CAST(count(*) OVER (PARTITION BY Wave) AS INT) AS WaveSize,
       (DestinationSchema IS NOT NULL AND DestinationTable IS NOT NULL AND
        count(*) OVER (PARTITION BY Wave, DestinationSchema, DestinationTable) > 1) AS SharedTarget
FROM w
"""

SHARED_TARGETS_SQL = f"""
WITH p AS ({LOAD_ORDER_SQL.replace('SELECT Id, SequenceofLoad,', 'SELECT Id, SequenceofLoad, DestinationSchema, DestinationTable, CreateTable,')})
SELECT DestinationSchema, DestinationTable, CAST(count(*) AS INT) AS Entities,
       list(Id ORDER BY LoadPosition) AS Ids,
       CAST(count(*) FILTER (WHERE CreateTable) AS INT) AS Recreates,
       arg_max_null(Id, LoadPosition) FILTER (WHERE CreateTable) AS LastRecreate
FROM p WHERE DestinationSchema IS NOT NULL AND DestinationTable IS NOT NULL
GROUP BY DestinationSchema, DestinationTable HAVING count(*) >= 2
"""
