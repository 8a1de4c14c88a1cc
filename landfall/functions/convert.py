"""Turning text records into typed target columns, as a mapping declares.

For each mapping row, ``SourceColumn`` is a Spark SQL expression over the positional
text fields ``_c0, _c1, ...`` (a bare field such as ``_c3`` or an expression such as
``concat_ws(' ', _c1, _c2)``).  Its value is then converted to the declared type.
A field beyond the end of a record is NULL.  Neither an expression nor a conversion may
stop a load: a failure gives NULL, and the cell is counted as failed.

Casts, date functions and arithmetic inside an expression are replaced by forms that give NULL for a
malformed value, with a flag that tells such a failure from a value that is missing (see
:mod:`landfall.functions.attempts`).  Expressions are analysed with ANSI mode off, so other
functions don't raise for the whole job either.  The final conversion is an explicit ``try_cast`` (NULL on
failure) or, in strict mode, an ANSI ``cast`` (error on failure).  Everything stays a
JVM expression, so the projection is code-generated with the scan.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.attempts import Attempt, attempt
from landfall.functions.types import resolve_type

BARE_FIELD = re.compile(r"^_c(\d+)$")
FIELD_REF = re.compile(r"_c(\d+)")
FIELD_REF_ANY_CASE = re.compile(r"(?i)_c(\d+)")


@dataclass
class MappedColumn:
    """One target column of an entity, in mapping order."""

    index: int
    name: str | None
    source: str | None
    declared: str | None
    spark_type: str | None

    @property
    def bare(self) -> bool:
        return self.source is not None and BARE_FIELD.match(self.source.strip()) is not None

    @property
    def refs(self) -> list[int]:
        return [int(n) for n in FIELD_REF_ANY_CASE.findall(self.source or "")]

    @property
    def physical_name(self) -> str:
        return self.name if self.name is not None else f"_col{self.index}"


@dataclass
class EntityMapping:
    """An entity's ordered mapping, as built on the driver from its plan row."""

    columns: list[MappedColumn] = field(default_factory=list)

    @property
    def needed(self) -> int:
        """One more than the highest N of any _cN named in the SourceColumn texts."""
        ns = [int(n) for c in self.columns for n in FIELD_REF.findall(c.source or "")]
        return max(ns) + 1 if ns else 0

    @property
    def width(self) -> int:
        ns = [n for c in self.columns for n in c.refs]
        return max(ns) + 1 if ns else 0


def mapping_from_plan_columns(rows) -> EntityMapping:
    """Build an EntityMapping from the ordered ``columns`` array of a plan row."""
    cols = []
    for i, r in enumerate(rows or []):
        cols.append(MappedColumn(
            index=i, name=r["DestinationColumn"], source=r["SourceColumn"],
            declared=r["DestinationDataType"], spark_type=resolve_type(r["DestinationDataType"]),
        ))
    return EntityMapping(cols)


@contextmanager
def lenient_expressions(spark: SparkSession):
    """Analyse expressions with ANSI off: failures inside them evaluate to NULL."""
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def field_frame(records: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Records as positional text columns _c0.._c{width-1} (NULL beyond a record's end)."""
    return records.select(*keys, *[F.get(F.col("Fields"), i).alias(f"_c{i}") for i in range(width)])


def _checked(spark: SparkSession, probe: DataFrame, c: MappedColumn) -> Attempt:
    """The column's expression in a form that can't fail, as far as Spark can analyse that form."""
    probe.select(F.expr(c.source))
    if c.bare:
        return Attempt(c.source, None)
    tried = attempt(spark, c.source)
    try:
        probe.select(F.expr(tried.value), F.expr(tried.failed or "false"))
    except (AnalysisException, ParseException):
        return Attempt(c.source, None)
    return tried


def evaluate_sources(
    spark: SparkSession, records: DataFrame, keys: list[str], mapping: EntityMapping
) -> tuple[DataFrame, list[bool]]:
    """Evaluate every SourceColumn as ``_r{i}``; return the frame and which ones failed to parse.

    ``_f{i}`` says for which records a derived column's expression failed; its value is NULL there.

    An expression that cannot be parsed or resolved gives NULL for every record.  Each
    expression is first checked against an empty frame of the same text fields, which
    is cheap to analyse however large the record plan is.
    """
    broken = []
    fields = ", ".join(f"_c{i} string" for i in range(mapping.width)) or "_none string"
    probe = spark.createDataFrame([], fields)
    with lenient_expressions(spark):
        base = field_frame(records, keys, mapping.width)
        exprs = []
        for c in mapping.columns:
            try:
                tried = _checked(spark, probe, c)
                value = F.expr(tried.value)
                if tried.failed:
                    value = F.when(~F.expr(tried.failed), value)
                exprs.append(value.alias(f"_r{c.index}"))
                exprs.append(F.expr(tried.failed or "false").alias(f"_f{c.index}"))
                broken.append(False)
            except (AnalysisException, ParseException):
                exprs.append(F.lit(None).cast("string").alias(f"_r{c.index}"))
                exprs.append(F.lit(True).alias(f"_f{c.index}"))
                broken.append(True)
        evaluated = base.select(*keys, *[F.col(f"_c{i}") for i in range(mapping.width)], *exprs)
    return evaluated, broken


def converted(c: MappedColumn, strict: bool = False) -> Column:
    raw = F.col(f"_r{c.index}")
    if c.spark_type is None:
        return F.lit(None).cast("string")
    return raw.cast(c.spark_type) if strict else raw.try_cast(c.spark_type)


def failed(c: MappedColumn, broken: bool) -> Column:
    """True when the cell's expression failed, or its conversion (value present, result NULL)."""
    if broken:
        return F.lit(True)
    return F.col(f"_f{c.index}") | (F.col(f"_r{c.index}").isNotNull() & converted(c).isNull())


def target_row(evaluated: DataFrame, keys: list[str], mapping: EntityMapping, strict: bool = False) -> DataFrame:
    """Typed target columns (named as mapped) after the keys."""
    return evaluated.select(*keys, *[converted(c, strict).alias(c.physical_name) for c in mapping.columns])


def cell_structs(mapping: EntityMapping, broken: list[bool]) -> Column:
    """ARRAY<STRUCT> with one cell per mapping row: name, rendered value and facts."""
    cells = []
    for c, b in zip(mapping.columns, broken):
        conv = converted(c)
        fail = failed(c, b)
        cells.append(F.struct(
            F.lit(c.index).alias("ColumnIndex"),
            F.lit(c.name).cast("string").alias("DestinationColumn"),
            F.col(f"_r{c.index}").cast("string").alias("Raw"),
            conv.cast("string").alias("Value"),
            fail.alias("Failed"),
            (F.col(f"_r{c.index}").isNull() & ~fail).alias("SourceNull"),
        ))
    return F.array(*cells)


def any_failed(mapping: EntityMapping, broken: list[bool]) -> Column:
    """True when any cell of the record failed its expression or conversion."""
    flags = [failed(c, b) for c, b in zip(mapping.columns, broken)]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def failed_columns(mapping: EntityMapping, broken: list[bool]) -> Column:
    """ARRAY<STRING> of the DestinationColumns whose cells failed, in mapping order."""
    names = [F.when(failed(c, b), F.lit(c.name).cast("string")) for c, b in zip(mapping.columns, broken)]
    if not names:
        return F.array().cast("array<string>")
    return F.filter(F.array(*names), lambda x: x.isNotNull())
