"""Declared column types and the Spark types they load as.

A mapping row declares its target type in the database's spelling (``numeric(12,2)``,
``int4``, ``varchar(40)`` ...).  The loader needs a Spark type for the conversion and for
the target schema.  Declared types are compared trimmed, ignoring case and ignoring spaces
inside parentheses; anything without a mapping resolves to NULL and is rejected before a
load.  Length limits of ``varchar(n)``/``char(n)`` are not enforced.

The same rules are offered twice: as a Column expression (to resolve a whole mapping
table inside a query) and as a plain function (to build projections on the driver from the
few plan rows it holds).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared type names without parameters, and the Spark type each loads as.
NAMED_TYPES = {
    "smallint": "smallint",
    "int": "int",
    "integer": "int",
    "int4": "int",
    "bigint": "bigint",
    "int8": "bigint",
    "real": "float",
    "float": "double",
    "double precision": "double",
    "numeric": "decimal(38,18)",
    "decimal": "decimal(38,18)",
    "text": "string",
    "varchar": "string",
    "uuid": "string",
    "json": "string",
    "jsonb": "string",
    "boolean": "boolean",
    "bool": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamp without time zone": "timestamp_ntz",
    "timestamptz": "timestamp",
    "bytea": "binary",
}

# Parameterised spellings: exact decimals and length-limited text.
DECIMAL_PATTERN = r"^(?:numeric|decimal)\((\d+),(\d+)\)$"
TEXT_PATTERN = r"^(?:varchar|char|character varying)\(\d+\)$"
SPACES_IN_PARENS = r"\s+(?=[^()]*\))"
MAX_DECIMAL_PRECISION = 38


def normalize_declared(declared: str | None) -> str | None:
    if declared is None:
        return None
    return re.sub(SPACES_IN_PARENS, "", declared.strip().lower())


def resolve_type(declared: str | None) -> str | None:
    """Spark type name for a declared type, or None when it has no mapping."""
    norm = normalize_declared(declared)
    if norm is None:
        return None
    if norm in NAMED_TYPES:
        return NAMED_TYPES[norm]
    m = re.match(DECIMAL_PATTERN, norm)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if 1 <= p <= MAX_DECIMAL_PRECISION and s <= p:
            return f"decimal({p},{s})"
        return None
    if re.match(TEXT_PATTERN, norm):
        return "string"
    return None


def normalized_declared_col(declared: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(declared)), SPACES_IN_PARENS, "")


def resolve_type_col(declared: Column) -> Column:
    """Column expression equal to :func:`resolve_type` for every row."""
    norm = normalized_declared_col(declared)
    named = F.create_map(*[F.lit(x) for kv in NAMED_TYPES.items() for x in kv])
    p = F.regexp_extract(norm, DECIMAL_PATTERN, 1).try_cast("int")
    s = F.regexp_extract(norm, DECIMAL_PATTERN, 2).try_cast("int")
    decimal_ok = (
        norm.rlike(DECIMAL_PATTERN)
        & (p >= 1)
        & (p <= MAX_DECIMAL_PRECISION)
        & (s <= p)
    )
    return (
        F.when(norm.isNull(), F.lit(None).cast("string"))
        .when(F.try_element_at(named, norm).isNotNull(), F.try_element_at(named, norm))
        .when(decimal_ok, F.format_string("decimal(%d,%d)", p, s))
        .when(norm.rlike(TEXT_PATTERN), F.lit("string"))
        .otherwise(F.lit(None).cast("string"))
    )
