"""Splitting raw CSV lines into text fields with built-in Spark expressions.

Landed files are headerless and comma-separated.  A record is one physical line (a
newline always ends a record, even inside quotes) that is not empty or blank.  Fields:

* split at commas outside quotes;
* a field that starts with a double quote runs to the next quote that is not doubled, or
  to the end of the line; inside it ``""`` is one quote and the enclosing quotes are
  dropped (text between the closing quote and the next comma is kept);
* quotes anywhere else are ordinary characters;
* an empty field, quoted or not, is NULL; spaces are kept.

Fields are never padded or cut, so a record keeps its own width.  Everything runs as
JVM expressions (a regular-expression scan plus a higher-order ``transform``), so the
parse stays inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (possibly unclosed), unquoted, or empty; anchored between commas.
FIELD_PATTERN = r'(?<=^|,)(?:"(?:[^"]++|"")*+"?[^,]*+|[^",][^,]*+|)(?=,|\z)'
# The parts of a quoted field: its content and anything after the closing quote.
QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
BLANK_PATTERN = r"^\s*$"


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line (not a record)."""
    return line.rlike(BLANK_PATTERN)


def _unquote(raw: Column) -> Column:
    content = F.replace(F.regexp_extract(raw, QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(raw, QUOTED_PARTS, 2)
    return F.concat(content, tail)


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the record's fields, NULL for empty ones."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0)
    return F.transform(
        raw,
        lambda x: F.nullif(F.when(x.startswith('"'), _unquote(x)).otherwise(x), F.lit("")),
    )


def join_fields(fields: Column) -> Column:
    """A record's fields joined by ',' as read (NULL fields as empty text)."""
    return F.array_join(fields, ",", "")
