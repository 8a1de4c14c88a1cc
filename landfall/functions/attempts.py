"""SQL expressions whose failures are told apart from missing values.

In an expression such as ``cast(_c1 as int) * 2`` a part may fail for some records: a text that is no number,
a date that doesn't exist, a division by zero.  Spark's parser turns the text into a tree; here each part
that can fail is replaced by the function that gives NULL instead, and a second expression says whether any
part that a record needed has failed.  Branches that a record doesn't take can't fail for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Operators and functions that can fail, and what gives NULL in their place.
TRY_OPERATORS = {"Add": "try_add", "Subtract": "try_subtract", "Multiply": "try_multiply", "Divide": "try_divide", "Remainder": "try_mod"}
TRY_FUNCTIONS = {"to_date": "try_to_date", "to_timestamp": "try_to_timestamp", "to_number": "try_to_number"}
#: Functions that are casts under the name of their type.
CAST_FUNCTIONS = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "decimal", "date", "timestamp"}


@dataclass
class Attempt:
    """An expression that gives NULL where it fails, and a condition that is true there (None: it can't fail)."""

    value: str
    failed: str | None


def _replaced(parser, node, function: str, children: list) -> tuple:
    """A call of ``function`` in place of ``node``, and the condition that it failed on values that are there."""
    arguments = [c.sql() for c in children]
    call = function.format(", ".join(arguments))
    present = " AND ".join(f"({a}) IS NOT NULL" for a in arguments)
    return parser.parseExpression(call), [f"({present} AND {call} IS NULL)"]


def _guarded(checks: list[str], condition: str) -> list[str]:
    return [f"(({condition}) AND {c})" for c in checks]


def _rewrite(spark: SparkSession, parser, node) -> tuple:
    """The node with its failing parts replaced, and the conditions under which one of them has failed."""
    kind = node.getClass().getSimpleName()
    seq = node.children()
    parts = [_rewrite(spark, parser, seq.apply(i)) for i in range(seq.size())]
    children = [p[0] for p in parts]
    name = node.prettyName().lower() if kind == "UnresolvedFunction" else ""

    checks = []
    if kind == "CaseWhen" or name == "if":
        before = "true"
        for i, (_, own) in enumerate(parts):
            is_condition = i % 2 == 0 and i + 1 < len(parts)
            if is_condition or i == len(parts) - 1 and len(parts) % 2:
                checks += _guarded(own, before)
            else:
                taken = children[i - 1].sql()
                checks += _guarded(own, f"{before} AND {taken}")
                before += f" AND NOT coalesce({taken}, false)"
    elif name in ("coalesce", "nvl", "ifnull"):
        before = "true"
        for child, own in parts:
            checks += _guarded(own, before)
            before += f" AND ({child.sql()}) IS NULL"
    else:
        checks = [c for _, own in parts for c in own]

    if kind == "Cast":
        new, own = _replaced(parser, node, f"try_cast({{}} AS {node.dataType().sql()})", children)
    elif kind in TRY_OPERATORS:
        new, own = _replaced(parser, node, TRY_OPERATORS[kind] + "({})", children)
    elif name in TRY_FUNCTIONS:
        new, own = _replaced(parser, node, TRY_FUNCTIONS[name] + "({})", children)
    elif name in CAST_FUNCTIONS and len(children) == 1:
        new, own = _replaced(parser, node, f"try_cast({{}} AS {name})", children)
    else:
        if children:
            node = node.withNewChildren(spark._jvm.PythonUtils.toSeq(children))
        return node, checks
    return new, checks + own


def attempt(spark: SparkSession, expression: str) -> Attempt:
    """``expression`` in a form that can't fail; raises a ParseException where it is no expression."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    node, checks = _rewrite(spark, parser, parser.parseExpression(expression))
    if not checks:
        return Attempt(expression, None)
    return Attempt(node.sql(), " OR ".join(f"coalesce({c}, false)" for c in checks))
