"""Analyses of loaded targets: profiles, frequent values, duplicates, orphans, identities.

Targets are read back from the store as typed DataFrames.  Per-column analyses work on
an unpivoted view (one row per target row and column) carrying the value rendered as
text and a numeric sort key, so one aggregation covers every column of every target.
All groupings use partial aggregation; the frequent-values ranking is done in two
salted rounds so no column's distinct values are ever ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)
TOP_SALT_BUCKETS = 256


#: An exact number as its whole part and the fraction above it, so that no digit is lost.
EXACT_KEY = "struct<whole: decimal(38,0), fraction: decimal(38,38)>"


def _exact_key(number: Column) -> Column:
    return F.when(number.isNotNull(), F.struct(F.floor(number).alias("whole"), F.pmod(number, F.lit(1)).alias("fraction")))


def unpivot(df: DataFrame, schema: str, table: str) -> DataFrame:
    """One row per (target row, column): DestinationColumn, Value (text) and a key that orders numbers.

    Exact numbers are ordered by NumKey and floating-point ones by FloatKey, which holds them all.
    """
    wide, cells = [], []
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        exact, floating = isinstance(f.dataType, EXACT), isinstance(f.dataType, FLOATING)
        wide += [
            F.lit(i).alias(f"_index{i}"), F.lit(f.name).alias(f"_name{i}"), col.cast("string").alias(f"_text{i}"),
            (_exact_key(col) if exact else F.lit(None)).cast(EXACT_KEY).alias(f"_exact{i}"),
            (col if floating else F.lit(None)).cast("double").alias(f"_float{i}"),
        ]
        cells.append(f"(_index{i}, _name{i}, _text{i}, _exact{i}, _float{i})")
    # Unlike an array of structs, UNPIVOT computes only the columns that are used later, and reads only what they need.
    return df.sparkSession.sql(
        "SELECT :schema AS DestinationSchema, :table AS DestinationTable, "
        "ColumnIndex, DestinationColumn, Value, NumKey, FloatKey FROM {rows} UNPIVOT INCLUDE NULLS ("
        f"(ColumnIndex, DestinationColumn, Value, NumKey, FloatKey) FOR _cell IN ({', '.join(cells)}))",
        args={"schema": schema, "table": table}, rows=df.select(*wide))


def value_counts(values: DataFrame) -> DataFrame:
    """Rows per (target, column, value), NULL values included: a partial aggregation."""
    return values.groupBy(
        "DestinationSchema", "DestinationTable", "ColumnIndex", "DestinationColumn", "Value", "NumKey", "FloatKey"
    ).agg(F.count(F.lit(1)).alias("_n"))


def column_profile(values: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and typed min/max of every target column.

    Values are counted first (one partial aggregation), so the per-column step sees
    each distinct value once and needs no separate distinct-count pass.
    """
    order = F.struct("NumKey", "FloatKey", "Value")
    present = F.col("Value").isNotNull()
    return value_counts(values).groupBy(
        "DestinationSchema", "DestinationTable", "ColumnIndex", "DestinationColumn"
    ).agg(
        F.sum("_n").cast("bigint").alias("Rows"),
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("Nulls"),
        F.count("Value").cast("bigint").alias("Distinct"),
        F.min_by("Value", F.when(present, order)).alias("MinValue"),
        F.max_by("Value", F.when(present, order)).alias("MaxValue"),
    ).drop("ColumnIndex")


def column_distinct_approx(values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-NULL values (bounded state)."""
    return values.groupBy("DestinationSchema", "DestinationTable", "DestinationColumn").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.approx_count_distinct("Value", rsd).alias("ApproxDistinct"),
    )


def column_top_values(values: DataFrame, k: int = 5, rows: DataFrame | None = None) -> DataFrame:
    """The k most frequent non-NULL values per column (ties by text), with their share.

    ``rows`` (DestinationSchema, DestinationTable, Rows) spares a pass over the values where the targets' rows
    have been counted already.
    """
    keys = ["DestinationSchema", "DestinationTable", "DestinationColumn"]
    if rows is None:
        # All columns of a target have as many rows, so those of its first one are counted.
        rows = values.where(F.col("ColumnIndex") == 0).groupBy("DestinationSchema", "DestinationTable").agg(
            F.count(F.lit(1)).alias("Rows"))
    counts = values.where(F.col("Value").isNotNull()).groupBy(*keys, "Value").agg(
        F.count(F.lit(1)).alias("Occurrences"))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("Value"), F.lit(TOP_SALT_BUCKETS)))
    order = [F.desc("Occurrences"), F.asc("Value")]
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn(
        "Rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    ).where(F.col("Rank") <= k)
    return ranked.join(rows, ["DestinationSchema", "DestinationTable"]).select(
        *keys, "Rank", "Value", "Occurrences",
        (F.col("Occurrences") / F.col("Rows")).cast("double").alias("Share"),
    )


def row_tuples(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Each target row as one comparable value: its columns rendered as text, in order.

    Rendering is lossless for the loader's types and keeps NULLs apart from any text,
    so rows of different targets can be grouped in one aggregation.
    """
    return df.select(
        F.lit(schema).alias("DestinationSchema"), F.lit(table).alias("DestinationTable"),
        F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]).alias("_row"),
    )


def duplicate_tuples(tuples: DataFrame) -> DataFrame:
    """Per target: rows, distinct rows, repeats and the largest group of equal rows."""
    groups = tuples.groupBy("DestinationSchema", "DestinationTable", "_row").agg(
        F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("DestinationSchema", "DestinationTable").agg(
        F.sum("_n").cast("bigint").alias("Rows"),
        F.count(F.lit(1)).cast("bigint").alias("DistinctRows"),
        F.max("_n").cast("bigint").alias("WorstTupleCount"),
    ).select(
        "DestinationSchema", "DestinationTable", "Rows", "DistinctRows",
        (F.col("Rows") - F.col("DistinctRows")).alias("RepeatedRows"), "WorstTupleCount",
    )


def key_duplicates(cells: DataFrame) -> DataFrame:
    """Key values held by two or more rows, from (target, KeyColumn, Value, FullFilePath) cells."""
    return cells.where(F.col("Value").isNotNull()).groupBy(
        "DestinationSchema", "DestinationTable", "KeyColumn", "Value"
    ).agg(
        F.count(F.lit(1)).alias("Occurrences"),
        F.count_distinct("FullFilePath").alias("Files"),
    ).where(F.col("Occurrences") >= 2)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values absent from the parent column, with child row counts."""
    values = child.where(F.col(f"`{child_col}`").isNotNull()).groupBy(
        F.col(f"`{child_col}`").alias("_v")).agg(F.count(F.lit(1)).alias("ChildRows"))
    known = parent.select(F.col(f"`{parent_col}`").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(known, "_v", "left_anti").select(F.col("_v").cast("string").alias("Value"), "ChildRows")


def connected_components(spark: SparkSession, ids: DataFrame, links: DataFrame) -> DataFrame:
    """Label every id with the smallest id reachable through links (min-label propagation).

    ``ids``: one column ``id``; ``links``: (key, id) rows, where ids sharing a key are
    linked.  Rounds go on until no label changes.  Each key group is first reduced to a star around its smallest id, so no
    pairs are formed within a group.  Each round's labels are checkpointed, cutting the
    lineage in the shared checkpoint folder.
    """
    roots = links.groupBy("key").agg(F.min("id").alias("root"))
    star = links.join(roots, "key").where(F.col("id") != F.col("root")).select(
        F.col("id").alias("a"), F.col("root").alias("b")).distinct()
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = ids.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        offered = edges.join(labels, edges["b"] == labels["id"]).select(
            F.col("a").alias("id"), F.col("label"))
        lowest = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        # Taking over the label's own label halves the way that is left, so chains need few rounds.
        further = lowest.select(F.col("id").alias("label"), F.col("label").alias("_further"))
        updated = lowest.join(further, "label").select("id", F.col("_further").alias("label")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "id").agg(
            F.count_if(F.col("label") != F.col("_old"))).collect()[0][0]
        labels = updated
        if changed == 0:
            return labels


def uncovered(claims: DataFrame, coverage: DataFrame) -> DataFrame:
    """Claims (member_id, service_date, ...) for days on which no coverage row covers the member.

    ``coverage`` has member_id, coverage_start and coverage_end (NULL: still going on).  Both sides
    are first reduced to distinct days per member, so a member with very many rows is compared
    day by day and not row by row.
    """
    dated = claims.where("member_id IS NOT NULL AND service_date IS NOT NULL")
    spans = coverage.where("member_id IS NOT NULL AND coverage_start IS NOT NULL").groupBy(
        "member_id", "coverage_start").agg(
        F.max("coverage_end").alias("_end"), F.bool_or(F.col("coverage_end").isNull()).alias("_open"))
    covered = dated.select("member_id", "service_date").distinct().alias("c").join(
        spans.alias("s"), (F.col("c.member_id") == F.col("s.member_id"))
        & (F.col("coverage_start") <= F.col("service_date"))
        & (F.col("_open") | (F.col("_end") >= F.col("service_date"))), "left_semi")
    return dated.join(covered, ["member_id", "service_date"], "left_anti")
