"""Removal of passages that several documents share, by windows of consecutive lines.

Every window of three lines that aren't blank is hashed; a text with fewer is one window.  Where a window occurs more than
once, each place but the first is covered from its first line to its last; covered places
that touch or overlap merge, and their lines go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def repeated_places(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Places (id, digest, first, last) of windows that stand earlier in the table as well.

    ``docs`` has the columns id, digest and text.  "Earlier" goes by id and then by line.  The first
    place of each window is a partial aggregate, so a passage that a third of all documents share is
    never gathered in one task.
    """
    lines = docs.select("id", "digest", F.split("text", "\n").alias("lines")).select(
        "id", "digest", F.filter(F.transform("lines", lambda line, i: F.struct(
            i.alias("i"), F.trim(line).alias("line"))), lambda x: x["line"] != "").alias("lines"))
    hashed = lines.where(F.size("lines") > 0).select("id", "digest", F.transform("lines", lambda x: F.struct(
        x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit(7), x["line"]).alias("b"))).alias("lines"))

    def window(i):
        # Lines that a shorter text doesn't have are null, which the hashes and greatest() leave out.
        rows = [F.get("lines", i + k) for k in range(width)]
        return F.struct(F.xxhash64(*[r["a"] for r in rows]).alias("h1"), F.xxhash64(*[r["b"] for r in rows]).alias("h2"),
                        rows[0]["i"].alias("first"), F.greatest(*[r["i"] for r in rows], rows[0]["i"]).alias("last"))

    places = hashed.select("id", "digest", F.explode(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size("lines") - width, F.lit(0))), window)).alias("w")).select("id", "digest", "w.*")
    firsts = places.groupBy("h1", "h2").agg(
        F.min(F.struct("id", "digest", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    return places.join(firsts, ["h1", "h2"]).where(
        F.struct("id", "digest", "first") > F.col("origin")).select("id", "digest", "first", "last")


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = WINDOW) -> DataFrame:
    """``docs`` with later occurrences of repeated passages taken out, and a count ``removed_lines``.

    All columns and all rows stay, also a row whose text becomes empty.  Texts that are null or have
    no visible characters are unchanged.  A text with fewer than ``width`` visible lines goes if an earlier
    text consists of the same lines.  Rows that share an id and a text
    count as one document and get the same result; a null id comes before all others.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_column}`").alias("id"),
                       F.xxhash64(f"`{text_column}`").alias("digest"), F.col(f"`{text_column}`").alias("text"))
    # Places that overlap or touch merge, as each covered line is listed once.
    covered = repeated_places(rows, width).groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("covered"))
    lines = rows.join(covered, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        "row", "text", "covered", F.when(F.col("covered").isNotNull(), F.split("text", "\n")).alias("lines"))
    bounds = lines.withColumn("bounds", F.concat(F.array(F.lit(-1)), "covered", F.array(F.size("lines"))))

    def between(i):
        before, after = F.get("bounds", i - 1), F.get("bounds", i)
        return F.slice("lines", before + 2, after - before - 1)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size("bounds") - 1), between)), "\n")
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(kept)
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return bounds.select(*columns, F.coalesce(F.size("covered"), F.lit(0)).alias("removed_lines"))
