"""Exact duplicates by naming blocks: equal texts, and only they, end with the same integer.

A text is cut into blocks of a fixed number of bytes.  Sorting the different blocks gives each an
integer name; adjacent pairs of names are sorted and named in the same way, until every text has
one name left.  Names are places in a sorted order and not hashes, so different texts can't meet.

Texts that no other one equals in length and opening have their identity from the start and are set
aside before the naming, so only the others' blocks are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import materialize

BLOCK_BYTES = 4096
#: Characters of a text's opening that are compared before blocks are named.
OPENING = 200
#: Bits of the map of openings that occur more than once; it has at most a 64th as many rows.
OPENING_BITS = 1 << 25
#: A key that more than this share of all rows have is joined by broadcast; there are fewer than its inverse.
FREQUENT = 1 / 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster one, but changes other letters too.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _openings(text: Column) -> tuple[Column, Column]:
    """Which word of the map stands for a text's length and opening, and the bit in it."""
    digest = F.xxhash64(F.octet_length(F.coalesce(text, F.lit(""))), folded(F.substring(text, 1, OPENING)))
    slot = F.pmod(digest, F.lit(OPENING_BITS))
    return F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")


def may_have_equals(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a column ``shared``: false only where no other text has this length and opening."""
    word, bit = _openings(F.col(text))
    shared = docs.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word", "_bit").agg(F.count("*").alias("n")).where("n > 1")
    marks = shared.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_mask"))
    found = docs.join(F.broadcast(marks), word == F.col("_word"), "left")
    return found.withColumn("shared", F.coalesce(F.getbit("_mask", bit) == 1, F.lit(False))).drop("_word", "_mask")


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the facts of their key, where ``facts`` counts in ``n`` how many rows each key has.

    The few keys that hold many rows are joined by broadcast, so none of them fills a task.
    """
    limit = facts.agg(F.sum("n") * FREQUENT).scalar()
    frequent = F.broadcast(facts.where(F.col("n") > limit))
    others = rows.join(frequent, keys, "left_anti").join(facts.where(F.col("n") <= limit), keys)
    return rows.join(frequent, keys).unionByName(others)


def named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their keys replaced by ``name``, an integer that grows with the keys' sorted order.

    Keys are sorted by a hash first, as Spark samples what it sorts by, and whole blocks would fill the driver.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("hash", F.xxhash64(*keys))
    ordered = counts.repartitionByRange("hash").sortWithinPartitions("hash", *keys).drop("hash")
    names = materialize(ordered.withColumn("name", F.monotonically_increasing_id()), "names")
    return materialize(join_facts(rows, names, keys).drop(*keys, "n"), "named")


def identities(texts: DataFrame) -> DataFrame:
    """Columns row, level and name; equal texts, and only they, have the same level and name.

    ``texts`` has the columns row, a unique number, and text.
    """
    data = F.encode("text", "UTF-8")
    size = F.greatest(F.ceil(F.octet_length("text") / BLOCK_BYTES), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    names = named(texts.select("row", size.alias("size"), F.posexplode(blocks).alias("place", "block")), ["block"])
    longest = names.agg(F.max("size")).first()[0] or 1
    level, found = 0, []
    while True:
        found.append(names.where("size = 1").select("row", F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        second = F.col("place") % 2 == 1
        pairs = names.where("size > 1").groupBy("row", F.shiftright("place", 1).alias("place")).agg(
            F.ceil(F.first("size") / 2).cast("int").alias("size"), F.max(F.when(~second, F.col("name"))).alias("a"),
            # A last name without a partner keeps its own kind of pair.
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("b"))
        names = named(pairs, ["a", "b"])
        longest, level = -(-longest // 2), level + 1
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after A-Z became lower case; null counts as empty.  Of equal texts the row
    with the largest id stays, and ``keep_id`` is its id.  Of repeated rows with that id exactly one stays.  A row
    without an id stays only if none of its equals has one.  An empty table gives no rows.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    docs = may_have_equals(docs, "text").select("id", "shared", folded(F.col("text")).alias("text"))
    digest = F.sha2("text", 256).alias("text_sha256")
    texts = materialize(docs.where("shared").select(
        F.monotonically_increasing_id().alias("row"), "id", "text", digest), "texts")
    rows = materialize(texts.select("row", "id", "text_sha256").join(identities(texts.select("row", "text")), "row"), "identities")
    groups = materialize(rows.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("n")), "groups")
    together = join_facts(rows, groups, ["level", "name"]).select(
        "id", F.col("stays.id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
    alone = docs.where("NOT shared").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest)
    return together.union(alone).withColumnRenamed("id", id_column)
