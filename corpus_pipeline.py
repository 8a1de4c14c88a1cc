"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of corpus
tables.  :func:`run` writes each stage's result to shared storage before the next one reads it.

Documents have the columns ``doc_id`` and ``text``; all others are handed on as they are, whatever their names,
but for ``n_chars``, which follows the text.  Null and empty texts are judged like others and stay unless the
classifier rejects them.  A column named ``removed_lines`` ends as the count of lines taken out.  Rows that share an id stay or go together.  Every stage takes an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontaminate, line_dedup, near_duplicates, packing, quality
from landfall.llm.queries import GOOD_FROM
from landfall.llm.tables import materialize, read


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, doesn't reject."""
    model = quality.fit(quality.labelled_statistics(docs, read(spark, folder, "labels")))
    return docs.where(quality.quality_score(model, "text") >= GOOD_FROM)


def _taken_over(found: DataFrame, row: str, columns: list[str], text: Column, changed: Column) -> DataFrame:
    """Documents with their new texts and lengths where they changed; those that have nothing left go."""
    def value(c: str) -> Column:
        if c == "text":
            return text
        old = F.col(f"{row}`{c}`")
        return F.when(changed, F.length(text)).otherwise(old) if c == "n_chars" else old

    return found.where(~changed | text.rlike(r"\S")).select(*[value(c).alias(c) for c in columns])


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones have; those that consisted of them go."""
    found = line_dedup.remove_repeated_lines(docs)
    return _taken_over(found, "", docs.columns, F.col("text"), F.col("removed_lines") > 0)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    new = decontaminate.cleaned_text("text", read(spark, folder, "benchmark"))
    found = docs.select(F.struct("*").alias("row"), new.alias("new"))
    return _taken_over(found, "row.", docs.columns, F.coalesce("new", "row.text"), F.col("new").isNotNull())


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("unique_lines", unique_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
