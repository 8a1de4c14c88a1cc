"""Ready-to-run jobs over a folder of corpus tables, each of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontaminate, exact_dedup, languages, licenses, line_dedup, near_duplicates, packing, quality, top_products, url_rules
from landfall.llm.tables import read

#: A document is good from this probability on.
GOOD_FROM = 0.3
URL_RULES = (
    url_rules.host_rule("net/", "block"),
    url_rules.host_rule("example.net/en/", "allow"),
    url_rules.host_rule("example.com/de/", "block"),
    url_rules.host_rule("org/fr/", "allow"),
)


def _fold(parts: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; learned from labelled documents outside fold 0 of 5."""
    docs = read(spark, folder, "documents")
    known = quality.labelled_statistics(docs, read(spark, folder, "labels").where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                       quality.quality_score(quality.fit(known), "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return packing.pack_documents(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled, and the host rule that says so."""
    pages = read(spark, folder, "pages")
    verdict = url_rules.url_verdicts(pages, [*URL_RULES, *url_rules.SPAM_RULES])
    named = F.col("v.rule").isin([r.name for r in URL_RULES])
    return pages.select("page_id", verdict.alias("v")).select(
        "page_id", "v.host", "v.path", F.when(named, F.col("v.rule")).alias("rule"), "v.verdict",
        F.when(~named, F.col("v.rule")).alias("spam_words"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents have too."""
    return line_dedup.remove_repeated_lines(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language; learned from documents outside fold 2 of 4."""
    docs = read(spark, folder, "documents")
    model = languages.fit(docs.where(_fold(4) != 2).select("text", "lang"))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                       languages.language_shares(model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.shares")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    return top_products.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one that stays of each."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What each document says about its license."""
    found = licenses.license_notices(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items too, and in which."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", "text", decontaminate.benchmark_spans("text", read(spark, folder, "benchmark")).alias("spans"))
    items = F.array_sort(F.array_distinct(F.transform(
        F.filter("spans", lambda s: s["item"].isNotNull()), lambda s: s["item"].cast("string"))))
    return found.select("doc_id", decontaminate.hit_words("text", "spans").alias("w"), items.alias("items")).select(
        "doc_id", "w.n_words", "w.n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("w.n_hit") > 0).alias("contaminated"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, apart from the case of A-Z, and which one of them stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))
