"""The operators applied to whole tables of a folder: documents, pages,
labels, benchmark and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.llm import chat, decontaminate, exact_dedup, language, licenses, likelihood, links, packing, passages, phrases, quality, simhash


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2,048, one row per piece."""
    pieces = packing.ids_crc32(packing.token_pieces(table(spark, tables_dir, "documents")))
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three
    quarters of them; the others are held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.language_profiles(docs.where(~held_out))
    return language.languages(docs, profiles).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    found = exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document.  Its source is the host; the texts of one
    language within a source are the path."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = quality.quality(docs.select("doc_id", "text", "source", "lang"), labels, host_col="source", path_col="lang")
    return scored.select("doc_id", "text_score", "site_share", "score", F.col("good").alias("kept"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose fingerprints are linked."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as prefix trees and sum up what a reader of the
    trees gets back of each."""
    read = chat.read_conversations(chat.chat_trees(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep, by rules and by links between hosts."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return links.url_verdicts(table(spark, tables_dir, "pages"), rules)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.licenses(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that stand in an earlier document too."""
    return passages.shared_passages(table(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of every language over all documents."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a model that learns from six in seven
    of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = likelihood.likelihoods(table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
