"""Whole jobs over a folder of corpus tables, each a function of (spark, folder) returning a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import (
    language_codes, license_scan, line_frequency, mixing, order_minhash, page_difference, passage_attention, recursive_bpe,
    resync_counts, scaled_sketch, sliced_search, url_cascade, whitening)
from tripwire.llm.columns import word_count
from tripwire.session import materialize
from tripwire.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    judged = line_frequency.quality_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_removed_chars")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of its edited form, with their likeness."""
    rows = scaled_sketch.sketch_with_edits(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        scaled_sketch.fingerprint(F.col("sketch")).alias("fingerprint"),
        scaled_sketch.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        scaled_sketch.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        scaled_sketch.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


#: Rules for crawled urls, the longest that fits decides.
URL_RULES = [url_cascade.Rule(*rule) for rule in (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"))]
#: Host name parts that mark gambling, drug and loan spam.
UNWANTED_HOST_TERMS = ("bets", "casino", "loans", "pills", "poker")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by the unwanted hosts of the crawl."""
    pages = read_table(spark, folder, "pages")
    judged = url_cascade.judge_urls(pages, URL_RULES, url_cascade.hosts_naming(pages, UNWANTED_HOST_TERMS))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return order_minhash.near_duplicates(read_table(spark, folder, "documents"))


#: Tokens of the longest document that fits a training sequence.
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read on the driver and sent to the tasks; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def training_labels(docs: DataFrame) -> DataFrame:
    """The rows whose label may teach; the third with remainder 1 is held out to measure accuracy."""
    return docs.where(~is_held_out())


def is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document."""
    docs = read_table(spark, folder, "documents")
    model = language_codes.learn_languages(training_labels(docs))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language_codes.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a training sequence."""
    tokens = resync_counts.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = read_table(spark, folder, "documents").select("doc_id", recursive_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    sized = materialize(read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words")))
    mixed = mixing.mix_sources(sized, size=F.col("n_words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    articles = page_difference.extract_articles(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in the documents."""
    return license_scan.license_statements(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of each embedding."""
    whitened = whitening.whiten(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of each document."""
    docs = read_table(spark, folder, "documents")
    model = passage_attention.learn_quality(docs, training_labels(read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), passage_attention.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, folder, "documents")
    return sliced_search.search(sliced_search.build_index(docs), docs, read_table(spark, folder, "benchmark"))
