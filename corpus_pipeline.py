"""From raw documents to training tokens: five stages, each written to the shared folder before the next reads it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import language_codes, line_frequency, mixing, order_minhash, queries, recursive_bpe
from tripwire.session import state_root
from tripwire.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and those that no language fits clearly.

    The languages are learned from the documents' own labels.  Where these teach none, every text with a letter stays.
    """
    model = language_codes.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_codes.identify(F.col("text"), model)
    return (docs.withColumn("__found", found)
            .where((F.col("__found.lang") != language_codes.UNKNOWN) & (F.col("__found.score") >= language_codes.AMBIGUOUS_BELOW))
            .select(docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    text = line_frequency.without_lines(F.col("text"), F.col("source"), F.col("removed_lines"))
    return (line_frequency.quality_rules(docs).where("kept").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return order_minhash.one_of_each(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    return mixing.repeated(mixing.mix_sources(docs), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.  Texts go to the encoder in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "source", "text", recursive_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    same = F.col("coded.bytes") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.col("coded.ids").alias("token_ids"), same.alias("round_trip"))


STAGES = [
    ("language", identify_languages),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder; what each wrote stays in the shared folder."""
    written = f"{state_root(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
