"""The operators applied to the tables of one folder: documents, pages and benchmark.

Each function takes the session and the folder and returns one result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm import bpe, decontamination, extraction, language, near_duplicates, quality, secret_scan, url_rules, warc
from cardstar.session import shared_scratch

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Documents whose hash leaves this remainder are held out from training.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"
#: The same for the labels of quality.
QUALITY_HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"
#: Texts with at least this chance of being good are kept.
GOOD_ENOUGH = 0.3


#: Rows that are read, and that a Python worker gets, at once; texts are much longer than the rows that Spark's defaults suit.
TEXTS_AT_ONCE = 256


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder.  Makes the session read Parquet and fill Arrow batches a few rows at a time, which bounds the memory of long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", TEXTS_AT_ONCE)
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by a nested set of host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, root, "pages"), rules)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extraction.extract_texts(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = shared_scratch(spark, "warc")
    index = warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark item, word for word or with other values."""
    return decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's tokens and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoding_digests(table(spark, root, "documents"), tokenizer)


def trained_languages(documents: DataFrame) -> language.LanguageModel:
    return language.train(documents.where(f"NOT {HELD_OUT}"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; held-out documents measure the accuracy."""
    documents = table(spark, root, "documents")
    found = language.language_of(trained_languages(documents)).alias("found")
    return documents.select("doc_id", F.expr(HELD_OUT).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good, learned from labelled ones; held-out documents measure the accuracy."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    learned = quality.labelled_texts(documents, labels.where(f"NOT {QUALITY_HELD_OUT}"))
    score = quality.quality_of(quality.train(learned)).alias("score")
    scored = documents.select("doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))
