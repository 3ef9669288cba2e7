"""Corpus pipeline: from raw documents to documents ready for training, and their tokens.

``run(spark, sf_dir)`` applies the stages in order; each reads what the one
before it has written as Parquet in the shared checkpoint folder.  A stage takes
(spark, docs, sf_dir); all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm import bpe, decontamination, language, near_duplicates, queries, secret_findings, secret_scan
from cardstar.session import reliable_checkpoint


#: From this score on, the language found in the text replaces the given one.
SURE_LANGUAGE = 0.8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; correct the language where the text is clear, and fill it in where it is missing."""
    model = queries.trained_languages(queries.table(spark, sf_dir, "documents"))
    found = docs.withColumn("_found", language.language_of(model)).where(F.col("_found.lang_pred") != language.UNDETERMINED)
    clear = F.when(F.col("_found.score") >= SURE_LANGUAGE, F.col("_found.lang_pred"))
    return found.withColumn("lang", F.coalesce(clear, "lang", "_found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.without_benchmark_passages(docs, queries.table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document and replace the credentials in its text."""
    return secret_scan.without_secrets(docs, secret_scan.train(spark, secret_findings.labelled_findings()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, tokenizer, ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
