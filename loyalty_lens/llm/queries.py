"""The corpus operators as functions of (spark, folder) over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty_lens.llm.exact_duplicates import exact_duplicate_groups
from loyalty_lens.llm.filter_audit import audit_filter_orders, failure_masks
from loyalty_lens.llm.fingerprints import fingerprint_documents
from loyalty_lens.llm.licenses import find_licenses
from loyalty_lens.llm.mixing import mix_sources
from loyalty_lens.llm.near_duplicates import near_duplicate_groups
from loyalty_lens.llm.packing import pack_documents
from loyalty_lens.llm.page_text import extract_main_text, train_labeller
from loyalty_lens.llm.quality_model import score_quality, train_quality_model
from loyalty_lens.llm.quality_rules import judge_documents
from loyalty_lens.llm.secret_ledger import secrets_by_document
from loyalty_lens.llm.toxicity import score_toxicity
from loyalty_lens.session import work_folder
from loyalty_lens.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=2, percent=80)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the risk-controlled rules keep it."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, scanned once per distinct content in a new ledger."""
    return secrets_by_document(read_table(spark, folder, "documents"), work_folder(spark, "secret_ledger"), "first")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_labeller(pages))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(read_table(spark, folder, "documents"))


def _in_fold(folds: int, fold: int) -> Column:
    """Rows set aside for testing, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _with_decision(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is left for testing."""
    held_out = _in_fold(4, 2)
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return _with_decision(scores, held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is left for testing."""
    held_out, documents = _in_fold(5, 0), read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels").where(~held_out))
    return _with_decision(score_quality(documents, model), held_out)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at each step, for every order of them and each language."""
    return audit_filter_orders(failure_masks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, with a checksum of every text."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"), digests=True)
