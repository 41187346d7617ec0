"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty_lens.llm.mixing import mix_sources
from loyalty_lens.llm.near_duplicates import near_duplicate_groups
from loyalty_lens.llm.packing import pack_documents
from loyalty_lens.llm.quality_rules import judge_documents
from loyalty_lens.llm.secret_ledger import mask_secrets
from loyalty_lens.session import work_folder
from loyalty_lens.sources.tables import read_table


def _rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``; a row without an id counts as an id of its own."""
    return docs.alias("d").join(ids.select("doc_id").distinct().alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learned from the labelled ones."""
    return _rows_of(docs, judge_documents(docs, read_table(spark, sf_dir, "labels")).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80% in common.

    Rows repeated under one id are one document. Rows without an id all stay.
    """
    kept = near_duplicate_groups(docs, shingle=5, percent=80).where("kept and doc_id is not null")
    named = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a note."""
    return mask_secrets(docs, work_folder(spark, "secret_ledger"), "pipeline")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: none, one or up to three rows of each."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    joined = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return joined.select("d.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, laid out in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written to the shared work folder and read again."""
    folder, docs = work_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
