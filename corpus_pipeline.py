"""Turn a raw document table into packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that stay, with the columns of ``documents``; the last returns the sequences.
``run`` writes every stage's result to the shared checkpoint folder, so that a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.copies import copy_groups
from shelfcast.llm.near_copies import near_copy_classes
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import fit_references, quality_rules
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality_rules(F.col("text"), fit_references(docs))["kept"])


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``, stored so that it stays the same: ids may be null or repeated."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group with the same text: one with the largest id, or any if all ids are null."""
    keyed = with_row_key(docs)
    row = F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "row_key")
    groups = copy_groups(keyed.select(row.alias("row"), "text"), id_col="row")
    return keyed.join(groups.where("kept").select("row.row_key"), "row_key", "left_semi").drop("row_key")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-copy class: one with the smallest id, or any if all ids are null."""
    keyed = with_row_key(docs)
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    classes = near_copy_classes(keyed.select(row.alias("row"), "text"), id_col="row")
    return keyed.join(classes.where("row.row_key = class_id.row_key").select("row.row_key"), "row_key", "left_semi").drop("row_key")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", keep_one_of_copies),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
