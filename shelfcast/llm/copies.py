"""Exact de-duplication that no group of copies can overload.

Equal texts meet in three steps, and each compares whole texts, not only their
digests: within a task, within the salted parts of a digest, and among the
winners of the parts.  Only the ids and digests of the rows return to be joined
with the winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_texts, stored

SALTS = 8


def sha256(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest): one row for every row of ``docs``.

    Texts are equal if their code points are; a null text equals the empty
    text.  ``keep_id`` is the largest id of the group, and null if all its ids
    are.  ``kept`` marks the row that stays; of repeated rows with that id
    each is marked.  ``digest`` may be any function of the text: groups stay
    right where different texts share a digest.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"))
    parts = rows.groupBy("digest", "text", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")).agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    winners = parts.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    # Texts are needed again only where a digest has several.
    groups = stored(
        winners.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("size").alias("size")),
        "copy-groups",
    )
    members = rows.select("id", "digest").join(groups, "digest")
    if not groups.where("texts > 1").isEmpty():
        shared = groups.where("texts > 1").select("digest")
        members = members.where("texts = 1").select("id", "digest", "keep_id", "size").unionByName(
            rows.join(shared, "digest").join(winners, ["digest", "text"]).select("id", "digest", "keep_id", "size")
        )
    return members.select(F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    groups = copy_groups(read_texts(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
