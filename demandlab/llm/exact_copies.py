"""Exact copies by distributed most-significant-digit radix partitioning.

A document is read as a string of digits: first its length, then its bytes in
digits that get wider from level to level. Each level splits every remaining
group by its next digit. Documents leave as soon as they are alone in their
group; a group whose texts have ended holds equal texts. Texts are told apart
by their bytes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_DIGIT = 64
WIDENING = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Members of every group of two or more equal texts.

    Returns doc_id, text_sha256, keep_id (the smallest doc_id of the group) and
    group_size (rows of ``docs``). Each distinct pair of doc_id and text comes
    once. Null ids are allowed; they rank after all others. Every level counts
    groups with partial aggregation, so a text that makes up a third of the
    rows is one row per task; its members are joined back by a join that
    adaptive execution can split. The number of levels grows with the logarithm
    of the longest copied text.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.cast("binary").alias("bytes"))
    left = rows.withColumns({"node": F.octet_length("bytes").cast("long"), "bytes_all": F.octet_length("bytes")})
    offset, width, ended = 0, FIRST_DIGIT, None
    while True:
        digit = F.substring("bytes", offset + 1, width)
        groups = (left.withColumn("digit", digit).groupBy("node", "digit")
                  .agg(F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("keep_id"))
                  .where("group_size > 1")
                  .withColumn("next", F.monotonically_increasing_id()).checkpoint())
        left = (left.drop("group_size", "keep_id").withColumn("digit", digit).join(groups, ["node", "digit"])
                .select("doc_id", "bytes", "bytes_all", F.col("next").alias("node"), "group_size", "keep_id")
                .checkpoint())
        offset, width = offset + width, width * WIDENING
        done = (left.where(F.col("bytes_all") <= offset)
                .select("doc_id", F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size"))
        ended = done if ended is None else ended.unionByName(done)
        left = left.where(F.col("bytes_all") > offset)
        if left.isEmpty():
            return ended.distinct()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its text's fingerprint, the copy that stays and the group's size.

    Returns doc_id, keep_id, group_size, kept, text_sha256. Texts are compared
    with runs of white space read as one space; null counts as the empty text.
    Rows that repeat both doc_id and text are copies of each other but cannot
    be told apart by id, so they share one verdict.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    groups = copy_groups(docs, id_col, text_col).withColumnsRenamed({"doc_id": "id", "text_sha256": "sha"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha"))
    grouped = F.col("sha").isNotNull()
    return rows.join(groups, same, "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (~grouped | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts."""
    groups = copy_groups(docs, id_col, text_col).checkpoint()
    fingerprint, row_id = F.sha2(normalised(F.col(f"`{text_col}`")), 256), F.col(f"`{id_col}`")
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("doc_id").alias("exact_copies.id"), F.col("text_sha256").alias("exact_copies.sha"))
    left = docs.join(dropped, row_id.eqNullSafe(F.col("`exact_copies.id`")) & (fingerprint == F.col("`exact_copies.sha`")), "left_anti")
    members = groups.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n"), F.first("group_size").alias("group_size"))
    if members.where("n < group_size").isEmpty():
        return left
    # Some rows repeat both doc_id and text, which the ids above cannot tell apart.
    return left.withColumn("exact_copies.sha", fingerprint).dropDuplicates([id_col, "exact_copies.sha"]).drop("exact_copies.sha")
