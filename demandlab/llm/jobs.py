"""Each corpus operator applied to the tables of a folder.

Every job takes a session and a folder of ``<table>.parquet`` and returns one
result for the whole table.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm import contamination, exact_copies, language, near_copies, packing, personal_data, quality, ranked_search, repeated_passages, sharding, token_store, url_filter
from demandlab.llm.tokens import read_tokenizer
from demandlab.session import shared_path

SHARDS = 16
# Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_copies.exact_copies(_read(spark, data_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and how many different texts it is close to."""
    return near_copies.near_copies(_read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is found word for word in benchmark items, and in which."""
    found = contamination.find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    found = repeated_passages.remove_repeated_passages(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, from a new index in the shared folder."""
    items = _read(spark, data_dir, "benchmark")
    index = ranked_search.SearchIndex.build(_read(spark, data_dir, "documents"), shared_path(spark, "search_index", uuid.uuid4().hex), items)
    return index.search(items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, with profiles learned from the documents that are not held out."""
    docs = _read(spark, data_dir, "documents")
    profiles = language.language_profiles(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to new ORC files in the shared folder and report what the files hold."""
    path = shared_path(spark, "token_ids", uuid.uuid4().hex)
    token_store.write_tokens(_read(spark, data_dir, "documents"), path, read_tokenizer())
    return token_store.token_positions(token_store.read_tokens(spark, path), zlib.crc32)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack(_read(spark, data_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names personal data, as kind:start:end, and how much of each known form."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    by_form = F.filter("spans", lambda x: x["by_form"])
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(by_form, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(by_form), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(by_form)).cast("long").alias("n_revealed"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; good ones are labelled as of high quality and not toxic. A source's languages are its paths."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = _read(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(records, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rules and by what its aliases are."""
    pages = _read(spark, data_dir, "pages")
    links = url_filter.declared_links(pages).unionByName(url_filter.usual_redirects(pages))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(pages, rules, links)
