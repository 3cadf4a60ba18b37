"""Corpus jobs: each applies one operator to whole tables under a root folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic), as Parquet.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import byte_bpe, decontamination, exact_dedup, language, licenses, line_dedup, personal_data, sharding, simhash, toxicity, warc
from lotwise.llm.text import table
from lotwise.session import work_folder

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8


def _fold(count: int) -> Column:
    """A document's fold, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each document and item."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    parts = decontamination.benchmark_parts(table(spark, root, "benchmark"))
    found = [decontamination.find_leaks(docs, decontamination.build_index(docs, part)) for part in parts]
    return reduce(DataFrame.unionByName, [f.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*") for f in found])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of the toxic marks in ``labels``; documents in fold 0 of 5 are held out."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = docs.select("doc_id", "text").where(_fold(5) != 0).join(marks, "doc_id")
    return toxicity.fit_toxicity(known.select(F.col("doc_id").alias("id"), "text", "label"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, root, "labels")))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to deduplicated web archives and list the records read back from them."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    path = work_folder(spark, "archives")
    date = spark.range(1).select(F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    warc.write_archives(warc.resolve_revisits(pages), path, date)
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document with an equal text that stays."""
    labelled = exact_dedup.label_copies(table(spark, root, "documents").select("doc_id", "text"))
    return labelled.select("row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents and the licenses whose notices they hold."""
    return licenses.find_licenses(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def dropped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier line, exactly or with one word changed."""
    repeated = line_dedup.repeated_lines(table(spark, root, "documents"))
    return repeated.withColumnsRenamed({"id": "doc_id", "keep_id": "keep_doc_id"})


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; those in fold 2 of 4 are held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    known = docs.where((_fold(4) != 2) & F.col("lang").isNotNull())
    tagger = language.fit_language(known.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    found = language.identify_language(docs.select("doc_id", "text"), tagger)
    return found.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.size("languages").alias("passages"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group it is linked to."""
    grouped = simhash.near_duplicates(table(spark, root, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to shuffled shards and list where each one lies."""
    written_rows = sharding.write_shards(table(spark, root, "documents"), work_folder(spark, "shards"), SHARDS)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    key = F.coalesce(F.col("row.doc_id").cast("string"), F.col("row.text"))
    return written_rows.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(key, SHARDS + 1).alias("grown_shard"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to tokens, decode them again, and give digests of both."""
    vocabulary = byte_bpe.read_vocabulary(vocabulary_path())
    encoded = byte_bpe.encode_documents(table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    decoded = byte_bpe.decode_documents(encoded.drop("text"), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict finds counted by kind, and where all finds are."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.described(strict), 256).alias("base_sha256"),
        personal_data.described(F.col("spans")).alias("spans"),
    )
