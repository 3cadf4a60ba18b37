"""Prepares a document corpus for training, stage by stage.

Each stage takes what the stage before it kept, works on all of it and writes
its result, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import byte_bpe, decontamination, exact_dedup, jobs, simhash, toxicity
from lotwise.llm.text import table
from lotwise.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, fitted on ``labels``, scores below one half."""
    model = jobs.toxicity_model(docs, table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(toxicity.score_toxicity(docs, model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: that with the smallest id."""
    return exact_dedup.label_copies(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints: that with the smallest id."""
    # Rows are told apart by id and text: no two are equal in both once exact copies are gone.
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    copies = simhash.near_duplicates(keyed, "row_key").where("id <> component_id").select(F.col("id").alias("row_key"))
    return keyed.join(copies, "row_key", "left_anti").drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    kept = None
    for part in decontamination.benchmark_parts(table(spark, sf_dir, "benchmark")):
        # Written between parts, so that a task holds one index at a time.
        left = docs if kept is None else written(kept, "benchmark-part")
        kept = decontamination.find_leaks(left, decontamination.build_index(docs, part)).where(F.size("leaks") == 0).drop("leaks")
    return kept


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids; ``text`` is what the ids decode to."""
    vocabulary = byte_bpe.read_vocabulary(jobs.vocabulary_path())
    # Written in between, so that the Python workers of both steps aren't in memory together.
    encoded = written(byte_bpe.encode_documents(docs, vocabulary).drop("text"), "token-ids")
    decoded = byte_bpe.decode_documents(encoded, vocabulary, decoded="text")
    return decoded.withColumn("text", F.col("text").cast("string"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
