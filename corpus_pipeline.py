"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the one before kept. Stages are written to
the session's shared folder between steps, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlab.llm import jobs, personal_data
from tremorlab.llm.phrase_index import build_index, find_phrases
from tremorlab.llm.shingle_join import link_documents
from tremorlab.session import fresh_path

# Near-duplicates share at least four fifths of their five-word shingles.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as poor or toxic. Null and empty texts are judged as empty."""
    return jobs.judged_documents(spark, sf_dir, docs).where("keep").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id. Texts without words are kept."""
    linked = link_documents(docs, size=NEAR_WORDS, percent=NEAR_PERCENT)
    return docs.join(linked.where("id != component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Texts without words, null ones too, hold none."""
    found = find_phrases(build_index(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind; n_chars follows the new text. Null texts stay null."""
    masked = personal_data.mask(personal_data.detect(docs, personal_data.train(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("spans") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 4096 tokens; ``ids`` holds each piece's token ids.

    Null and empty texts are one end token. Repeated rows are packed each time.
    """
    return jobs.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
