"""Entry points of the corpus operators over a folder of tables, taking ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlab.llm import personal_data
from tremorlab.llm.chat import format_conversations, read_conversations
from tremorlab.llm.collocations import find_collocations
from tremorlab.llm.hard_negatives import mine_hard_negatives
from tremorlab.llm.license_index import scan_licenses
from tremorlab.llm.packing import pack, token_pieces
from tremorlab.llm.phrase_index import build_index, find_phrases
from tremorlab.llm.repeated_passages import remove_repeats
from tremorlab.llm.shingle_join import link_documents
from tremorlab.llm.tokenfiles import read_token_files, write_token_files
from tremorlab.llm.warc import read_warc, write_warc
from tremorlab.llm.weak_quality import judge, learn_toxic_terms, train


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats passages of the benchmark: words hit and items concerned."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    found = find_phrases(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer vocabulary; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to coded files and report what the files hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    manifest = write_token_files(docs, tokenizer_file or vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(manifest).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents' tokens into sequences of 4096 and report where each piece lies."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where each piece of the documents' tokens lies; ``with_ids`` also returns them (little-endian unsigned 32-bit integers)."""
    stored = token_pieces(docs, tokenizer_file or vocabulary_file("word_bpe_49k.json"))
    pieces = stored.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *(["piece"] if with_ids else []))
    packed = pack(pieces, order_by=("doc_id", "start"))
    # The ids are moved once, when all places are known.
    return packed.join(stored.select("piece", "ids"), "piece").drop("piece") if with_ids else packed


def archive_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report the records that the archives hold."""
    records = read_warc(write_warc(spark.read.parquet(f"{folder}/pages.parquet")))
    stored = F.col("record_type") == "response"
    return records.select(
        F.col("id").cast("long").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long"), "url")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and digest each one's turns and trained text."""

    def summarise(rows):
        for conv, group in groupby(rows, key=lambda row: row[0]):
            turns, loss, n, trained_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, role, text, trained, length in group:
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                n, trained_chars, chars = n + 1, trained_chars + len(trained), chars + length
            yield conv, n, turns.hexdigest(), trained_chars, loss.hexdigest(), chars

    segments = format_conversations(turns)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return read_conversations(segments, summarise, schema)


def judged_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents with their quality, toxicity and whether to keep them; the labels serve to learn toxic terms."""
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    terms = learn_toxic_terms(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs, train(docs), terms)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality, toxicity and the decision to keep it, for each document."""
    return judged_documents(spark, folder).select("doc_id", "quality", "toxic", "keep")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' finds, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data.detect(docs, personal_data.train(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the smallest document reachable over links of 90 percent overlap."""
    linked = link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 100 bytes takes from each document."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a licence, and the labels of all phrases and notices found in it."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    starts, listed = F.col("phrases.start"), lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"), listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, for its five best rows of the same label."""
    return mine_hard_negatives(vectors, anchors=F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together far more often than by chance."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
