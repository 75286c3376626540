"""The corpus pipeline's stages on small tables built here."""

import os
import random
import struct
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tremorlab.llm.weak_quality import in_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_token_ids_can_be_rebuilt_from_the_sequences(spark):
    draw = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", "same text", "same text", *(" ".join(draw.choices(words, k=k)) for k in (1, 40, 900, 6000))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = corpus_pipeline.pack_into_sequences(spark, documents(spark, texts), "").collect()
    rebuilt, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(rebuilt[row["doc_id"]])
        rebuilt[row["doc_id"]] += struct.unpack(f"<{row['length']}I", row["ids"])
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert rebuilt == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert corpus_pipeline.pack_into_sequences(spark, documents(spark, texts).where("false"), "").collect() == []


def test_copies_and_benchmark_passages_go(spark, tmp_path):
    draw = random.Random(2)
    text = lambda k: " ".join(draw.choices([f"w{i}" for i in range(500)], k=k))
    copied, passage = text(200), text(30)
    texts = [copied, copied, copied + " end", None, "", text(200), text(50) + " " + passage, text(60)]
    docs = documents(spark, texts)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7]
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7]


def test_samples_are_drawn_from_corpora_of_any_size(spark):
    # Hashes spread over the whole range stand for the documents of a corpus of 50 billion.
    step = (1 << 64) // 1000
    keys = spark.range(1000).select(((F.col("id") - 500) * step).alias("key"))
    drawn = lambda wanted, total: keys.where(in_sample(F.col("key"), wanted, total)).count()
    assert drawn(6000, 50_000_000_000) >= 1
    assert 95 <= drawn(5_000_000_000, 50_000_000_000) <= 105
    assert drawn(6000, 6000) == drawn(6000, 10) == 1000
