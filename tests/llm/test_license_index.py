"""Licence finds against a plain search of the words."""

import random
import re

from tremorlab.llm.jobs import license_labels
from tremorlab.llm.license_index import NOTICES, PHRASES, Notice, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text):
    words = words_of(text)
    found = [(start, label) for phrase, label in PHRASES.items() for start in range(len(words)) if words[start : start + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(3)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "BY", "nc", "word", "Ünder", ";", "\n"]
    texts = [None, "", " ,;\n", "under the MIT", "license, version 2", "CC-BY-NC 4.0", "under the mit license " * 3000]
    texts += [" ".join(draw.choices(parts, k=draw.choice([4, 40, 900]))) for _ in range(150)]
    texts += ["Released under the MIT License; Apache License, Version 2.0"] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, phrases string").repartition(5)
    got = {r["id"]: (r["n_words"], sorted((p["start"], p["label"]) for p in r["phrases"])) for r in scan_licenses(docs).collect()}
    assert got == {i: plain_search(t) for i, t, _ in rows}


def test_notices_may_change_a_little_but_keep_their_key_phrases(spark):
    mit = NOTICES[0].text
    changed = mit.replace("any person", "every single person").replace("documentation", "manual")
    texts = ["intro words " * 50 + mit + " outro" * 20, changed, mit.replace("free of charge", "for a fee"), " ".join(reversed(mit.split())), "software without restriction " * 400, "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: [(n["label"], n["start"], round(n["share"], 2)) for n in r["notices"]] for r in scan_licenses(docs).collect()}
    assert got[0] == [("mit", 100, 1.0)]
    assert [(label, start) for label, start, _ in got[1]] == [("mit", 0)] and 0.8 <= got[1][0][2] < 1
    assert got[2] == got[3] == got[4] == got[5] == []


def test_own_wording_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "All rights reserved by Example Works"), (2, "all rights")], "doc_id long, text string")
    own = Notice("closed", "all rights reserved", ("rights reserved",))
    got = {r["id"]: [n["label"] for n in r["notices"]] for r in scan_licenses(docs, {}, [own]).collect()}
    assert got == {1: ["closed"], 2: []}
    assert scan_licenses(docs.where("false")).collect() == []


def test_labels_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r for r in license_labels(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        n_words, found = plain_search(text)
        row = got[doc_id]
        assert (row["n_words"], row["n_base"]) == (n_words, len(found))
        assert (row["first_word"], row["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""} and 0 <= row["score"] <= 1
