"""Collocations against counting every phrase of every length."""

import random
import re
from collections import Counter

import pytest

from tremorlab.llm import collocations
from tremorlab.llm.collocations import find_collocations, frequent_phrases
from tremorlab.llm.jobs import phrase_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def counted(rows, longest=5):
    """Occurrences of every phrase, and of all words, by language."""
    n, f = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return n, f


def ranked(rows, threshold=100, most=2000):
    n, f = counted(rows)
    frequent = {(lang, p): a for (lang, p), a in f.items() if len(p) > 1 and a >= threshold}
    inside = Counter()
    for (lang, p), a in frequent.items():
        for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
            inside[lang, part] = max(inside[lang, part], a)
    found = {}
    for (lang, p), a in frequent.items():
        if inside[lang, p] < a:
            score, _, left, right = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            found.setdefault(lang, []).append((" ".join(p), a, left, right, n[lang], score))
    order = lambda x: (-x[5], -x[1], x[0].encode())
    return {(lang, rank + 1, *x) for lang, xs in found.items() for rank, x in enumerate(sorted(xs, key=order)[:most])}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    words = [*"abcdefgh", "É", "ñu", "B", "x-y", "|"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?"]
    texts = ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.choice([1, 5, 80, 900]))) for _ in range(120)]
    texts += ["one two three four five six " * 40] * 3 + [None, "", " .\n", "alone", "é" * 9000]
    return [(t, draw.choice(["en", "en", "es", None, "und"])) for t in texts]


@pytest.mark.parametrize("slots, gathered", [(1 << 24, 2_000_000), (16, 50), (1 << 10, 50)])
def test_every_phrase_counted(spark, rows, monkeypatch, slots, gathered):
    # With few places in the table, phrases share them all the time; with some more, only some phrases do.
    monkeypatch.setattr(collocations, "SLOTS", slots)
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    monkeypatch.setattr(collocations, "SPELLED", slots)
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    n, f = counted(rows)
    got = {(r["lang"], r["phrase"], r["length"]): r["n"] for r in frequent_phrases(docs, 20).collect()}
    assert got == {**{(lang, " ".join(p), len(p)): a for (lang, p), a in f.items() if a >= 20}, **{(lang, "", 0): a for lang, a in n.items() if a >= 20}}


def test_ranking(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in find_collocations(docs, threshold=30, most=40).collect()]
    want = ranked(rows, 30, 40)
    assert len(got) == len(want) > 80 and set(got) == want


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ranking_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    got = [tuple(r) for r in phrase_collocations(spark, folder).collect()]
    want = ranked(rows)
    assert len(got) == len(want) and set(got) == want
