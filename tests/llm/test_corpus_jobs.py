"""Whole corpus jobs against plain Python over small tables built here."""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tremorlab.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Contacts made up for the test; the first card number passes the Luhn check, the second doesn't.
CONTACTS = ["mail jo.d+x@mail.example.org now", "at 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111.", "card 4111 1111 1111 1112.",
            "call +44 (20) 7946-0958!", "v1.2.3.4.5 a@b c@d.e"]


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(9)
    words = ["alpha", "Beta", "gamma", "É", "日本", "x9", "don't", "a_b"]
    say = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = {"10": say(25), "9": say(10), "2": "Beta gamma É", "short": "x9", "none": None, "dots": "...", "rare": "never said"}
    texts = [None, "", " \n", "x9", *[say(draw.choice([1, 8, 40, 200])) for _ in range(25)], *CONTACTS, "y" * 3000, "日本" * 900]
    texts += [say(15) + items["10"].upper() + say(5), say(3) + items["9"], items["10"][:60], texts[6], texts[6]]
    return {i * 3: t for i, t in enumerate(texts)}, items


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    docs, items = tables
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, id string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, f"https://example.org/{i}", t) for i, t in docs.items()], "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def library_ids(name, text):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return coder.encode(text or "", add_special_tokens=False).ids + [2]


def packed_crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_contamination(spark, folder, tables):
    docs, items = tables
    windows = {}
    for item, text in items.items():
        words = WORD.findall((text or "").translate(LOWER))
        windows[item] = [words[i:i + 10] for i in range(max(1, len(words) - 9))] if words else []
    for row in jobs.contamination(spark, folder).collect():
        words = WORD.findall((docs[row["doc_id"]] or "").translate(LOWER))
        hit, found = set(), set()
        for item, passages in windows.items():
            for passage in passages:
                for at in range(len(words) - len(passage) + 1):
                    if words[at:at + len(passage)] == passage:
                        hit.update(range(at, at + len(passage)))
                        found.add(item)
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(words), len(hit), len(found), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_token_files_hold_every_document_in_order(spark, folder, tables):
    start, expected = 0, []
    for doc, text in sorted(tables[0].items()):
        ids = library_ids("byte_bpe_50k.json", text)
        expected.append((doc, start, len(ids), packed_crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_file_contents(spark, folder).collect())) == expected


def test_packed_pieces_hold_every_id_once(spark, folder, tables):
    pieces = sorted(jobs.packed_pieces(spark, folder).collect(), key=lambda r: (r["doc_id"], r["start"]))
    ends, used = {}, {}
    for row in pieces:
        ids = library_ids("word_bpe_49k.json", tables[0][row["doc_id"]])
        assert row["start"] == ends.get(row["doc_id"], 0) and row["doc_tokens"] == len(ids)
        ends[row["doc_id"]] = row["start"] + row["length"]
        assert row["ids_crc32"] == packed_crc(ids[row["start"]:ends[row["doc_id"]]])
        used.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert ends == {doc: len(library_ids("word_bpe_49k.json", text)) for doc, text in tables[0].items()}
    for places in used.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096


def test_archives_hold_every_page(spark, folder, tables):
    first = {}
    for page, html in sorted(tables[0].items()):
        first.setdefault(html or "", page)
    rows = jobs.archive_contents(spark, folder).collect()
    assert len(rows) == len(tables[0])
    for row in rows:
        html = tables[0][row["page_id"]] or ""
        payload = html.encode()
        revisit = len(payload) >= 100 and first[html] != row["page_id"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_patterns(spark, folder, tables):
    digits = lambda found: re.sub("[^0-9]", "", found)
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda found: True),
        ("ip", r"[0-9]+(?:\.[0-9]+){3}", lambda found: all(int(part) <= 255 for part in found.split("."))),
        ("card", r"[0-9](?:[ -]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and passes_luhn(digits(found))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    ]
    seen = set()
    for row in jobs.personal_data_spans(spark, folder).collect():
        text = tables[0][row["doc_id"]] or ""
        spans = [(kind, m.start(), m.end()) for kind, pattern, valid in patterns for m in re.finditer(pattern, text) if valid(m[0])]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in patterns] == [sum(s[0] == kind for s in spans) for kind, *_ in patterns]
        assert set(listed) <= set(row["spans"].split(","))
        seen.update(kind for kind, *_ in spans)
    assert seen == {"email", "ip", "card", "phone"}
