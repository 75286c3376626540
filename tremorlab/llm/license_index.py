"""Licences named or quoted in texts, found through a positional index of licence wording.

The index holds the postings (phrase or notice, position) of every word that
the known licence wordings use, and how many documents of the corpus have the word.
In a text, the rarest of these words that it has are looked up first. Each of
their places proposes a start for the wording, and the other words' places are
intersected with it by their distance from that start. Short phrases must match
word for word. Longer notices may have small changes, but their key phrases
must stand in them unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.llm.phrase_index import hashed_words

# Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """The opening words of a licence notice, and the phrases that it must hold unchanged."""

    label: str
    text: str
    keys: tuple[str, ...]


# Notices as the licences themselves recommend them.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("for any purpose with or without fee",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
           ("source and binary forms", "with or without modification")),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
           ("apache license version 2",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2",)),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
           ("free software", "gnu general public license")),
    Notice("gpl", "licensed under the GNU General Public License, version", ("gnu general public license",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("attribution sharealike",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("attribution noncommercial",)),
)

# A notice's words may stand so many places from where they belong.
SLACK = 3
# Rare words per text and notice whose places are looked up.
SEEDS = 3
# Proposed starts examined at once.
CANDIDATES = 20_000


class _Index:
    """Licence wording as numbers of a small vocabulary, and each word's weight (its inverse document frequency)."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[Notice]):
        texts = [*phrases, *(n.text for n in notices), *(k for n in notices for k in n.keys)]
        hashes = {text: _word_hashes(text) for text in texts}
        if any(not len(words) for words in hashes.values()):
            raise ValueError("licence wording needs at least one word")
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes.values()]))
        numbered = lambda text: np.searchsorted(self.vocabulary, hashes[text])
        self.phrases = [(label, numbered(text)) for text, label in phrases.items()]
        self.notices = [(n.label, numbered(n.text), [numbered(k) for k in n.keys]) for n in notices]
        self.weights = np.ones(len(self.vocabulary))


def _word_hashes(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(words for _, words, _ in hashed_words(pa.array([text])))])


class _Texts:
    """The places of licence words in a block of texts, by word."""

    def __init__(self, index: _Index, words: np.ndarray, counts: np.ndarray):
        slot = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
        self.numbers = np.where(index.vocabulary[slot] == words, slot, -1)
        self.document = np.repeat(np.arange(len(counts)), counts)
        self.ends = np.cumsum(counts)
        self.begins = self.ends - counts
        places = np.flatnonzero(self.numbers >= 0)
        self.places = places[np.argsort(self.numbers[places], kind="stable")]
        self.first = np.searchsorted(self.numbers[self.places], np.arange(len(index.vocabulary) + 1))
        self.has = np.zeros((len(counts), len(index.vocabulary)), bool)
        self.has[self.document[places], self.numbers[places]] = True

    def of(self, word: int) -> np.ndarray:
        return self.places[self.first[word] : self.first[word + 1]]

    def phrase_starts(self, phrase: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every place where the words stand one after another in one text."""
        rarest_first = np.argsort(-weights[phrase], kind="stable")
        start = self.of(phrase[rarest_first[0]]) - rarest_first[0]
        start = start[(start >= 0) & (start + len(phrase) <= len(self.numbers))]
        for at in rarest_first[1:]:
            start = start[self.numbers[start + at] == phrase[at]]
        return start[self.document[start] == self.document[start + len(phrase) - 1]]

    def notice_starts(self, notice: np.ndarray, keys: list[np.ndarray], weights: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts with the notice, its start there, and the weighted share of its words in place; the best start per text."""
        distinct = np.unique(notice)
        distinct = distinct[np.argsort(-weights[distinct], kind="stable")]
        has = self.has[:, distinct]
        frequency = np.bincount(notice, minlength=len(weights))[distinct]
        able = has @ (weights[distinct] * frequency) >= share * weights[notice].sum()
        able &= self.has[:, np.unique(np.concatenate(keys))].all(axis=1)
        seeds = has & (np.cumsum(has, axis=1) <= SEEDS) & able[:, None]
        starts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for column in np.flatnonzero(seeds.any(axis=0)):
            places = self.of(distinct[column])
            places = places[seeds[self.document[places], column]]
            for at in np.flatnonzero(notice == distinct[column]):
                starts.append(places - at)
                owners.append(self.document[places])
        pairs = np.unique(np.stack([np.concatenate(owners), np.concatenate(starts)]), axis=1)
        key_places = [self.phrase_starts(key, weights) for key in keys]
        found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
        for part in range(0, pairs.shape[1], CANDIDATES):
            owner, start = pairs[:, part : part + CANDIDATES]
            in_place = np.zeros((len(start), len(notice)), bool)
            for shift in range(-SLACK, SLACK + 1):
                at = start[:, None] + np.arange(len(notice)) + shift
                inside = (at >= self.begins[owner, None]) & (at < self.ends[owner, None])
                in_place |= inside & (self.numbers[np.where(inside, at, 0)] == notice)
            part_share = (in_place @ weights[notice]) / weights[notice].sum()
            keep = part_share >= share
            for key, places in zip(keys, key_places):
                low = np.searchsorted(places, np.maximum(start - SLACK, self.begins[owner]))
                keep &= low < np.searchsorted(places, np.minimum(start + len(notice) + SLACK, self.ends[owner]) - len(key), "right")
            found.append([owner[keep], start[keep], part_share[keep]])
        owner, start, part_share = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, -part_share, owner))
        best = order[np.diff(owner[order], prepend=-1) != 0]
        return owner[best], np.maximum(start[best] - self.begins[owner[best]], 0), np.minimum(part_share[best], 1.0)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  share: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Words are runs of digits, letters and characters above U+007F; A to Z count
    as lower case. Returns one row per document: ``id``, ``n_words``, ``phrases``
    (label and start, in words from 0, of every place of a phrase, by start) and
    ``notices`` (label, start and share, for each notice with at least
    ``share`` of its weight in place). Null and empty texts have no words and no
    finds. Repeated rows and null ids are kept, each with its own result; other
    columns are not read. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = _Index(phrases, notices)

    def count_documents(batches):
        total, n = np.zeros(len(index.vocabulary), np.int64), 0
        for batch in batches:
            for _, words, counts in hashed_words(batch.column("text")):
                total += _Texts(index, words, counts).has.sum(axis=0)
                n += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total)), pa.int32()), pa.array(np.append(n, total))], names=["word", "n"])

    # At most one row per word of the licence wordings, and one for the number of documents.
    frequencies = dict(docs.select("text").mapInArrow(count_documents, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    documents = frequencies.get(-1, 0)
    index.weights = np.log((documents + 2) / (np.array([frequencies.get(w, 0) for w in range(len(index.vocabulary))]) + 1))

    def scan(batches):
        for batch in batches:
            for row, words, counts in hashed_words(batch.column("text")):
                texts = _Texts(index, words, counts)
                places = [(label, texts.phrase_starts(phrase, index.weights)) for label, phrase in index.phrases]
                places = [(np.full(len(at), label, object), texts.document[at], at - texts.begins[texts.document[at]]) for label, at in places]
                quoted = [(label, *texts.notice_starts(notice, keys, index.weights, share)) for label, notice, keys in index.notices]
                quoted = [(np.full(len(owner), label, object), owner, at, part) for label, owner, at, part in quoted]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(counts)), pa.array(counts, pa.int64()), _lists(places, len(counts), ("label", "start")), _lists(quoted, len(counts), ("label", "start", "share"))],
                    names=["id", "n_words", "phrases", "notices"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {id_type}, n_words long, phrases array<struct<label:string,start:long>>, notices array<struct<label:string,start:long,share:double>>")


def _lists(found: list[tuple], documents: int, names: tuple[str, ...]) -> pa.Array:
    """One list per document of the finds (label, document, start, ...), by start."""
    kinds = {"label": pa.string(), "start": pa.int64(), "share": pa.float64()}
    none = (np.zeros(0, object), *[np.zeros(0, np.int64)] * len(names))
    label, owner, *rest = map(np.concatenate, zip(none, *found))
    order = np.lexsort((rest[0], owner))
    values = [pa.array(column[order], kinds[name]) for name, column in zip(names, (label, *rest))]
    offsets = np.searchsorted(owner[order], np.arange(documents + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, names=list(names)))
