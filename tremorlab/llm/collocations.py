"""Collocations: phrases whose words stand together far more often than by chance.

Phrases of all lengths are counted in the same scans. The texts are dealt into
shards that are scanned in turn, over and over. Single words are counted from
the first shard on. As soon as both parts of a longer phrase (all but its last
word, and all but its first) have reached the threshold in the shards seen so far,
the phrase is counted too, from the next shard on and for one full cycle,
so it meets every text exactly once. Parts that stay below the threshold keep
longer phrases from being counted at all. The scans end when no phrase is unfinished.

The step from which longer phrases may be built on a phrase stands in a table of
fixed size, at places given by the phrase's hash. Phrases that share places can
start a needless count, but never change one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.llm.storage import discard
from tremorlab.llm.textblocks import byte_table, lower_ascii, matches, mix, prefix_hashes, span_hashes, text_blocks, word_spans
from tremorlab.session import fresh_path

# A piece of text ends at . , ; : ! ? and at line ends (U+000A to U+000D); words in it are separated by space and tab.
_ENDS = byte_table(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_WORD = bytes(b not in b" \t" and not _ENDS[b] for b in range(256))

SHARDS = 4
# Places of the table of steps (a power of two up to 2**32), and the step that stands for never.
SLOTS = 1 << 24
NEVER = 255
# Different phrases that a task gathers before it passes them on, and places of its memory of phrases already spelled.
GATHERED = 500_000
SPELLED = 1 << 18
# Phrases are spelled from one in so many texts first, then from more for those not met yet, and at last from all.
SPELLED_FROM = (64, 8, 1)

_COUNTS = "key long, length int, start int, n long"


def _steps(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The step from which each phrase may be built on."""
    return np.maximum(*(table[slots] for slots in _slots(keys, len(table))))


def _slots(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys & np.uint64(size - 1)).astype(np.int64), ((keys >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)


@dataclass
class _Block:
    """The words of a block of texts. A phrase's key is a hash of its language and its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    language: np.ndarray
    row: int

    def phrases(self, table: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: first words, keys, steps from which the phrases count, and steps from which they may be built on.

        The phrase of no words stands before every word, so its count is the number of words.
        """
        at = np.arange(len(self.starts))
        none = np.zeros(len(at), np.uint8)
        yield 0, at, self.language[self.text], none, none
        words = keys = mix(span_hashes(prefix_hashes(self.data), self.starts, self.ends) + self.language[self.text])
        steps = _steps(table, keys)
        yield 1, at, keys, none, steps
        for length in range(2, longest + 1):
            reached = steps != NEVER
            at = np.flatnonzero(reached[:-1] & reached[1:])
            at = at[at + length <= len(words)]
            at = at[self.piece[at] == self.piece[at + length - 1]]
            start = np.maximum(steps[at], steps[at + 1])
            longer, steps = np.zeros_like(keys), np.full(len(keys), NEVER, np.uint8)
            longer[at] = mix(keys[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + length - 1])
            keys = longer
            # Shared places may name a step at which the phrase itself was not counted yet.
            steps[at] = np.maximum(_steps(table, keys[at]), start)
            yield length, at, keys[at], start, steps[at]

    def spell(self, first: int, length: int) -> str:
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first : first + length], self.ends[first : first + length])).decode()


def _blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
    languages = mix(batch.column("lang_key").to_numpy().view(np.uint64))
    for row, data, offsets in text_blocks(batch.column("text")):
        data = lower_ascii(data)
        starts, ends, counts = word_spans(data, offsets, _WORD)
        text = np.repeat(np.arange(len(counts)), counts)
        yield _Block(data, starts, ends, np.cumsum(matches(_ENDS, data))[starts] + text, text, languages[row : row + len(counts)], row)


def _sum_by_key(keys: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
    return keys[first], kinds[order][first], np.add.reduceat(counts[order], first) if len(first) else counts


def _scan(step: int, shared_table, longest: int, cycle: int):
    """Count, in one shard, the phrases that are in their full cycle at this step."""

    def passed_on(gathered):
        keys, kinds, counts = _sum_by_key(*map(np.concatenate, zip(*gathered)))
        columns = keys.view(np.int64), (kinds >> 8).astype(np.int32), (kinds & 255).astype(np.int32), counts
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "length", "start", "n"])

    def scan(batches):
        gathered, size = [], 0
        for batch in batches:
            for block in _blocks(batch):
                for length, _, keys, start, _ in block.phrases(shared_table.value, longest):
                    now = (start <= step) & (step < start.astype(np.int64) + cycle)
                    found = _sum_by_key(keys[now], start[now].astype(np.int64) | (length << 8), np.ones(int(now.sum()), np.int64))
                    gathered.append(found)
                    size += len(found[0])
                if size > GATHERED:
                    yield passed_on(gathered)
                    gathered, size = [], 0
        if size:
            yield passed_on(gathered)

    return scan


def _spell(shared_tables, longest: int):
    """Give the language and words of the wanted phrases, each about once per task."""

    def spell(batches):
        table, wanted = shared_tables.value
        known = np.zeros(SPELLED, np.uint64)
        for batch in batches:
            for block in _blocks(batch):
                out = []
                for length, at, keys, _, _ in block.phrases(table, longest):
                    asked = _steps(wanted, keys) != NEVER
                    keys, first = np.unique(keys[asked], return_index=True)
                    at = at[asked][first]
                    place = (keys >> np.uint64(7)).astype(np.int64) % SPELLED
                    new = known[place] != keys
                    known[place] = keys
                    out += [(key, block.row + int(block.text[i]), length, block.spell(i, length)) for key, i in zip(keys[new].view(np.int64).tolist(), at[new].tolist())]
                if out:
                    key, row, length, phrase = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), batch.column("lang").take(pa.array(row)), pa.array(length, pa.int32()), pa.array(phrase, pa.string())], names=["key", "lang", "length", "phrase"])

    return spell


def _spelled(texts: DataFrame, counts: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """The counted phrases (key, n) with their language and words."""
    spark = texts.sparkSession
    root = fresh_path(spark, "spelled-phrases")
    schema = "key long, lang string, length int, phrase string, n long"
    missing = counts
    for number, share in enumerate(SPELLED_FROM):
        wanted = np.full(SLOTS, NEVER, np.uint8)
        wanted[_places(missing)] = 0
        shared = spark.sparkContext.broadcast((table, wanted))
        some = texts if share == 1 else texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).hint("rebalance")
        found = some.mapInArrow(_spell(shared, longest), "key long, lang string, length int, phrase string")
        found = found.groupBy("key").agg(F.first("lang").alias("lang"), F.first("length").alias("length"), F.min("phrase").alias("phrase"))
        found.join(missing, "key").select("key", "lang", "length", "phrase", "n").write.parquet(f"{root}/part={number}")
        shared.destroy()
        missing = counts.join(spark.read.schema(schema).parquet(root).select("key"), "key", "left_anti")
    return spark.read.schema(schema).parquet(root)


def _places(phrases: DataFrame) -> np.ndarray:
    """The places of phrases in the table, of which there are at most as many as the table has."""
    low, high = F.col("key").bitwiseAND(SLOTS - 1), F.shiftrightunsigned("key", 32).bitwiseAND(SLOTS - 1)
    places = phrases.select(F.explode(F.array(low, high)).alias("place")).select(F.col("place").cast("int")).distinct()
    return places.toArrow().column("place").to_numpy()


def frequent_phrases(docs: DataFrame, threshold: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Count all phrases of up to ``longest`` words that occur ``threshold`` times or more in their language.

    Returns ``lang, length, phrase, n``. Occurrences may overlap. The row of length 0 has
    the language's number of words, if that reaches the threshold. See
    ``find_collocations`` for what a word is and for odd rows.
    """
    if threshold < 1 or not 1 <= longest * SHARDS < NEVER:
        raise ValueError("the threshold must be 1 or more, and the longest phrase between 1 and 63 words")
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int").alias("shard"))
    path = fresh_path(spark, "phrase-shards")
    docs.where("text != ''").write.partitionBy("shard").parquet(path)
    shards = spark.read.schema(docs.schema).parquet(path)

    table = np.full(SLOTS, NEVER, np.uint8)
    schema = f"{_COUNTS}, reached boolean, new boolean, finished boolean"
    root = fresh_path(spark, "phrase-counts")
    unfinished, step, last = None, 0, 0
    while step < last + SHARDS:
        shared = spark.sparkContext.broadcast(table)
        counts = shards.where(F.col("shard") == step % SHARDS).select("lang_key", "text").mapInArrow(_scan(step, shared, longest, SHARDS), _COUNTS)
        counts = counts.withColumn("reached", F.lit(False))
        if unfinished is not None:
            counts = counts.unionByName(unfinished.select(counts.columns))
        counts = counts.groupBy("key").agg(F.first("length").alias("length"), F.first("start").alias("start"), F.sum("n").alias("n"), F.max("reached").alias("before"))
        enough, finished = F.col("n") >= threshold, F.col("start") + SHARDS - 1 <= step
        counts = counts.where(enough | ~finished).select("key", "length", "start", "n", enough.alias("reached"), (enough & ~F.col("before")).alias("new"), finished.alias("finished"))
        counts.write.partitionBy("finished").parquet(f"{root}/step={step}")
        shared.destroy()
        if unfinished is not None:
            discard(f"{root}/step={step - 1}/finished=false")
        state = spark.read.schema(schema).parquet(f"{root}/step={step}")
        unfinished = state.where("not finished")
        step += 1
        slots = _places(state.where("new").where(F.col("length").between(1, longest - 1)))
        slots = slots[table[slots] == NEVER]
        if len(slots):
            table = table.copy()
            table[slots] = last = step
    counts = spark.read.schema(schema).parquet(root).where("finished").select("key", "n")
    return _spelled(shards.select("lang", "lang_key", "text"), counts, table, longest).select("lang", "length", "phrase", "n")


def find_collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, most: int = 2000, absorbed: int = 100,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rank each language's phrases of two words or more by how much they exceed chance.

    A phrase cut in two parts scores floor(1000 * a * n / (l * r)): a is its number of
    occurrences, l and r are those of the parts, and n is the language's number of words.
    The cut with the lowest score counts, on ties the one after the fewest words.
    Phrases with under ``threshold`` occurrences are left out, and so are those that stand
    inside a longer one with at least ``absorbed`` percent of their occurrences.

    Returns the first ``most`` of each language by score, then a (both descending), then phrase:
    ``lang, rank, phrase, a, l, r, n, score``. Texts are split at . , ; : ! ? and line ends, then
    at spaces and tabs; A to Z count as lower case. Null and empty texts have no words. A
    null language counts as ``und``. Repeated rows count each time; other columns are not read. An
    empty table gives an empty result.
    """
    path = fresh_path(docs.sparkSession, "frequent-phrases")
    frequent_phrases(docs, threshold, longest, text_col, lang_col).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words = F.split("phrase", " ", -1)
    joined = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    phrases = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), words.alias("words"))

    parts = phrases.where("length > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(joined(F.lit(1), F.col("length") - 1), joined(F.lit(2), F.col("length") - 1))).alias("phrase"))
    parts = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(parts, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))

    cuts = kept.select("lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    part = lambda phrase, n: counts.where("length > 0").select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    total = counts.where("length = 0").select("lang", "n")
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("score", F.call_function("div", whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)"), whole("l") * whole("r")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
