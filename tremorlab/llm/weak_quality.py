"""Quality classifier trained from heuristic labellers instead of labelled documents.

Each labeller looks at one property of a text and votes good, bad or nothing.
No labeller is trusted as it stands: expectation-maximisation over the counts of
vote patterns estimates how often each one is right, and so how likely a document
with given votes is good. These probabilities are the training target of a
linear scorer on hashed byte trigrams, which then judges every document,
also those on which the labellers are silent or disagree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlab.llm.textblocks import byte_table, lower_ascii, matches, mix, prefix_hashes, span_hashes, text_blocks, word_spans
from tremorlab.session import fresh_path

# Words that count as insults unless labelled texts speak against it, in lower case.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "crap", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "retard", "scum", "slut", "stupid", "trash", "vermin", "whore", "worthless",
)
_NON_SPACE = byte_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
_WORD = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_UPPER = byte_table((0x41, 0x5A))
_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_SYMBOL = byte_table((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_SHOUT = byte_table((0x21, 0x21))

# Each labeller: a measure per word or letter, good at or below the first bound, bad at or above the second.
LABELLERS = (("symbols", 0.05, 0.12), ("capitals", 0.10, 0.20), ("repeats", 0.04, 0.08), ("shouts", 0.01, 0.05), ("unlettered", 0.10, 0.25))
TRIGRAM_BITS = 16
# The scorer's weights: trigram bins, then one per labeller and vote, then the intercept.
FEATURES = (1 << TRIGRAM_BITS) + 3 * len(LABELLERS)
SAMPLE_DOCUMENTS = 6_000
LABELLED_DOCUMENTS = 20_000
# Bytes of a word's beginning that can mark it as toxic, beside the whole word.
TERM_BEGINNINGS = (5, 6, 7, 8, 9, 10)
# Toxic words among all words from which on a text is toxic; single ones in a long text don't condemn it.
TOXIC_SHARE = 1 / 400
# Texts are near-copies if all least shingles of one band agree: nearly sure at four fifths in common, rare below a third.
BANDS, BAND_SHINGLES = 8, 4


def _totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The labellers' measures for each document of a block."""
    starts, ends, words = word_spans(data, offsets, _NON_SPACE)
    bounds = np.concatenate([[0], np.cumsum(words)])
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][words > 0]] = False
    letters, size = _totals(matches(_LETTER, data), offsets), _totals(matches(_NON_SPACE, data), offsets)
    # Some neutral letters and words are added, so that one capital doesn't condemn a text of one word.
    each = words + 4
    return {
        "words": words, "symbols": _totals(matches(_SYMBOL, data), offsets) / each, "capitals": _totals(matches(_UPPER, data), offsets) / (letters + 20),
        "repeats": _totals(again, bounds) / each, "shouts": _totals(matches(_SHOUT, data), offsets) / each, "unlettered": (size - letters) / (size + 20),
    }


def insult_terms() -> np.ndarray:
    """Term hashes of the fixed insults as whole words."""
    data = np.frombuffer("".join(INSULTS).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in INSULTS])
    return ~span_hashes(prefix_hashes(data), ends - [len(w) for w in INSULTS], ends)


def votes(found: dict[str, np.ndarray]) -> np.ndarray:
    """Votes as one number per document, a base-3 digit per labeller: 0 silent, 1 bad, 2 good."""
    code = np.zeros(len(found["words"]), np.int64)
    for name, good, bad in LABELLERS:
        vote = np.where(found[name] >= bad, 1, np.where(found[name] <= good, 2, 0))
        code = code * 3 + vote
    return code


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    A text is good or has one leading defect, the kind that one of the labellers
    looks for. Returns the probability of "good" for each pattern, and the vote
    rates as [class, labeller, vote], class 0 being good. Labellers are independent
    within a class; at the start each one mostly finds its own defect.
    """
    n = len(LABELLERS)
    digits = np.stack([patterns // 3**k % 3 for k in range(n - 1, -1, -1)], axis=1)
    rates = np.tile(np.array([0.1, 0.001, 0.899]), (n + 1, n, 1))
    rates[1:] = [0.2, 0.2, 0.6]
    rates[np.arange(1, n + 1), np.arange(n)] = [0.1, 0.85, 0.05]
    shares = np.array([0.8] + [0.2 / n] * n)
    for _ in range(rounds):
        odds = np.log(rates[:, np.arange(n), digits]).sum(axis=2) + np.log(shares)[:, None]
        chance = np.exp(odds - odds.max(axis=0))
        chance /= chance.sum(axis=0)
        weight = chance * counts
        for vote in range(3):
            rates[:, :, vote] = (weight @ (digits == vote) + 0.01) / (weight.sum(axis=1, keepdims=True) + 0.03)
        shares = (weight.sum(axis=1) + 1e-3) / (counts.sum() + 1e-3 * (n + 1))
    return chance[0], rates


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed bin of the trigram that starts at each byte but the last two."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)


def _vote_bins(code: np.ndarray) -> np.ndarray:
    """The feature of each labeller's vote, one row per document."""
    n = len(LABELLERS)
    return (1 << TRIGRAM_BITS) + 3 * np.arange(n) + code[:, None] // 3 ** np.arange(n - 1, -1, -1) % 3


def score(data: np.ndarray, offsets: np.ndarray, code: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log odds of a good text: mean trigram weight, the weights of its votes, and the intercept."""
    base = weights[_vote_bins(code)].mean(axis=1) + weights[-1]
    if len(data) < 3:
        return base
    sums = np.concatenate([[0.0], np.cumsum(weights[_trigrams(data)])])
    last = np.maximum(np.minimum(offsets[1:] - 2, len(sums) - 1), offsets[:-1].clip(max=len(sums) - 1))
    first = offsets[:-1].clip(max=len(sums) - 1)
    return (sums[last] - sums[first]) / np.maximum(last - first, 1) + base


def fit(bins: list[np.ndarray], counts: list[np.ndarray], code: np.ndarray, target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression on trigram shares and votes; both classes weigh the same."""
    parts = []  # small parts keep the memory for one round low
    for start in range(0, len(bins), 256):
        part = range(start, min(start + 256, len(bins)))
        votes_cast = _vote_bins(code[start : part.stop])
        document = np.concatenate([np.repeat(np.arange(len(part)), [len(bins[i]) for i in part]), np.repeat(np.arange(len(part)), len(LABELLERS))])
        shares = [counts[i] / max(counts[i].sum(), 1) for i in part]
        parts.append((part, document.astype(np.int16), np.concatenate([*(bins[i].astype(np.int32) for i in part), votes_cast.ravel().astype(np.int32)]),
                      np.concatenate([*shares, np.full(votes_cast.size, 1 / len(LABELLERS))]).astype(np.float32)))
    balance = np.where(target >= 0.5, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3)) / len(target)
    spread = sum(np.bincount(columns, shares * shares, FEATURES) for _, _, columns, shares in parts) / len(target)
    pace = 1 / (spread + 1e-9)  # rare trigrams learn as fast as frequent ones, up to a point
    pace = np.minimum(pace, np.median(pace[spread > 0]) * 4) * 0.002
    pace[1 << TRIGRAM_BITS :] = 10.0
    weights, momentum, intercept = np.zeros(FEATURES), np.zeros(FEATURES), 0.0
    for _ in range(rounds):
        slope, shift = np.zeros(FEATURES), 0.0
        for part, document, columns, shares in parts:
            margin = np.bincount(document, weights[columns] * shares, len(part)) + intercept
            error = (target[part.start : part.stop] - 1 / (1 + np.exp(-np.clip(margin, -50, 50)))) * balance[part.start : part.stop]
            slope += np.bincount(columns, error[document] * shares, FEATURES)
            shift += error.sum()
        momentum = 0.9 * momentum + slope * pace
        weights += momentum
        intercept += shift
    return np.append(weights, intercept)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Fit the scorer: labellers vote on all documents, the scorer learns from about ``sample`` of them.

    The sample is drawn by a hash of the id. Without documents all weights are 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count_votes(batches):
        total = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                total += np.bincount(votes(measures(data, offsets)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["votes", "n"])

    counted = rows.select("text").mapInArrow(count_votes, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()  # at most 3 ** labellers rows
    if not counted:
        return np.zeros(FEATURES + 1)
    patterns, counts = (np.array([r[c] for r in counted]) for c in ("votes", "n"))
    chance = np.full(3 ** len(LABELLERS), 0.5)
    chance[patterns] = estimate(patterns, counts)[0]

    def examples(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                code = votes(measures(data, offsets))
                out = []
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    if end - start >= 3:
                        found, n = np.unique(_trigrams(data[start:end]), return_counts=True)
                        out.append((int(code[i]), found.astype("<u2").tobytes(), n.astype("<u4").tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["votes", "bins", "n"])

    drawn = rows.where(in_sample(F.xxhash64("id"), sample, int(counts.sum())))
    rows = drawn.mapInArrow(examples, "votes long, bins binary, n binary").collect()  # bounded by ``sample``
    if not rows and counts.sum() > sample:
        raise RuntimeError("no document was drawn to train on; are the ids distinct?")
    if not rows:
        return np.zeros(FEATURES + 1)
    code = np.array([r["votes"] for r in rows])
    return fit([np.frombuffer(r["bins"], "<u2") for r in rows], [np.frombuffer(r["n"], "<u4") for r in rows], code, chance[code])


def in_sample(key: Column, wanted: int, total: int) -> Column:
    """Whether a row is among about ``wanted`` of ``total``, by its 64-bit hash; always, if there are no more than wanted."""
    bound = (1 << 63) - 1 if total <= wanted else (wanted << 63) // total
    return F.shiftrightunsigned(key, 1) <= bound


def _term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its longer beginnings, in lower case, the number of the word of each, and the words' documents.

    The hash of a whole word is inverted, so that it differs from that of an equal beginning.
    """
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, offsets, _WORD)
    sums, word = prefix_hashes(data), np.arange(len(starts))
    hashes, of_word = [~span_hashes(sums, starts, ends)], [word]
    for length in TERM_BEGINNINGS:
        longer = ends - starts > length
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + length))
        of_word.append(word[longer])
    return np.concatenate(hashes), np.concatenate(of_word), np.repeat(np.arange(len(words)), words)


def _shingle_bands(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per document with a hash for each band of its least three-word shingles."""
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, offsets, _WORD)
    hashes, document = span_hashes(prefix_hashes(data), starts, ends), np.repeat(np.arange(len(words)), words)
    shingles = hashes.copy()
    for step in (1, 2):
        shingles[:-step] = mix(shingles[:-step]) + np.where(document[step:] == document[:-step], hashes[step:], np.uint64(0))
    bands = np.zeros((len(words), BANDS), np.uint64)
    filled = words > 0
    if filled.any():
        first = (np.cumsum(words) - words)[filled]
        for k in range(BANDS * BAND_SHINGLES):
            shingles = mix(shingles + np.uint64(k + 1))
            bands[filled, k % BANDS] = mix(bands[filled, k % BANDS] + np.minimum.reduceat(shingles, first))
    return bands


def _near_copies(bands: np.ndarray) -> np.ndarray:
    """For each row the first row that it is linked to, directly or over others, by an equal value in one column."""
    columns = [np.unique(column, return_inverse=True)[1] for column in bands.T]
    group, before = np.arange(len(bands)), None
    while before is None or (group != before).any():
        before = group
        for column in columns:
            least = np.full(len(bands), len(bands))
            np.minimum.at(least, column, group)
            group = least[column]
    return group


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` of about ``sample`` different labelled texts, one of each group of near-copies with the same label.

    However often a text was copied, it is one piece of evidence. Equal texts with different labels get the more frequent one.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    distinct = rows.select("id", "key").join(labels, "id").groupBy("key").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    path = fresh_path(spark, "labelled-keys")
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    drawn = distinct.where(in_sample(F.col("key"), sample, distinct.count()))
    path = fresh_path(spark, "labelled-texts")
    rows.join(F.broadcast(drawn), "key").select("key", "label", "text").dropDuplicates(["key"]).write.parquet(path)  # bounded by ``sample``
    texts = spark.read.parquet(path)

    def sketch(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                part, bands = batch.slice(row, len(offsets) - 1), _shingle_bands(data, offsets)
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), pa.array([b.tobytes() for b in bands], pa.binary())], names=["key", "label", "bands"])

    found = texts.mapInArrow(sketch, "key long, label int, bands binary").orderBy("key").toArrow()  # bounded by ``sample``
    keys, label = found["key"].to_numpy(), found["label"].to_numpy()
    bands = np.frombuffer(b"".join(found["bands"].to_pylist()), np.uint64).reshape(-1, BANDS)
    first = np.unique(_near_copies(mix(bands + label[:, None].astype(np.uint64))))
    kept = spark.createDataFrame(pa.table({"key": pa.array(keys[first], pa.int64())}))
    return texts.join(F.broadcast(kept), "key").select("text", "label")


def learn_toxic_terms(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = LABELLED_DOCUMENTS) -> np.ndarray:
    """Hashes of the words and word beginnings that labelled toxic documents use and others don't.

    About ``sample`` different labelled texts are read, near-copies once. A term counts if
    enough toxic texts have it (5 and one in 200) and at most a twentieth as many others.
    The fixed insults need no such number of toxic texts, but the others count against them too.
    """
    rows = labelled_texts(docs, labels, id_col, text_col, label_col, sample)

    def counted(keep=None):
        def count(batches):
            found, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for batch in batches:
                for _, data, offsets in text_blocks(batch.column("text")):
                    terms, of_word, documents = _term_hashes(data, offsets)
                    documents = documents[of_word]
                    if keep is not None:
                        inside = np.isin(terms, keep)
                        terms, documents = terms[inside], documents[inside]
                    order = np.lexsort((documents, terms))
                    terms, documents = terms[order], documents[order]
                    first = np.ones(len(terms), bool)
                    first[1:] = (terms[1:] != terms[:-1]) | (documents[1:] != documents[:-1])
                    terms, n = np.unique(terms[first], return_counts=True)
                    found.append(terms)
                    times.append(n)
            terms, at = np.unique(np.concatenate(found), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(at, np.concatenate(times), len(terms)).astype(np.int64))], names=["term", "n"])

        return count

    least = 5 + rows.where("label = 1").count() // 200
    insults = insult_terms()
    enough = (F.col("n") >= least) | F.col("term").isin(insults.view(np.int64).tolist())
    toxic = rows.where("label = 1").select("text").mapInArrow(counted(), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).where(enough)
    toxic = {r["term"]: r["n"] for r in toxic.collect()}  # bounded by ``sample``
    terms = np.union1d(np.array(list(toxic), np.int64).view(np.uint64), insults)
    others = rows.where("label = 0").select("text").mapInArrow(counted(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    others = {r["term"]: r["n"] for r in others.collect()}
    return terms[[toxic.get(t, 0) >= 20 * others.get(t, 0) for t in terms.view(np.int64).tolist()]]


def judge(docs: DataFrame, weights: np.ndarray, toxic_terms: np.ndarray | None = None, text_col: str = "text") -> DataFrame:
    """Add ``quality`` (probability of a good text), ``toxic`` (at least TOXIC_SHARE of its words are toxic terms) and ``keep``.

    Without ``toxic_terms`` the fixed insults serve as such.
    All columns of ``docs`` stay, but one with an added name is replaced. A text without words has quality 0.
    """
    docs = docs.drop("quality", "toxic", "keep")
    columns = docs.columns
    terms = insult_terms() if toxic_terms is None else toxic_terms
    shared = docs.sparkSession.sparkContext.broadcast((weights, terms))  # sizes set by FEATURES and the labelled sample

    def judge_texts(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(text_col)):
                found = measures(data, offsets)
                quality = np.where(found["words"] > 0, 1 / (1 + np.exp(-np.clip(score(data, offsets, votes(found), shared.value[0]), -50, 50))), 0.0)
                hashes, of_word, documents = _term_hashes(data, offsets)
                hits = np.bincount(documents[np.unique(of_word[np.isin(hashes, shared.value[1])])], minlength=len(quality))
                toxic = (hits > 0) & (hits >= TOXIC_SHARE * np.bincount(documents, minlength=len(quality)))
                part = batch.slice(row, len(quality))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(quality), pa.array(toxic), pa.array((quality >= 0.5) & ~toxic)],
                                                 names=[*columns, "quality", "toxic", "keep"])

    from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

    added = [StructField("quality", DoubleType()), StructField("toxic", BooleanType()), StructField("keep", BooleanType())]
    return docs.mapInArrow(judge_texts, StructType(docs.schema.fields + added))
