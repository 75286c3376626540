"""Find personal data: fixed patterns, and a semi-Markov model for ways of writing that they miss.

The patterns find e-mail and IP addresses, card and phone numbers in their usual
forms. The model looks at runs of words with digits or "@". It scores whole
candidate segments of up to a few words for each kind, and a dynamic
programme picks the best cut of the run into segments and plain words, so
boundaries and kinds are chosen together. It is a conditional random field over
segmentations, trained on what the patterns find in a sample of the corpus and
on the same finds rewritten in forms that the patterns don't know.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST_SEGMENT = 5
SAMPLE_RUNS = 1_500
# Log odds over "plain words" that a segment of the model needs to be reported.
CONFIDENCE = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = re.compile(r"[0-9@]")
# Words with a digit or "@", one after another on a line; "name [at] host" counts as one word.
_WORD = r"(?:[^\s]+ [\[(]at[\])] [^\s]+|(?<!\S)[^\s0-9@]*[0-9@][^\s]*)"
_RUN = re.compile(rf"{_WORD}(?: {_WORD})*")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the patterns find: leftmost, not overlapping within a kind, in the order of KINDS and start."""
    if not _MARKS.search(text):
        return []
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 or p.lstrip("0")[3:] == "" for p in m.group().split(".")) and all(int(p) < 256 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


def _features(segment: str, words: int) -> list[str]:
    """What a whole segment looks like."""
    digits = _digits(segment)
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", segment))
    groups = [len(g) for g in re.findall("[0-9]+", segment)]
    found = [f"digits {min(len(digits), 20)}", f"words {words}", f"first {shape[:1]}", f"groups {'-'.join(map(str, groups[:5]))}"]
    if len(shape) <= 24:
        found.append(f"shape {shape}")
    if 16 <= len(digits) <= 19 and "a" not in shape:
        found.append(f"luhn {passes_luhn(digits)}")
    if len(groups) == 4 and max(groups) <= 3:
        found.append(f"octets {all(int(g) < 256 for g in re.findall('[0-9]+', segment))}")
    if re.search(r"@| [\[(]at[\])] ", segment):
        found.append(f"address {bool(re.fullmatch(r'[^\s@]+(?:@| [\[(]at[\])] )[^\s@]+(?:[.]| [\[(]dot[\])] )[A-Za-z]+', segment))}")
    if "a" in shape and digits:
        found.append("mixed")
    return found


class SpanModel:
    """Weights of (kind, feature); plain words have weight 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = defaultdict(float, weights or {})

    def segments(self, text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, list[str]]]:
        """Candidate segments as (first word, word after, start, end, features), without punctuation at the edges."""
        for i, (start, _) in enumerate(words):
            for j in range(i + 1, min(i + LONGEST_SEGMENT, len(words)) + 1):
                piece = text[start : words[j - 1][1]]
                left = len(piece) - len(piece.lstrip(".,;:!?\"'<>[]|=#$%&*"))
                piece = piece.strip(".,;:!?\"'<>[]|=#$%&*")
                if piece:
                    yield i, j, start + left, start + left + len(piece), _features(piece, j - i)

    def _scored(self, candidates):
        return [(i, j, kind, start, end, features, sum(self.weights[kind, f] for f in features) - 3.0)
                for i, j, start, end, features in candidates for kind in KINDS]

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The most likely cut of a run of words, as spans of the segments above the confidence limit."""
        ending = defaultdict(list)
        for i, j, kind, start, end, _, score in self._scored(self.segments(text, words)):
            if score > 0:
                ending[j].append((score, i, (kind, start, end)))
        scores, back = [0.0], [None]
        for j in range(1, len(words) + 1):
            score, choice = scores[j - 1], (j - 1, None)
            for gain, i, span in ending[j]:
                if scores[i] + gain > score:
                    score, choice = scores[i] + gain, (i, (gain, span))
            scores.append(score)
            back.append(choice)
        found, j = [], len(words)
        while j:
            j, chosen = back[j]
            if chosen and chosen[0] >= CONFIDENCE:
                found.append(chosen[1])
        return found[::-1]

    def learn(self, examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 12, pace: float = 0.5) -> None:
        """Gradient ascent on the likelihood of the true cuts; every cut of a run counts through forward and backward sums."""
        prepared = []
        for text, truth in examples:
            words = word_places(text)
            candidates = list(self.segments(text, words))
            true = {(kind, start, end) for kind, start, end in truth}
            prepared.append((len(words), candidates, true))
        for step in range(rounds):
            for n, candidates, true in prepared:
                scored = self._scored(candidates)
                forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                by_end, by_start = defaultdict(list), defaultdict(list)
                for i, j, kind, start, end, features, score in scored:
                    odds = math.exp(max(-30.0, min(30.0, score)))
                    by_end[j].append((i, odds))
                    by_start[i].append((j, odds))
                for j in range(1, n + 1):
                    forward[j] = forward[j - 1] + sum(forward[i] * odds for i, odds in by_end[j])
                for i in range(n - 1, -1, -1):
                    backward[i] = backward[i + 1] + sum(backward[j] * odds for j, odds in by_start[i])
                for i, j, kind, start, end, features, score in scored:
                    chance = forward[i] * math.exp(max(-30.0, min(30.0, score))) * backward[j] / forward[n]
                    error = ((kind, start, end) in true) - chance
                    if abs(error) > 1e-3:
                        for f in features:
                            self.weights[kind, f] += pace / (1 + step) ** 0.5 * error / len(features)


def word_places(text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int]]:
    """Words of a run; a bracketed "at" or "dot" is a word like any other."""
    return [m.span() for m in re.compile(r"\S+").finditer(text, start, len(text) if end is None else end)]


def rewritten(kind: str, value: str) -> list[str]:
    """Forms of a found value that the patterns miss."""
    if kind == "email":
        name, _, host = value.partition("@")
        return [f"{name} [at] {host}", f"{name} (at) {host}"]
    if kind == "phone":
        digits = _digits(value)[-10:]
        return [f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"{digits[:3]}.{digits[3:6]}.{digits[6:]}"] if len(digits) == 10 else []
    if kind == "card":
        digits = _digits(value)
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    return []


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_RUNS) -> SpanModel:
    """Train on about ``sample`` runs of the corpus, those with the smallest hashes; the patterns give the truth."""
    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    def runs(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                if _MARKS.search(text):
                    found += [m.group() for m in _RUN.finditer(text) if len(m.group()) < 400]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["run"])

    drawn = rows.mapInArrow(runs, "run string").distinct().orderBy(F.xxhash64("run"), "run").limit(sample).collect()
    examples = []
    for run in sorted(r["run"] for r in drawn):
        truth = pattern_spans(run)
        examples.append((run, truth))
        for kind, start, end in truth:
            examples += [(form, [(kind, 0, len(form))]) for form in rewritten(kind, run[start:end])]
    model = SpanModel()
    model.learn(examples)
    return model


def find_spans(text: str, model: SpanModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The patterns' spans, and those that the model adds beside them."""
    base = pattern_spans(text)
    if not _MARKS.search(text) and "at] " not in text and "at) " not in text:
        return base, []
    taken, added = sorted((start, end) for _, start, end in base), []
    for run in _RUN.finditer(text):
        inside = [(s, e) for s, e in taken if s < run.end() and e > run.start()] if taken else []
        # The patterns' spans cut the run; the model judges what lies between them.
        edge = run.start()
        for start, end in [*inside, (run.end(), run.end())]:
            if start - edge > 6:
                added += model.best(text, word_places(text, edge, start))
            edge = max(edge, end)
    return base, added


def detect(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``base`` (the patterns' spans) and ``spans`` (those and the model's), as arrays of (kind, start, end).

    Places count code points, ends are exclusive. Null text has no spans. All columns
    of ``docs`` stay, but one with an added name is replaced.
    """
    from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

    docs = docs.drop("base", "spans")
    columns = docs.columns
    weights = dict(model.weights)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    order = {k: i for i, k in enumerate(KINDS)}
    as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (order[x[0]], x[1], x[2]))]

    def find(batches):
        model = SpanModel(weights)
        for batch in batches:
            base, spans = [], []
            for text in batch.column(text_col):
                patterns, added = find_spans(text.as_py() or "", model)
                base.append(as_rows(patterns))
                spans.append(as_rows(patterns + added))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base, kind), pa.array(spans, kind)], names=[*columns, "base", "spans"])

    span = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
    return docs.mapInArrow(find, StructType([*docs.schema.fields, StructField("base", span), StructField("spans", span)]))


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each detected span by its kind in angle brackets; overlapping spans become one, of the first's kind."""
    merged = F.aggregate(
        F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, s: F.when(s["start"] < done["end"], F.struct(done["text"], F.greatest(done["end"], s["end"]).alias("end"))).otherwise(
            F.struct(F.concat(done["text"], F.substring(F.col(text_col), done["end"] + 1, s["start"] - done["end"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"), s["end"].alias("end"))),
        lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["end"] + 1, F.lit(2**31 - 1))))
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, merged).otherwise(F.col(text_col)))
