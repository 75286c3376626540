"""Order MinHash fingerprints of texts, in built-in Spark functions only.

A text's k-mers are its pairs of neighbouring words. The k-th occurrence of a
k-mer counts as an element of its own, so repetition matters. The elements
with the smallest hashes are kept; each of them and the next in hash order form
a tuple, in the order in which they stand in the text, and the tuples' hashes are
the fingerprint. Two texts share a tuple only if they share both k-mers in the
same order, so the likeness follows edit distance and not just vocabulary.

Hashes are packed into longs: 40 bits of hash above 24 bits of word position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TUPLES = 64
_POSITION = (1 << 24) - 1


def _packed(value: Column, position: Column) -> Column:
    return value.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position.bitwiseAND(F.lit(_POSITION)))


def _key(packed: Column) -> Column:
    return F.shiftright(packed, 24)


def with_fingerprint(docs: DataFrame, text_col: str, name: str, tuples: int = TUPLES) -> DataFrame:
    """Add the fingerprint of ``text_col`` as an array of up to ``tuples`` integers.

    Equal texts have equal fingerprints. A null text counts as empty; an empty
    text has one tuple. All columns stay, but one called ``name`` is replaced.
    """
    # Each step is a column used twice by the next, so Spark computes it once per row.
    words, ordered, least = f"_{name}_words", f"_{name}_ordered", f"_{name}_least"

    def numbered(x: Column, i: Column) -> Column:
        same = lambda back: F.coalesce(_key(F.get(ordered, i - back)) == _key(x), F.lit(False))
        # Equal k-mers are neighbours here, so halving steps find how many come before.
        steps = F.array(*[F.lit(1 << b) for b in range(23, -1, -1)])
        earlier = F.aggregate(steps, F.lit(0), lambda done, step: F.when(same(done + step), done + step).otherwise(done))
        occurrence = F.when(same(F.lit(1)), earlier).otherwise(F.lit(0))
        return _packed(F.xxhash64(_key(x), occurrence), x)

    def in_text_order(x: Column, i: Column) -> Column:
        y = F.coalesce(F.get(least, i + 1), F.get(least, F.lit(0)))
        at = lambda packed: packed.bitwiseAND(F.lit(_POSITION))
        return F.when(at(x) <= at(y), F.hash(_key(x), _key(y))).otherwise(F.hash(_key(y), _key(x)))

    return (
        docs.withColumn(words, F.split(F.coalesce(text_col, F.lit("")), " "))
        .withColumn(ordered, F.sort_array(F.transform(words, lambda w, i: _packed(F.xxhash64(w, F.get(words, i + 1)), i.cast("long")))))
        .withColumn(least, F.slice(F.sort_array(F.transform(ordered, numbered)), 1, tuples + 1))
        .withColumn(name, F.transform(F.slice(least, 1, tuples), in_text_order))
        .drop(words, ordered, least)
    )


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text, eight digits a tuple."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprints from 0 to 1: the share of common tuples, rooted as each holds two k-mers."""
    common = F.size(F.array_intersect(a, b))
    return F.sqrt(common / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b))))
