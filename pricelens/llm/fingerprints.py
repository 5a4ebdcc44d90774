"""Fingerprints of texts from closed syncmers.

A run of five units is kept when the smallest hash among its inner pairs of units stands
at its first or last pair.  That depends on the run alone, not on what surrounds it, so
a passage yields the same anchors wherever it stands.  Units are words and, in short
texts, also characters.  Where words are not told apart by spaces, characters stand for
words at any length.  The fingerprint keeps the anchors with the smallest hashes and
their positions: a fixed share of all anchors, and a minimum number for short texts, so
the sample grows with the text and two texts draw it alike.  Anchors that two texts share
are matched by position: those that stand in step make up their common passages.
All of it is plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchor values have 48 bits.  Those below the limit, one in eight, are always kept, and at least so many of each text.
VALUES = 1 << 48
LIMIT = VALUES >> 3
SAMPLE = 64
# Texts of up to so many characters also get anchors of characters.
SHORT_TEXT = 600
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts that put no spaces between words.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
# A piece without spaces of so many characters is no word.
_LONG_PIECE = 40


def with_anchors(df: DataFrame, units: str, name: str) -> DataFrame:
    """Add the column ``name``: the anchors of the list column ``units``, as (position, value) in text order.

    Lists of fewer than five units have none.
    """
    pairs = f"__pairs_{name}"
    rest = F.greatest(F.size(units) - 1, F.lit(0))
    df = df.withColumn(pairs, F.zip_with(F.slice(units, 1, rest), F.slice(units, 2, rest), lambda a, b: F.xxhash64(a, b)))

    def anchor(first: Column, k: Column) -> Column:
        second, third, last = (F.get(pairs, k + j) for j in (1, 2, 3))
        least = F.least(first, second, third, last)
        return F.when(last.isNotNull() & ((least == first) | (least == last)), F.struct(k.alias("position"), F.xxhash64(first, third, last).bitwiseAND(VALUES - 1).alias("value")))

    return df.withColumn(name, F.filter(F.transform(pairs, anchor), lambda a: a.isNotNull())).drop(pairs)


def _words(text: Column) -> Column:
    """The units of ``text`` at its spaces; unspaced scripts and long pieces give single characters."""
    parted = F.regexp_replace(text, f"(?<={_UNSPACED})(?=[^ ])|(?<=[^ ])(?={_UNSPACED})", " ")
    pieces = F.transform(F.split(parted, " "), lambda p: F.when(F.length(p) >= _LONG_PIECE, F.split(p, "")).otherwise(F.array(p)))
    return F.when(text.rlike(f"{_UNSPACED}|[^ ]{{{_LONG_PIECE}}}"), F.flatten(pieces)).otherwise(F.split(text, " "))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the text column ``name``: the fingerprint of the text column ``text``; NULL counts as empty.

    It reads ``words|characters|whole``: two lists of anchors, each as ``values/positions`` by
    rising value, and the hash of the whole text, by which texts too short for anchors, or
    without common ones, are still equal to themselves.  An anchor that a text repeats counts
    where it stands first.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, letters = f"__words_{name}", f"__letters_{name}"
    df = df.withColumn(words, _words(F.translate(whole, "\n\t\r", "   ")))
    df = df.withColumn(letters, F.when(F.length(whole) <= SHORT_TEXT, F.split(whole, "")).otherwise(F.expr("cast(array() as array<string>)")))
    for units in (words, letters):
        df = with_anchors(df, units, f"{units}_anchors")

    def sample(units: str) -> Column:
        anchors = F.array_sort(F.transform(f"{units}_anchors", lambda a: F.struct(a.value.alias("value"), a.position.alias("position"))))
        first = _let(anchors, lambda all_: F.filter(all_, lambda a, i: (i == 0) | (a.value != F.get(all_, i - 1).value)))
        kept = F.filter(first, lambda a, i: (i < SAMPLE) | (a.value < LIMIT))
        return _let(kept, lambda k: F.concat_ws("/", F.array_join(k.value.cast("array<string>"), " "), F.array_join(k.position.cast("array<string>"), " ")))

    made = F.concat_ws("|", sample(words), sample(letters), F.xxhash64(whole).cast("string"))
    return df.withColumn(name, made).drop(words, letters, f"{words}_anchors", f"{letters}_anchors")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchors(fingerprint: Column, part: int) -> Column:
    """The anchors of one part of a fingerprint, as (value, position) by rising value."""
    def numbers(k: int) -> Column:
        column = F.split_part(F.split_part(fingerprint, F.lit("|"), F.lit(part)), F.lit("/"), F.lit(k))
        return F.filter(F.split(column, " "), lambda v: v != "").cast("array<bigint>")

    return F.zip_with(numbers(1), numbers(2), lambda v, p: F.struct(v.alias("value"), p.alias("position")))


def _compared(a: Column, b: Column, part: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use(shared, n)``: anchors of both texts as (position, other), by position, and how many the two texts have together.

    Values are compared as far as both samples reach.
    """
    def reach(anchors: Column) -> Column:
        n = F.size(anchors)
        return F.when(n < SAMPLE, VALUES).otherwise(F.greatest(F.lit(LIMIT - 1), F.get(anchors, n - 1).value))

    def side(anchors: Column, k: int) -> Column:
        return F.transform(anchors, lambda x: F.struct(x.value.alias("value"), F.lit(k).alias("side"), x.position.alias("position")))

    def merged(pair: Column) -> Column:
        end = F.least(reach(pair.a), reach(pair.b))
        both = F.concat(side(pair.a, 0), side(pair.b, 1))
        return _let(end, lambda e: F.array_sort(F.filter(both, lambda x: x.value <= e)))

    def matched(both: Column) -> Column:
        pairs = F.transform(both, lambda x, i: F.when((i > 0) & (F.get(both, i - 1).value == x.value), F.struct(F.get(both, i - 1).position.alias("position"), x.position.alias("other"))))
        shared = F.array_sort(F.filter(pairs, lambda p: p.isNotNull()))
        return _let(shared, lambda s: use(s, F.size(both) - F.size(s)))

    pair = F.struct(_anchors(a, part).alias("a"), _anchors(b, part).alias("b"))
    return _let(_let(pair, merged), matched)


def _in_step(shared: Column, i: Column) -> Column:
    """Whether shared anchor ``i`` is about as far from the one before it in one text as in the other."""
    here, before = F.get(shared, i), F.get(shared, i - 1)
    step = here.position - before.position
    return F.coalesce(4 * F.abs(here.other - before.other - step) <= step, F.lit(False))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    It is the share of anchors that stand in both texts in step with a neighbour, by words or
    by characters, whichever is more.
    """
    def share(shared: Column, n: Column) -> Column:
        matched = F.filter(F.transform(shared, lambda _, i: _in_step(shared, i) | _in_step(shared, i + 1)), lambda m: m)
        return F.coalesce(F.try_divide(F.when(F.size(shared) == 1, 1).otherwise(F.size(matched)), n), F.lit(0.0))

    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(_compared(a, b, 1, share), _compared(a, b, 2, share)))


def longest_passage(a: Column, b: Column) -> Column:
    """The longest passage that two texts share, seen by their word anchors: (start, other_start, length) in words.

    Starts count from 0 in the first and the second text.  A passage reaches from its first
    sampled anchor to its last, so its ends may lie some words further out.  NULL if there is none.
    """
    def longest(shared: Column, _: Column) -> Column:
        none = F.struct(F.lit(0).alias("first"), F.lit(0).alias("i"), F.lit(0).alias("best_first"), F.lit(0).alias("length"))

        def step(run: Column, anchor: Column) -> Column:
            first = F.when(_in_step(shared, run.i), run["first"]).otherwise(run.i)
            length = (anchor.position - F.get(shared, first).position + 5).cast("int")
            better = length > run.length
            return F.struct(
                first.alias("first"), (run.i + 1).alias("i"),
                F.when(better, first).otherwise(run.best_first).alias("best_first"), F.when(better, length).otherwise(run.length).alias("length"),
            )

        def passage(run: Column) -> Column:
            at = F.get(shared, run.best_first)
            return F.when(run.length > 0, F.struct(at.position.alias("start"), at.other.alias("other_start"), run.length.alias("length")))

        return F.aggregate(shared, none, step, passage)

    return _compared(a, b, 1, longest)
