"""Spans that regular expressions find in a text, as expressions that Spark compiles.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind``, ``value``, and
``before`` and ``after``, the text just ahead of it and just behind it.  Patterns use possessive quantifiers where giving characters
back could not help, and start only where a run of their first character class starts (or the last
match ended), so long runs cost time in proportion to their length.

Adding to an array copies it, so spans are worked through in blocks: a text with very many of them takes
time in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Code points kept ahead of a span, back to the previous match at most.
BEFORE = 40
#: Code points kept behind a span, up to the next match at most.
AFTER = 20

#: Spans that are worked through at a time.
BLOCK = 64

SPAN = "struct<start:int,end:int,kind:string,value:string,before:string,after:string>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def cut(items: Column, size: int) -> Column:
    last = lambda a: F.floor(F.greatest(F.size(a) - 1, F.lit(0)) / size).cast("int")
    return let(items, lambda a: F.transform(F.sequence(F.lit(0), last(a)), lambda i: F.slice(a, i * size + 1, size)))


def in_blocks(items: Column) -> Column:
    """``items`` as an array of blocks; one empty block if there are none.

    A slice takes time for the whole array, so blocks are cut from larger ones.
    """
    return F.flatten(F.transform(cut(items, BLOCK * BLOCK), lambda part: cut(part, BLOCK)))


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """The number after each item that ``step`` makes of the item and the number after the one ahead of it."""
    last = lambda numbers: F.try_element_at(numbers, F.lit(-1))

    def block(done: Column, items: Column) -> Column:
        before = F.coalesce(last(last(done)), F.lit(start))
        add = lambda numbers, item: F.concat(numbers, F.array(step(last(numbers), item)))
        return F.concat(done, F.array(F.aggregate(items, F.array(before), add, lambda n: F.slice(n, 2, F.size(n) - 1))))

    return F.aggregate(in_blocks(items), F.array().cast("array<array<int>>"), block, F.flatten)


def run_start(chars: str) -> str:
    """Matches where a run of ``chars`` starts, and where the last match ended."""
    return rf"(?:\G|(?<!{chars}))"


def find(text: Column, kind: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(hits, F.split(text, pattern, -1), lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(BEFORE)).alias("before"),
        F.left(gap, F.lit(AFTER)).alias("head")))

    def spans(parts: Column) -> Column:
        ends = running(parts, 0, lambda at, p: at + p["gap"] + F.length(p["value"]))
        ahead = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), p["value"].alias("value"),
            p["before"].alias("before")))
        # The last part is the text behind the last match, and pairs with no value.
        matches = F.slice(ahead, 1, F.size(parts) - 1)
        return F.zip_with(matches, F.slice(parts, 2, F.size(parts) - 1), lambda s, p: s.withField("after", p["head"]))

    found = let(parts, spans)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Sorted by start, then by the place of their kind in ``kinds``."""
    places = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(places, s["kind"]).alias("place"),
                                                  s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def joined(spans: Column) -> Column:
    """The stretches that sorted ``spans`` cover: those that overlap are made one."""

    def stretches(spans: Column, ends: Column) -> Column:
        new = lambda i: F.get(spans, i)["start"] >= F.coalesce(F.get(ends, i - 1), F.lit(0))
        starts = F.filter(spans, lambda s, i: new(i))
        return F.zip_with(starts, F.filter(ends, lambda e, i: F.coalesce(new(i + 1), F.lit(True))), lambda s, end: F.struct(
            s["start"].alias("start"), end.alias("end")))

    far = lambda spans: running(spans, 0, lambda far, s: F.greatest(far, s["end"]))
    return let(spans, lambda spans: let(far(spans), lambda ends: stretches(spans, ends)))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by ``mask``."""

    def end_of(stretch: Column, otherwise: Column) -> Column:
        return F.coalesce(stretch["end"], otherwise)

    def pieces(blocks: Column) -> Column:
        # Finding a place in a text takes as long as the text ahead of it, so each block has its own part.
        def piece(block: Column, i: Column) -> Column:
            begin = end_of(F.try_element_at(F.get(blocks, i - 1), F.lit(-1)), F.lit(0))

            def filled(part: Column) -> Column:
                def one(s: Column, j: Column) -> Column:
                    at = end_of(F.get(block, j - 1), begin)
                    return F.concat(F.substring(part, at - begin + 1, s["start"] - at), F.lit(mask))

                return F.array_join(F.transform(block, one), "")

            return let(F.substring(text, begin + 1, F.element_at(block, -1)["end"] - begin), filled)

        rest = F.element_at(F.element_at(blocks, -1), -1)["end"]
        return F.concat(F.array_join(F.transform(blocks, piece), ""), F.substring(text, rest + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(in_blocks(joined(spans)), pieces)).otherwise(text)
