"""Merkle trees over the sections, paragraphs and phrases of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# a phrase ends after a mark and the space behind it
PHRASE_END = r"(?<=[.!?,;:|*%$&#]\s)"
# a phrase of more characters is cut before words chosen by their own hash, one in so many, and
# after so many characters where none is chosen
LONG_PHRASE, CHOSEN_WORD, LONGEST_PIECE = 200, 16, 512
# a word ends after white space, after any character of scripts that may have none, or after 16 characters
WORD_END = r"(?<=\s)|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uD7FF\uF900-\uFFEF])|(?<=\G.{16})"
PARAGRAPH_END = r"(?<=\n)"
# a paragraph ends its section if its digest starts with one of these, one in eight does
SECTION_END = r"^[01]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _between(items: Column, start: Column, end: Column) -> Column:
    return F.slice(items, start + 1, end - start)


def _pieces(phrase: Column) -> Column:
    """The phrase as an array of one, or of several pieces if it is long.

    Pieces begin at words of the text's own choice, so an edit changes only those around it.
    """
    # a phrase has no line feed but at its end, so one before a word can mark the start of a piece
    chosen = F.transform(F.split(phrase, WORD_END), lambda w: F.when(F.xxhash64(w) % CHOSEN_WORD == 0, F.concat(F.lit("\n"), w)).otherwise(w))
    pieces = F.split(F.array_join(chosen, ""), r"\n(?=[^\n])")
    pieces = F.flatten(F.transform(pieces, lambda p: F.split(p, rf"(?s)(?<=\G.{{{LONGEST_PIECE}}})")))
    return F.when(F.length(phrase) > LONG_PHRASE, F.filter(pieces, lambda p: p != "")).otherwise(F.array(phrase))


def merkle_tree(text: Column) -> Column:
    """The tree of a whole text as a struct of digests; a null text is an empty one.

    ``phrases``, ``paragraphs`` and ``sections`` hold SHA-256 digests in the order of the text. A
    paragraph is a line, its digest is that of its phrases' digests, and so on up to ``root``. Long
    phrases are cut into pieces, which count as phrases. No
    character is left out, so roots are equal exactly if texts are. Sections end at paragraphs
    chosen by their own digest: text put in or taken out moves no later section's borders, so all
    sections but the edited ones keep their digests. Section ``i`` holds the paragraphs from number
    ``borders[i]`` up to ``borders[i + 1]``, counted from 0.
    """
    lines = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    phrases = F.transform(lines, lambda p: F.flatten(F.transform(F.split(p, PHRASE_END), _pieces)))
    phrases = F.transform(phrases, lambda p: F.transform(p, lambda s: F.sha2(s.cast("binary"), 256)))

    def upper(paragraphs: Column) -> Column:
        ends = F.transform(paragraphs, lambda d, i: F.when(d.rlike(SECTION_END) | (i == F.size(paragraphs) - 1), i + 1))
        borders = F.concat(F.array(F.lit(0)), F.filter(ends, lambda i: i.isNotNull()))
        return _let(borders, lambda b: F.struct(
            paragraphs.alias("paragraphs"),
            b.alias("borders"),
            F.transform(F.slice(b, F.lit(2), F.size(b)), lambda end, i: _digest(_between(paragraphs, F.get(b, i), end))).alias("sections"),
        ))

    def tree(levels: Column) -> Column:
        return _let(_let(F.transform(levels, _digest), upper), lambda t: F.struct(
            F.flatten(levels).alias("phrases"), t["paragraphs"].alias("paragraphs"), t["borders"].alias("borders"),
            t["sections"].alias("sections"), _digest(t["sections"]).alias("root"),
        ))

    return _let(phrases, tree)


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two trees have in common, 0 to 1; equal roots give 1 at once."""
    common = F.size(F.array_intersect(a["phrases"], b["phrases"]))
    total = F.size(F.array_distinct(a["phrases"])) + F.size(F.array_distinct(b["phrases"]))
    return F.when(a["root"] == b["root"], 1.0).otherwise(2.0 * common / total)


def _unequal_part(a: Column, b: Column) -> Column:
    """Where two different arrays differ: from ``start`` to ``a_end`` in ``a`` and to ``b_end`` in ``b``."""

    def common(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False).cast("int") - 1

    def ends(start: Column) -> Column:
        # what both have in common at the end must not reach into the common start
        same = F.least(common(F.reverse(a), F.reverse(b)), F.size(a) - start, F.size(b) - start)
        return _let(same, lambda n: F.struct(start.alias("start"), (F.size(a) - n).alias("a_end"), (F.size(b) - n).alias("b_end")))

    return _let(common(a, b), ends)


def _unequal_places(a: Column, b: Column, part: Column) -> Column:
    """Numbers of the items that differ in a part that is equally long in both arrays."""
    return F.filter(F.sequence(part["start"], part["a_end"] - 1), lambda i: F.get(a, i) != F.get(b, i))


def edits(a: Column, b: Column) -> Column:
    """Where the text of tree ``b`` differs from that of ``a``, as an array in the order of the text.

    An edit says that from paragraph ``at`` of ``a`` on (counted from 0), ``old`` paragraphs gave way
    to ``new`` paragraphs of ``b``; all others are equal, in the same order. Moved, inserted and repeated
    paragraphs are edits too. Equal roots end the search at once. Below them, sections are compared in order, and paragraphs
    only in sections that differ. A part that is equally long in both is compared place by place, any other
    counts as one edit from its first difference to its last. The work grows with the number of paragraphs.
    """

    def edit(at: Column, old: Column, new: Column) -> Column:
        return F.struct(at.alias("at"), old.alias("old"), new.alias("new"))

    def branch(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
        own = F.struct(_between(a["paragraphs"], a_from, a_to).alias("a"), _between(b["paragraphs"], b_from, b_to).alias("b"))

        def inside(x: Column) -> Column:
            return _let(_unequal_part(x["a"], x["b"]), lambda p: F.when(
                p["a_end"] == p["b_end"],
                F.transform(_unequal_places(x["a"], x["b"], p), lambda i: edit(a_from + i, F.lit(1), F.lit(1))),
            ).otherwise(F.array(edit(a_from + p["start"], p["a_end"] - p["start"], p["b_end"] - p["start"]))))

        return _let(own, inside)

    def border(tree: Column, i: Column) -> Column:
        return F.get(tree["borders"], i)

    found = _let(_unequal_part(a["sections"], b["sections"]), lambda p: F.when(
        p["a_end"] == p["b_end"],
        F.flatten(F.transform(
            _unequal_places(a["sections"], b["sections"], p),
            lambda i: branch(border(a, i), border(a, i + 1), border(b, i), border(b, i + 1)),
        )),
    ).otherwise(branch(border(a, p["start"]), border(a, p["a_end"]), border(b, p["start"]), border(b, p["b_end"]))))
    return F.when(a["root"] == b["root"], F.array().cast("array<struct<at:int,old:int,new:int>>")).otherwise(found)
