"""Document fingerprints: a hash tree over sections and paragraphs.

Equal roots mean equal texts. Where roots differ, equal sections are skipped
and the paragraphs of the others show where the texts differ. The tree is built
with column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A section ends at the first line end past 2,000 characters, or at 8,000.
SECTION = r"(?s).{2000,8000}?\n|.{1,8000}"

# A paragraph is a line. Long lines are cut after sentences, and every 120
# characters where there is none, so that an edit touches little of them.
PARAGRAPH = r"[^\n.]{0,120}[.]?\n|[^\n.]{0,119}[.]|[^\n.]{1,120}"

# A section under 400 characters is cut finer, or a small edit would touch all of it.
SHORT_SECTION, PHRASE = 400, r"(?s).{1,12}"

# Hex digits of a section's or paragraph's hash that the text form keeps.
SHORT = 10


def tree(text: Column) -> Column:
    """The hash tree of a text: root and, per section, its hash and its paragraphs' hashes.

    A null text counts as empty; an empty text has no sections.
    """
    def section(part: Column) -> Column:
        cut = F.when(F.char_length(part) < SHORT_SECTION, F.regexp_extract_all(part, F.lit(PHRASE), F.lit(0)))
        return F.transform(cut.otherwise(F.regexp_extract_all(part, F.lit(PARAGRAPH), F.lit(0))), F.md5)

    def with_hash(paragraphs: Column) -> Column:
        return F.struct(F.md5(F.concat_ws("", paragraphs)).alias("hash"), paragraphs.alias("paragraphs"))

    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SECTION), F.lit(0))
    return F.transform(F.transform(parts, section), with_hash)


def root(sections: Column) -> Column:
    """The root hash: equal for equal texts only."""
    return F.md5(F.concat_ws("", F.transform(sections, lambda s: s["hash"])))


def as_text(sections: Column) -> Column:
    """The tree as a string: the root, then every section with its paragraphs."""
    def short(section: Column) -> Column:
        paragraphs = F.transform(section["paragraphs"], lambda p: F.left(p, F.lit(SHORT)))
        return F.concat(F.left(section["hash"], F.lit(SHORT)), F.lit("("),
                        F.concat_ws(",", paragraphs), F.lit(")"))

    return F.concat(root(sections), F.lit(":"), F.concat_ws("", F.transform(sections, short)))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two trees have in common, from 0 to 1.

    Repeated paragraphs count once. Two empty texts are alike, and an empty
    text is unlike any other.
    """
    ours, theirs = (F.array_distinct(F.flatten(F.transform(t, lambda s: s["paragraphs"]))) for t in (a, b))
    all_ = F.size(ours) + F.size(theirs)
    return F.when(all_ == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(ours, theirs)) / all_)


def changed(a: Column, b: Column) -> Column:
    """Where ``a`` differs from ``b``: section and paragraph numbers, from 0.

    Sections that ``b`` has too are skipped whole.
    """
    theirs = F.transform(b, lambda s: s["hash"])
    known = F.flatten(F.transform(b, lambda s: s["paragraphs"]))

    def in_section(section: Column, number: Column) -> Column:
        places = F.transform(section["paragraphs"], lambda p, i: F.struct(
            number.alias("section"), i.alias("paragraph"), F.array_contains(known, p).alias("same")))
        return F.when(F.array_contains(theirs, section["hash"]), F.slice(places, 1, 0)).otherwise(
            F.filter(places, lambda x: ~x["same"]))

    return F.transform(F.flatten(F.transform(a, in_section)),
                       lambda x: F.struct(x["section"].alias("section"), x["paragraph"].alias("paragraph")))
