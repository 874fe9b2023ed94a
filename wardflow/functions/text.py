"""Column functions for clinical text: stripping, section extraction, scrubbing.

All are built-in Spark expressions (Java regex and string functions), so they
run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property, which Java's (?U)\s
# also matches: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad through hair
# space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A section ends before a blank line that is followed by the next heading:
# one or more characters other than parentheses, backslash, bar, digits, dot
# and newline, then a colon.
SECTION_END = r"\n\n[^()\\|\d.\n]+?:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def section_pattern(heading: str) -> str:
    """Java pattern whose group 1 is the body after ``heading``.

    The heading is matched case-insensitively anywhere (not anchored); the
    body is at least one character and stops at the first ``SECTION_END``.
    """
    return "(?isU)" + _quote(heading) + "(.+?)" + SECTION_END


def _quote(literal: str) -> str:
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def raw_section(text: Column | str, heading: str) -> Column:
    """The unflattened body of ``heading``; ``''`` when the pattern has no match."""
    return F.regexp_extract(_col(text), section_pattern(heading), 1)


def flatten_body(body: Column) -> Column:
    """Newlines become spaces, then the body is stripped."""
    return strip(F.translate(body, "\n", " "))


def extract_section(text: Column | str, heading: str) -> Column:
    """Flattened, stripped body of the first section under ``heading``."""
    return flatten_body(raw_section(text, heading))


def raw_section_with_fallback(text: Column | str, headings: Sequence[str]) -> Column:
    """Unflattened body for the first heading in ``headings`` whose pattern matches.

    A match always has a body of at least one character, so ``''`` marks "no
    match" and the next spelling is tried only then (``coalesce`` is lazy).
    """
    text = _col(text)
    tries = [F.nullif(raw_section(text, h), F.lit("")) for h in headings]
    return F.coalesce(*tries, F.lit(""))


def extract_with_fallback(text: Column | str, headings: Sequence[str]) -> Column:
    """Flattened body for the first heading in ``headings`` whose pattern matches.

    A match counts even when its flattened body is empty; ``''`` if none does.
    """
    return flatten_body(raw_section_with_fallback(text, headings))


def render_blocks(titled: Sequence[tuple[str, Column]], sep: str = "\n\n") -> Column:
    """Join ``TITLE: body`` blocks, empty bodies included."""
    return F.concat_ws(sep, *[F.concat(F.lit(title + ": "), body) for title, body in titled])


def delete_all(c: Column | str, phrases: Sequence[str]) -> Column:
    """Delete every occurrence of each phrase, in list order, case-sensitively."""
    out = _col(c)
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return out


# Explicit death statements removed from mortality inputs, in order.
DEATH_PHRASES = ("patient died", "patient deceased")


def scrub_outcome_phrases(c: Column | str) -> Column:
    """Delete death statements, then a line that is just ``deceased``."""
    out = delete_all(c, DEATH_PHRASES)
    return F.replace(out, F.lit("\ndeceased\n"), F.lit("\n"))


def normalize_whitespace(c: Column | str) -> Column:
    """Delete CR, collapse each Unicode white-space run to one space, strip."""
    out = F.regexp_replace(_col(c), "\r", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.btrim(out, F.lit(" "))


def codepoint_slice(text: Column | str, begin: Column, length: Column) -> Column:
    """Code points ``[begin, begin + length)`` of ``text`` (0-based), clipped at its end."""
    return _col(text).substr(begin + F.lit(1), F.greatest(length, F.lit(0)))


def strip_leading_question(c: Column | str) -> Column:
    """Cut through the ``?`` of a first sentence that is a question.

    The first sentence runs from the first upper-case ASCII letter to the
    first following ``.``, ``!`` or ``?``. When it ends in ``?`` the text up
    to and including that ``?`` is dropped.
    """
    return F.regexp_replace(_col(c), LEADING_QUESTION, "")


# From the text start through the first upper-case ASCII letter and on to the
# first sentence end, when that end is a question mark.
LEADING_QUESTION = r"^[^A-Z]*[A-Z][^.!?]*\?"
