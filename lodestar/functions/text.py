"""Column expressions for tokenizing lines, hashtags, queries and count lines.

Everything here builds JVM-side Spark expressions (regular expressions run in
Java syntax), so callers stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020: what a Java-style trim() strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# White space the tokenizers split on: space, TAB, LF, CR, FF, VT.
WHITESPACE_CLASS = r" \t\n\r\f\x0B"

# Punctuation every tokenizer profile treats as a separator, in the order the
# profiles list them: _ | $ # < > ^ = [ ] * / \ , ; . - : ( ) ? ! " '
COMMON_SEPARATORS = r"_|$#<>^=\[\]*/\\,;.\-:()?!" + '"' + "'"

# Extra separators per profile. Digits and '%' stay inside terms for "pairs";
# '+' stays inside terms for "stripes"; "index" splits on all of them.
PROFILE_EXTRA_SEPARATORS = {
    "index": "0-9%+",
    "pairs": "+",
    "stripes": "0-9%",
}


def term_pattern(profile: str) -> str:
    """Regular expression matching one term (a maximal run of non-separators)."""
    try:
        extra = PROFILE_EXTRA_SEPARATORS[profile]
    except KeyError:
        raise ValueError(
            f"unknown tokenizer profile {profile!r}; use one of {sorted(PROFILE_EXTRA_SEPARATORS)}"
        ) from None
    return "[^" + WHITESPACE_CLASS + COMMON_SEPARATORS + extra + "]+"


def tokenize(line: Column, profile: str) -> Column:
    """Array of lower-case terms of ``line`` under a tokenizer profile."""
    return F.regexp_extract_all(F.lower(line), F.lit(term_pattern(profile)), 0)


def java_trim(text: Column) -> Column:
    """Strip every character at or below U+0020 from both ends."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


# A hashtag is a piece of text between [ \t\n\r\f] separators that, after
# trimming characters at or below U+0020, starts with '#'. The lookbehind makes
# the match start at a piece boundary; the leading class skips the other
# control characters a trim would remove.
HASHTAG_PIECE_PATTERN = r"(?<![^ \t\n\r\f])[\x00-\x08\x0B\x0E-\x1F]*#[^ \t\n\r\f]*"


def hashtag_pieces(text: Column) -> Column:
    """Array of the raw pieces of a post that are hashtags, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PIECE_PATTERN), 0)


def normalize_hashtag(piece: Column) -> Column:
    """Trim and lower-case one hashtag piece; attached punctuation stays."""
    return F.lower(java_trim(piece))


def query_terms(query: Column) -> Column:
    """Split a keyword query on single spaces, dropping trailing empty terms.

    Inner and leading empty terms are kept; they match no indexed term.
    """
    return F.split(F.regexp_replace(query, " +$", ""), " ", -1)


COUNT_LINE_SPACE = r"[ \t\n\r\f\x0B]"


def count_line_fields(line: Column) -> Column:
    """Split a ``key n`` line at every single white-space character.

    Trailing empty fields are dropped, as a Java ``String.split`` would.
    """
    stripped = F.regexp_replace(line, COUNT_LINE_SPACE + "+$", "")
    return F.split(stripped, COUNT_LINE_SPACE, -1)


def caret_fields(line: Column) -> Column:
    """Split a ``^``-separated dump line and drop every empty field."""
    return F.array_remove(F.split(line, r"\^", -1), "")
