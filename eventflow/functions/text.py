"""Text splitting with the exact rules the jobs rely on."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.time import col_of

# Characters that separate words in the text stream: a space or a comma.
WORD_SEPARATORS = " ,"

# A search term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def _char_class(separators: str) -> str:
    return "[" + "".join("\\" + ch if ch in "\\]^-[" else ch for ch in separators) + "]"


def split_tokens(line: str | Column, separators: str = WORD_SEPARATORS) -> Column:
    """Split a line at every separator character, dropping trailing separators.

    An empty line gives one empty token; a line of separators only gives no
    token; inner and leading separators give empty tokens.
    """
    line = col_of(line)
    cls = _char_class(separators)
    stripped = F.regexp_replace(line, cls + r"+\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, cls, -1))
    )


def search_terms(text: str | Column) -> Column:
    """Lower-cased search terms of a text: runs of letters and digits, in order."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TERM_PATTERN), 0)


@lru_cache(maxsize=256)
def _same_lower_case(letter: str) -> str:
    """All letters whose lower case is ``letter``; ignoring case in a pattern would also match look-alikes."""
    return "".join(c for c in map(chr, range(0x20000)) if c.lower() == letter)


def highlight_terms(text: str | Column, term: str, pre: str = "<em>", post: str = "</em>") -> Column:
    """Wrap every run of letters and digits whose lower case equals ``term``.

    The run keeps its own case; the rest of the text is unchanged.  The run must
    be maximal, so neighbouring letters or digits prevent a match.
    """
    letters = "".join(f"[{_same_lower_case(c)}]" for c in term)
    pattern = r"(?<![\p{L}\p{Nd}])(" + letters + r")(?![\p{L}\p{Nd}])"
    return F.regexp_replace(col_of(text), pattern, pre.replace("\\", "\\\\").replace("$", "\\$") + "$1" + post)
