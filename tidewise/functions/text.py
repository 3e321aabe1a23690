"""Text rules: tokenizing, login request form, shouting and keying lines.

Word characters are ASCII ``[A-Za-z0-9_]``; ``café`` gives ``caf``.
Tokenizing follows Java's ``String.split``: trailing empty tokens are dropped,
and a leading empty token is kept only when the line is empty or has a word
character (``' A b.'`` gives ``'', 'a', 'b'``; ``''`` gives ``''``; ``'!!'``
gives nothing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = "[A-Za-z0-9_]"
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# A whole-string match of user,password; \A and \z so a trailing newline fails.
LOGIN_FORM = r"\A[A-Za-z0-9_]+,[A-Za-z0-9_]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(line: str | Column) -> Column:
    """Array of lower-case tokens of a line (null for a null line)."""
    low = F.lower(_c(line))
    parts = F.split(low, NON_WORD_RUN, -1)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""),
                     F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (F.when(low.isNull(), F.lit(None))
            .when(low == F.lit(""), F.array(F.lit("")))
            .when(~low.rlike(WORD_CHARS), F.array().cast("array<string>"))
            .otherwise(trimmed))


def valid_login(value: str | Column) -> Column:
    """True when the value is ``user,password`` in ASCII word characters; null is invalid."""
    return F.coalesce(_c(value).rlike(LOGIN_FORM), F.lit(False))


def shout(line: str | Column, prefix: str = ">>> ") -> Column:
    """Prefix plus the line upper-cased by full Unicode rules (``ß`` becomes ``SS``)."""
    return F.concat(F.lit(prefix), F.upper(_c(line)))


def first_char(line: str | Column) -> Column:
    """The line's first Unicode character, or ``''`` for an empty line."""
    return F.substring(_c(line), 1, 1)
