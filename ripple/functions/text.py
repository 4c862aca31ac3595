"""Whitespace tokenizer with the rules of Java's ``String.split("\\s")``.

The split happens at every single ASCII whitespace character (space, tab,
line feed, vertical tab, form feed, carriage return). Empty tokens before a
leading separator and between adjacent separators are kept, trailing empty
tokens are dropped, an empty line gives one empty token and a line of only
whitespace gives none. Non-ASCII spaces (U+00A0, U+3000) do not split, and
case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters matched by Java's \s.
JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"


def split_tokens(line: Column | str) -> Column:
    """``array<string>`` of the tokens of ``line`` (null for a null line).

    Trailing separators are stripped first (anchored with ``\\z`` rather than
    ``$``, which would also match before a final Unicode line terminator), and
    the rest is split with no limit so inner and leading empties survive.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, JAVA_WHITESPACE + r"+\z", "")
    return F.when(
        (line != F.lit("")) & (stripped == F.lit("")),
        F.array().cast("array<string>"),
    ).otherwise(F.split(stripped, JAVA_WHITESPACE, -1))
