"""String rules shared by the cleaning steps.

All of them are built from native Spark expressions so they stay inside
the JVM; only the title-case rule needs a higher-order function.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL, and every Unicode space separator (Z*).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# A letter right after a non-letter other than a space (initcap handles spaces).
_LETTER_AFTER_NON_LETTER = r"([^\p{L} ])(?=\p{L})"
# Private-use character plus space, inserted and removed again by title_case.
_MARK = "\uE000 "
_FIRST_WORD = rf"^([^\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+)"


# The same characters listed one by one, for trim().
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def title_case(col: Column) -> Column:
    """Lower-case the text, then upper-case every letter not preceded by a letter.

    This is the rule of Python's ``str.title``: ``RED T-LIGHT`` becomes
    ``Red T-Light`` and ``50'S`` stays ``50'S``, which ``initcap`` alone
    (words split at spaces only) gets wrong. A marker and a space are put in
    front of every letter that follows a non-letter, ``initcap`` capitalises
    the letter after each space, and the markers are taken out again; all
    three steps are code-generated expressions.
    """
    marked = F.regexp_replace(F.lower(col), _LETTER_AFTER_NON_LETTER, "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def first_word(col: Column) -> Column:
    """First white-space separated word of an already stripped text, null if none."""
    word = F.regexp_extract(col, _FIRST_WORD, 1)
    return F.when(word != "", word)


def snake_case(name: str) -> str:
    """Trim and lower-case a column name; runs outside a-z0-9 become one '_'."""
    lowered = name.strip().lower()
    return re.sub(r"[^a-z0-9]+", "_", lowered).strip("_")
