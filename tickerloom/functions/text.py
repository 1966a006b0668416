"""Text helpers with Unicode-aware handling of whitespace and digits."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_extract_all, size

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders produced when upstream tools convert missing values to strings.
NULL_STRINGS = ("", "None", "nan")


def unicode_regex(pattern: str) -> str:
    """Add flags that make ``\\s`` and ``\\d`` Unicode-aware and ``.`` match everything except line feeds."""
    return f"(?Ud){pattern}"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_missing(text: Column) -> Column:
    """Return whether ``text`` is null, blank or a null placeholder string."""
    return text.isNull() | strip(text).isin(*NULL_STRINGS)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(unicode_regex(pattern)), 0)


def extract_lowercase_tokens(text: Column, letters: str) -> Column:
    """Lowercase ``text`` and extract the maximal runs of ``letters``.

    Java checks the entries of a regex character class sequentially, so adjacent letters are collapsed
    into ranges. A range can safely span uppercase letters because the text is already lowercased.
    """
    ranges: list[list[str]] = []
    for letter in sorted(letters):
        if ranges and all(
            chr(code) != chr(code).lower()
            for code in range(ord(ranges[-1][1]) + 1, ord(letter))
        ):
            ranges[-1][1] = letter
        else:
            ranges.append([letter, letter])
    return find_all(lower(text), f"[{''.join(map('-'.join, ranges))}]+")


def words(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited words."""
    return find_all(text, r"\S+")


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return size(words(text))
