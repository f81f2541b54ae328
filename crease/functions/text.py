"""Text expressions used by name matching. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces, then upper-case. Inner spaces are kept."""
    return F.upper(F.trim(_col(c)))


def replace_literal(c: str | Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal (not a pattern)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def strip_characters(c: str | Column, chars: str) -> Column:
    """Delete each of ``chars`` anywhere in the text, then strip spaces at both ends."""
    return F.trim(F.translate(_col(c), chars, ""))


def remove_marker(c: str | Column, marker: str = "(sub)") -> Column:
    """Remove every occurrence of a marker such as ``(sub)`` and strip spaces at both ends."""
    return F.trim(replace_literal(c, marker, ""))


def token_at(c: str | Column, index: int, strip: str = '"') -> Column:
    """0-based word at ``index`` after splitting on single spaces; ``-1`` is the last word.

    Each word has ``strip`` characters removed from both ends. Out of range gives NULL.
    """
    words = F.split(_col(c), " ")
    if index < 0:
        word = F.try_element_at(words, F.lit(index))
    else:
        word = F.get(words, F.lit(index))
    return F.btrim(word, F.lit(strip)) if strip else word


def last_word(c: str | Column) -> Column:
    """Text after the last space; ``''`` when there is no space; NULL stays NULL."""
    s = _col(c)
    return F.when(F.instr(s, " ") > 0, F.substring_index(s, " ", -1)).when(s.isNotNull(), F.lit(""))


def initials_key(c: str | Column, max_words: int = 9) -> Column:
    """Initials key: ``Rohan Kumar Mehta`` gives ``RK Mehta``.

    Split on single spaces (empty words kept), strip ``"`` from both ends of each word, join the
    first characters of the first ``max_words`` words, drop the last of those characters, then add
    a space and the last word. ``Zubin`` gives `` Zubin``; NULL gives NULL.
    """
    words = F.transform(F.split(_col(c), " "), lambda w: F.btrim(w, F.lit('"')))
    firsts = F.array_join(F.transform(F.slice(words, 1, max_words), lambda w: F.substring(w, 1, 1)), "")
    prefix = F.substring(firsts, F.lit(1), F.greatest(F.length(firsts) - 1, F.lit(0)))
    return F.concat(prefix, F.lit(" "), F.element_at(words, -1))


def phonetic_key(c: str | Column) -> Column:
    """Four-character Soundex code of the normalised text (text not starting with A-Z unchanged)."""
    return F.soundex(normalize_text(c))


def first_non_null(*cols: str | Column) -> Column:
    """First non-NULL of the given columns or literals."""
    return F.coalesce(*[_col(c) for c in cols])
