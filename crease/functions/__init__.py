"""Column expressions: text normalisation, name keys and content hashes."""

from crease.functions.keys import NULL_TOKEN, surrogate_key
from crease.functions.text import (
    first_non_null,
    initials_key,
    last_word,
    normalize_text,
    phonetic_key,
    remove_marker,
    replace_literal,
    strip_characters,
    token_at,
)

__all__ = [
    "NULL_TOKEN", "surrogate_key", "first_non_null", "initials_key", "last_word", "normalize_text",
    "phonetic_key", "remove_marker", "replace_literal", "strip_characters", "token_at",
]
