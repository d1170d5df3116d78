"""Column expressions used by the operators."""

from shelfgram.functions.text import (
    char_ngrams,
    clean_name,
    field,
    field_count,
    is_ascii_digits,
    split_fields,
)

__all__ = [
    "char_ngrams",
    "clean_name",
    "field",
    "field_count",
    "is_ascii_digits",
    "split_fields",
]
