"""Normalization of manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII characters are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
