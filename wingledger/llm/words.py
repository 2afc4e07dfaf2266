"""Column expressions for splitting text into words. Null text yields no words."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.array_remove(F.split(null_to_empty(text), f"[{ASCII_WHITESPACE}]"), "")


def normalized_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words, so that comparisons ignore case and punctuation."""
    return F.array_remove(
        F.split(F.lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]"), ""
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indexes(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
