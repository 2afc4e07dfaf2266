"""String cleaning and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SMALL_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Matches zero with any exponent, and negative exponents so large that the cast would take minutes.
_ZERO_OR_UNDERFLOW = r"\A[+-]?[0.]++[eE]|[eE]-0*+[0-9]{6}"


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Tabs are not trimmed."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return tidy(text).isNull()


def is_one_of(text: Column | str, codes: Sequence[str]) -> Column:
    """Return whether ``text`` exactly matches one of ``codes``. Null input returns false."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.isin(*codes), F.lit(False))


def is_country_code(text: Column | str) -> Column:
    """Return whether ``text`` is exactly three uppercase letters."""
    return F.coalesce(F.rlike(text, F.lit(r"\A[A-Z]{3}\z")), F.lit(False))


def whole_number(text: Column | str) -> Column:
    """Parse a decimal string as a long, rounding half away from zero. Return null on invalid input or overflow."""
    trimmed = F.trim(text)
    return (
        F.when(trimmed.rlike(_SMALL_INTEGER), trimmed.cast("long"))
        .when(~trimmed.rlike(_DECIMAL), None)
        .when(trimmed.rlike(_ZERO_OR_UNDERFLOW), 0)
        .otherwise(trimmed.try_cast("decimal(38,0)").try_cast("long"))
    )


def list_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules whose failure condition is true, or null if there are none."""
    names = [F.when(condition, name) for name, condition in rules.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
