"""Parse raw text into names, dates and amounts. Invalid values become null instead of raising."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

# Amounts are exact decimals, so that totals do not depend on how rows are partitioned.
AMOUNT_TYPE = "decimal(18,4)"

# Tokens that represent a missing value in raw text.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Matches the years 1678 to 2261. Others are typos, and overflow the timestamps of many tools.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"^[+-]?[0-9]{1,18}\z"
_LATIN1_CAPITALS = "".join(
    letter for letter in map(chr, range(256)) if letter.isupper()
)


class DateLayout(NamedTuple):
    """A date format: a regex and, for non-ISO formats, the replacement that converts it to ISO."""

    pattern: str
    iso: str | None = None


MONTH_FIRST = DateLayout(rf"^ *(\d\d?)/(\d\d?)/({_YEAR}) *\z", "$3-$1-$2")
DAY_FIRST = DateLayout(rf"^ *(\d\d?)[/.](\d\d?)[/.]({_YEAR}) *\z", "$3-$2-$1")
ISO = DateLayout(rf"^ *{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z")
DATE_LAYOUTS = (MONTH_FIRST, ISO)


def is_missing(text: Column) -> Column:
    """Check whether raw text is null or exactly matches a missing-value token."""
    return coalesce(text.isin(*MISSING_TOKENS), lit(True))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_date(text: Column, layouts: Sequence[DateLayout] = DATE_LAYOUTS) -> Column:
    """Parse text as ``timestamp_ntz`` using the first matching layout, ignoring surrounding spaces.

    The value is never cast to a time-zone-aware timestamp, so a local time inside a daylight-saving
    gap is preserved in any session time zone.
    """
    iso_candidates = [
        when(text.rlike(pattern), regexp_replace(text, pattern, iso) if iso else text)
        for pattern, iso in layouts
    ]
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse text as a decimal with four places; return null if it is not numeric or overflows."""
    text = trim(text)
    # Check the magnitude as a double first, because a decimal cast expands any exponent.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 1e-5, "0").when(magnitude < 1e15, text)
    return when(text.rlike(_NUMBER), amount).try_cast(AMOUNT_TYPE)


def is_integer(text: Column) -> Column:
    """Check whether text is an integer of at most 18 digits, which always fits in a ``bigint``."""
    return trim(text).rlike(_INTEGER)


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalise_name(name: str) -> str:
    """Normalise a name for unquoted SQL: lower case, ``_`` for spaces and hyphens, no dots."""
    return name.lower().translate(str.maketrans(" -", "__", "."))


def normalise_header_name(name: Column) -> Column:
    """Like `normalise_name`, for Latin-1 file headers held as column values rather than schema."""
    return translate(name, _LATIN1_CAPITALS + " -.", _LATIN1_CAPITALS.lower() + "__")
