"""Parse CSV text into records and fields when its schema is not known in advance.

Spark's CSV reader applies one header to all files, but each export has its own. In the
export dialect, a field that starts with a double quote may contain commas, line breaks and doubled
quotes. A quote anywhere else is a literal character, and empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    substr,
    transform,
    when,
)

# All quantifiers are possessive: matching never backtracks or recurses, however long the text.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'{_QUOTED}(?!")[^,\r\n]*+'


def records(text: Column) -> Column:
    """Extract all CSV records from the text, without their line endings."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_record_chunks(text: Column, chunk_size: int) -> Column:
    """Split the text into chunks of up to ``chunk_size`` complete records."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD}[\r\n]*+){{1,{chunk_size}}}+"), 0
    )


def first_record(text: Column) -> Column:
    """Return the first record of the text, or null if it has none."""
    return regexp_substr(text, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    # Keep a quoted field's opening quote so that _unquote knows to unescape doubled quotes.
    field_pattern = r""",("(?:[^"]++|"")*+|[^,]*+)"""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(field_pattern), 1)
    return transform(raw_fields, _unquote)


def ends_in_quotes(text: Column, starts_in_quotes: bool) -> Column:
    """Check whether a block of lines ends inside a quoted field."""
    text = _prepend_quote(text) if starts_in_quotes else text
    return ~text.rlike(rf"\A{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z")


def record_remainder_length(text: Column) -> Column:
    """Count the characters left in the record, for text that starts inside a quoted field.

    Return null if the record continues past the end of the text.
    """
    remainder_pattern = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+(?=[\r\n]|\z)"
    return length(regexp_substr(_prepend_quote(text), lit(remainder_pattern))) - 1


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)
