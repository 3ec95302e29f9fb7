"""Expressions for parsing CSV stored in a string column.

``from_csv`` needs one schema for all rows, but every delivered file has its own header, so these
expressions return plain arrays. Fields are comma-separated and may be double-quoted, records end
in LF or CRLF, and a quote inside an unquoted field is a literal character. The patterns use
possessive quantifiers, which keeps time linear and stack depth constant for input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+{_PLAIN_TEXT}'
_RECORD = rf"(?!\A\ufeff|\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_BALANCED_QUOTES = rf'\A(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_TEXT}")*+\z'


def split_records(file_text: Column) -> Column:
    """Split a file into records, header first, dropping the byte-order mark, line endings and empty lines."""
    return F.regexp_extract_all(file_text, F.lit(_RECORD), 1)


def header_names(file_text: Column) -> Column:
    """Return the fields of a file's first record, or null if it has no records."""
    return split_fields(F.nullif(F.regexp_extract(file_text, _RECORD, 1), F.lit("")))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text ends inside a quoted field. The text must start at a record boundary."""
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES)


def _unquote(field: Column) -> Column:
    """Unquote a field, keeping any text after the closing quote. An unclosed quote is treated as a literal."""
    quoted_prefix = rf'\A"({_QUOTED_TEXT})"'
    inner = F.replace(
        F.regexp_extract(field, quoted_prefix, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(inner, F.regexp_replace(field, quoted_prefix, "")),
    ).otherwise(field)
