"""String helpers for station ids and for CSV files whose schema varies by file."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def station_key(device_id: Column | str) -> Column:
    """Trim the whitespace that devices add to a station id, preserving case and inner spaces."""
    return btrim(device_id, lit(_ASCII_WHITE_SPACE))


def split_csv_fields(record: Column) -> Column:
    """Split a record on unquoted commas. Fields keep their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records on unquoted line feeds."""
    return regexp_extract_all(text, lit(r'((?:[^"\n]++|"[^"]*+")++)'))


def csv_unquote(cell: Column) -> Column:
    """Unquote and unescape a CSV field if it is double-quoted."""
    unquoted = replace(
        regexp_replace(cell, f"^{_QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def csv_quote(value: Column) -> Column:
    """Encode a string as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(value, lit("")))
