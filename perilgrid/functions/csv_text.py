"""Parsing for CSV stored in a string column, where each value has its own header.

Spark's CSV reader expects one header per file and ``from_csv`` expects a fixed column order, so
neither works for a table of saved responses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field may start with a quoted section, which can contain commas, line breaks and doubled quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+'
_LINE_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, including the header."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(fields)


def build_csv_record(header: Column, fields: Column) -> Column:
    """Map column names to fields (null if missing), keeping the first of any duplicate names."""

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(header, entry["name"]) == index + 1

    entries = F.zip_with(
        header, fields, lambda name, field: F.struct(name.alias("name"), field)
    )
    return F.map_from_entries(F.filter(entries, is_first_occurrence))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
