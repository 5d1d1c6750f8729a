"""Parse string fields into typed columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import Schema
from perilgrid.functions.numbers import parse_number, parse_whole_number
from perilgrid.functions.times import parse_iso_time

Parser = Callable[[Column], Column]

_PARSERS: dict[str, Parser] = {
    "string": lambda text: text,
    "double": parse_number,
    "bigint": parse_whole_number,
    "int": lambda text: parse_whole_number(text).try_cast("int"),
    "timestamp_ntz": parse_iso_time,
    "date": lambda text: parse_iso_time(text).cast("date"),
}


def with_typed_columns(
    df: DataFrame,
    string_cols: Mapping[str, Column],
    schema: Schema,
    **custom_parsers: Parser
) -> DataFrame:
    """Add ``string_cols``, parsed to their schema types. Unparsable values become null.

    Numbers must be finite decimals and timestamps ISO 8601, unless a column has a custom parser.
    Parsers reference their input several times, so the strings are extracted in a separate
    projection first.
    """
    parsers = {name: _PARSERS[schema[name]] for name in string_cols} | custom_parsers
    typed_cols = {name: parse(F.col(name)) for name, parse in parsers.items()}
    return df.withColumns(dict(string_cols)).withColumns(typed_cols)
