"""Accessors for JSON stored as a variant. Malformed fields return null without failing the row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in a JSON array followed by its own hash as a sentinel. The sentinel is parsed
    as the second element only if the object has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(get_string(pair, "$[1]") == sentinel, get_variant(pair, "$[0]"))

    # Transform a one-element array so that both lookups share a single parse.
    return F.when(text.rlike(r"\A\s*+\{"), F.transform(F.array(wrapped), unwrap)[0])


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at ``path``; null only if the path is missing."""
    return F.try_variant_get(document, path, "variant")


def get_array(document: Column, path: str) -> Column:
    """Return the array at ``path``, or null if the value is missing or not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def get_string(document: Column, path: str) -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or JSON null."""
    return F.try_variant_get(document, path, "string")


def get_string_or_empty(document: Column, path: str) -> Column:
    """Return the value at ``path`` as a string: empty if missing, but null if it is JSON null."""
    return F.when(get_variant(document, path).isNull(), "").otherwise(
        get_string(document, path)
    )
