"""Functions for reading parsed JSON from variant columns and serializing messages to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def get_json_field(document: Column, name: str) -> Column:
    """Extract a top-level field (case-sensitive), or null for a missing field or a non-object."""
    return F.try_variant_get(document, f'$["{name}"]', "variant")


def get_json_fields(document: Column) -> Column:
    """Return all top-level fields as a map, or null if the value is not an object."""
    return document.try_cast("map<string,variant>")


def as_text(value: Column) -> Column:
    """Return strings unquoted and other values as JSON text; null if null or empty."""
    return F.nullif(value.try_cast("string"), F.lit(""))


def as_source_text(value: Column, raw_json: Column, name: str) -> Column:
    """Like ``as_text``, but preserve more of the formatting of field ``name`` in ``raw_json``.

    A variant renders 5.0 as 5 and sorts object keys, so such values are read from the raw JSON,
    unless it contains a duplicate key with a different value.
    """
    raw_text = F.get_json_object(raw_json, f"$['{name}']")
    values_match = as_text(F.try_parse_json(raw_text)) == as_text(value)
    # Spark evaluates parts of the first condition for every row, even behind an AND. Nesting the
    # check in a branch skips both parses for strings, where the second throws a costly exception.
    text = value.try_cast("string")
    source_text = F.when(values_match, raw_text).otherwise(text)
    return F.nullif(
        F.when(json_type(value) != "string", source_text).otherwise(text), F.lit("")
    )


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast an unquoted JSON number, or return null. Integers allow no decimal point or exponent."""
    if isinstance(data_type, IntegralType):
        type_matches = F.schema_of_variant(value) == "BIGINT"
    else:
        type_matches = json_type(value) == "number"
    return F.when(type_matches, value.try_cast(data_type))


def has_value(value: Column) -> Column:
    """Check that a field is present and is not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    names = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    # A four-character prefix identifies the Spark type while ignoring precision and element types.
    pairs = (
        F.lit(text)
        for spark_type, name in names.items()
        for text in (spark_type[:4], name)
    )
    return F.try_element_at(
        F.create_map(*pairs), F.substring(F.schema_of_variant(value), 1, 4)
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, preserving column order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
