"""Strict JSON decoding of messages and documents, for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from waybill.functions import json_values
from waybill.operators.rows import column_named, with_columns_evaluated_once


def with_parsed_json(df: DataFrame, source: Column, name: str) -> DataFrame:
    """Parse text or bytes into a variant; null unless it is a single JSON value in valid UTF-8."""
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, and check that the sentinel is parsed as the second element.
    text = source.cast("string")
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(name, "$[1]", "bigint") == sentinel
    parsed = df.withColumn(
        name, F.when(F.is_valid_utf8(text), F.try_parse_json(wrapped))
    )
    return parsed.withColumn(
        name, F.when(is_single_value, F.try_variant_get(name, "$[0]", "variant"))
    )


def parse_json_objects(df: DataFrame, source: str) -> DataFrame:
    """Parse ``source`` into a ``fields`` map, dropping rows that are not JSON objects."""
    parsed = with_parsed_json(df, F.col(source), "_json")
    objects = with_columns_evaluated_once(
        parsed, fields=json_values.get_json_fields(F.col("_json"))
    )
    return objects.select("fields").filter(F.col("fields").isNotNull())


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode each ``payload`` into the schema's fields and add a rejection ``reason``, if any.

    Reasons are checked in order: empty, bad_utf8, bad_json, not_object and bad_type.
    A field of the wrong type becomes null without affecting the others; extra fields are ignored.
    """
    text = F.col("payload").cast("string")
    document = F.col("_json")
    members = {
        f"_member_{name}": json_values.get_json_field(document, name)
        for name in schema.names
    }
    parsed = with_parsed_json(messages, text, "_json").withColumns(members)

    values, has_type_error = {}, F.lit(False)
    for field, member in zip(schema, map(column_named, members)):
        if field.dataType == StringType():
            values[field.name] = json_values.as_source_text(member, text, field.name)
        else:
            values[field.name] = json_values.as_number(member, field.dataType)
            has_type_error |= F.col(field.name).isNull() & json_values.has_value(member)
    reason = (
        F.when(F.octet_length(text) == 0, "empty")
        .when(~F.is_valid_utf8(text), "bad_utf8")
        .when(document.isNull(), "bad_json")
        .when(~text.rlike(r"\A\s*\{"), "not_object")
        .when(has_type_error, "bad_type")
    )
    typed = parsed.withColumns(values)
    decoded = with_columns_evaluated_once(
        typed, **{name: F.col(name) for name in values}, reason=reason
    )
    return decoded.select(*messages.columns, *schema.names, "reason")


def decode_valid_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the successfully decoded messages, without the raw payload."""
    decoded = decode_messages(messages, schema)
    return decoded.filter(F.col("reason").isNull()).drop("payload", "reason")
