"""Recover events that never landed, using quarantined messages and depot uploads."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from waybill import schemas
from waybill.operators.decoding import decode_messages
from waybill.operators.rows import first_per_key
from waybill.plans.cleaning import usable_pings
from waybill.sources.uploads import parse_uploads


def repair_messages(rejected: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected messages that are valid after a ``repair``, with the new ``payload``.

    Only unambiguous formatting errors are repaired; content is never guessed.
    """
    payload = F.col("payload").cast("string")
    repairs = _repair_candidates(payload, schema)
    repair_map = F.map_from_arrays(F.lit(list(repairs)), F.array(*repairs.values()))
    passthrough_columns = rejected.drop("payload", "reason").columns
    candidates = rejected.filter(F.is_valid_utf8(payload)).select(
        *passthrough_columns, F.explode(repair_map).alias("repair", "payload")
    )
    decoded = decode_messages(candidates, schema)
    return decoded.filter(F.col("reason").isNull()).select(*candidates.columns)


def _repair_candidates(payload: Column, schema: StructType) -> dict[str, Column]:
    """Map each repair name to its candidate payload. At most one can succeed per payload."""
    numeric_fields = "|".join(
        re.escape(f.name) for f in schema if isinstance(f.dataType, NumericType)
    )
    double_quoted = F.translate(payload, "'", '"')
    return {
        "unwrapped": F.regexp_extract(payload, r"(?s)\A\s*\[(.*)\]\s*\z", 1),
        "double_quoted": F.when(
            ~payload.contains('"') & ~payload.contains("\\"), double_quoted
        ),
        "unquoted_numbers": F.regexp_replace(
            payload, rf'("(?:{numeric_fields})"\s*:\s*)"([-\d.]+)"', "$1$2"
        ),
    }


def recover_uploaded_pings(uploads: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one uploaded ping for each courier and second with no usable landed ping."""
    join_keys = ["courier_id", "event_time"]
    uploaded = usable_pings(parse_uploads(uploads, "gps", schemas.PING))
    candidates = first_per_key(uploaded, join_keys, ["lat", "lon", "file_path"])
    missing = candidates.join(
        usable_pings(landed).select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return missing.select(*join_keys, "lat", "lon", "file_path")
