"""Convert JSON objects with varying keys into columns, preserving each value's original text."""

import itertools
import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of columns that Spark's CSV reader accepts.
MAX_COLUMNS = 20_480

_SEPARATORS = re.compile(r"[\s,:]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]++|\\.)*+")|\s+')


def raw_json_fields(objects: Column) -> Column:
    """Extract the top-level fields of valid JSON objects as a map; the last duplicate key wins.

    Strings are decoded and other values are kept as minified JSON, so 1.50 stays 1.50. Nulls and
    empty strings become null. Spark's built-in parsers keep a number's value but not its format.
    """

    @F.arrow_udf("map<string,string>")
    def extract_fields(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        maps = [text and _parse_fields(text, decoder) for text in texts.to_pylist()]
        return pa.array(maps, pa.map_(pa.string(), pa.string()))

    return extract_fields(objects)


def collect_field_names(df: DataFrame, map_column: str) -> set[str]:
    """Collect the distinct keys of a map column."""
    keys = df.select(F.explode(F.map_keys(map_column))).distinct().take(MAX_COLUMNS + 1)
    if len(keys) > MAX_COLUMNS:
        raise ValueError(
            f"The records have more than {MAX_COLUMNS} keys, too many for a table"
        )
    return {key for (key,) in keys}


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Add numeric suffixes to make column names unique under Spark's case-insensitive matching."""
    seen, names = set(), []
    for name in header:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate and candidate.lower() not in seen
            )
        )
        seen.add(names[-1].lower())
    return names


def _parse_fields(text: str, decoder: json.JSONDecoder) -> dict[bytes, bytes | None]:
    fields, pos = {}, text.index("{") + 1
    while text[pos := _SEPARATORS.match(text, pos).end()] != "}":
        name, pos = decoder.raw_decode(text, pos)
        start = _SEPARATORS.match(text, pos).end()
        value, pos = decoder.raw_decode(text, start)
        if not isinstance(value, str | None):
            value = _STRING_OR_SPACE.sub(r"\1", text[start:pos])
        # An unpaired surrogate is valid in JSON but not in UTF-8.
        fields[name.encode(errors="replace")] = (
            value.encode(errors="replace") if value else None
        )
    return fields
