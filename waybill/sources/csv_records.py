"""Parallel reading of CSV files of any size with consistent parsing rules.

A record ends at LF or CRLF outside quotes, and a file may mix the two. A lone CR is ordinary text,
blank lines are skipped, and the first record is the header. Spark's built-in reader matches these
rules only when every record is a single line with no embedded CR, so other files have their lines
assembled into records first.
"""

import csv
import re
from collections.abc import Sequence
from functools import partial
from itertools import chain, dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waybill.files import CSV_QUOTE_OPTIONS, Folder, literal_path
from waybill.functions.csv_text import has_unclosed_quote
from waybill.operators.timelines import BLOCK, with_running
from waybill.session import materialize

# charToEscapeQuoteEscaping otherwise defaults to NUL, which drops NULs from quoted fields.
_PARSE_OPTIONS = CSV_QUOTE_OPTIONS | {"charToEscapeQuoteEscaping": '"'}
_NOT_BLANK = r"[^\x00-\x20]"


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``file_path``, ``first_line`` hash and ``is_plain`` flag of each non-blank file.

    A file is plain if it has no multiline records or embedded CRs. If the header spans multiple
    lines, the path is hashed instead, so the file is not grouped with any other.
    """
    line = F.col("value")
    has_open_quote = has_unclosed_quote(line)
    line_hash = F.xxhash64(F.when(has_open_quote, F.col("file_path")).otherwise(line))
    has_inner_cr = F.instr(line, "\r").between(1, F.length(line) - 1)
    return (
        _read_lines(spark, paths)
        .filter(line.rlike(_NOT_BLANK))
        .groupBy("file_path", BLOCK)
        .agg(
            F.min_by(line_hash, "position").alias("first"),
            F.bool_and(~has_open_quote & ~has_inner_cr).alias("plain"),
        )
        .groupBy("file_path")
        .agg(
            F.min_by("first", BLOCK).alias("first_line"),
            F.bool_and("plain").alias("is_plain"),
        )
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first record of a non-blank file."""
    folder, _, name = path.rpartition("/")
    lines = Folder(spark, folder).lines(name)
    lines = chain([next(lines).removeprefix("\ufeff")], lines)
    return next(
        csv.reader(dropwhile(lambda line: not re.search(_NOT_BLANK, line), lines))
    )


def read_fields(
    spark: SparkSession, paths: Sequence[str], num_fields: int, is_plain: bool
) -> DataFrame:
    """Read the first ``num_fields`` fields and the ``file_path`` of each non-header record."""
    schema = StructType(
        [StructField(f"_c{position}", StringType()) for position in range(num_fields)]
    )
    if is_plain:
        df = spark.read.csv(
            list(map(literal_path, paths)), schema, header=True, **_PARSE_OPTIONS
        )
        return df.select("*", "_metadata.file_path")
    fields = F.from_csv("record", schema.toDDL(), _PARSE_OPTIONS).alias("fields")
    records = _assemble_records(_read_lines(spark, paths))
    return records.select(fields, "file_path").select("fields.*", "file_path")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into complete CSV records, excluding headers.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state
    after any line can therefore be derived from the last reset and the number of toggles since.
    """
    line = F.col("value")
    toggle_count = F.col("flips")
    opens_quote = has_unclosed_quote(line)
    stays_open = ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
    with_running_by_file = partial(with_running, keys=["file_path"], order=["position"])
    indicators = {
        "line_no": F.lit(1),
        "filled": line.rlike(_NOT_BLANK),
        "flips": opens_quote & ~stays_open,
    }
    with_counts = with_running_by_file(
        lines, sums={name: flag.cast("int") for name, flag in indicators.items()}
    )
    reset_marker = F.when(
        opens_quote == stays_open,
        2 * F.col("line_no") + (toggle_count + opens_quote.cast("int")) % 2,
    )
    with_counts = materialize(with_counts.withColumn("setting", reset_marker))

    is_record_end = (F.coalesce("last_setting", F.lit(0)) + toggle_count) % 2 == 0
    with_last_reset = with_running_by_file(
        with_counts, maxima={"last_setting": F.col("setting")}
    )
    with_record_end = with_running_by_file(
        with_last_reset,
        minima_ahead={"last_line": F.when(is_record_end, F.col("line_no"))},
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line)))["value"]
    return (
        with_record_end.groupBy("file_path", "last_line")
        .agg(
            F.min("filled").alias("filled"),
            F.array_join(sorted_lines, "\n").alias("record"),
        )
        .filter((F.col("filled") > 1) & F.col("record").rlike(_NOT_BLANK))
        .select("file_path", F.regexp_replace("record", r"\r\z", "").alias("record"))
    )
