"""Compaction of small uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.times import strict_time
from waybill.sinks.tables import Table
from waybill.sources.uploads import parse_uploads


def pings_by_date_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=["event_date"])


def compact_gps_files(uploads: DataFrame, target: Table) -> int:
    """Overwrite the table with all records from the uploaded GPS files and return the row count.

    Records are not validated. Those without a valid timestamp go to the null date partition.
    """
    pings_df = (
        parse_uploads(uploads, "gps", schemas.PING)
        .withColumn("event_time", strict_time(F.col("ts")))
        .withColumn("event_date", F.to_date("event_time"))
        .drop("ts")
    )
    # Rebalance to write one file per date, splitting any date that is too large for one task.
    return target.replace(pings_df.hint("rebalance", "event_date"))
