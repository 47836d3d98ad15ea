"""Readers for the relational order table and the inventory document collection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from waybill.functions.json_values import json_object


def read_relational_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    split_column: str | None = None,
    connections: int = 16,
) -> DataFrame:
    """Read a full table over JDBC, using the source schema.

    ``options`` holds credentials and other JDBC options. The read is range-partitioned across
    connections on a numeric, date or timestamp ``split_column``, which defaults to the first
    integer column. Rows with null keys are included.
    """
    jdbc_options = {"url": url, "fetchsize": "10000", **(options or {})}

    def read_jdbc(**extra_options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **extra_options).load()

    if not split_column:
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
        integer_fields = (
            f
            for f in read_jdbc(dbtable=table).schema
            if isinstance(f.dataType, IntegralType)
        )
        split_column = next(
            (dialect.quoteIdentifier(field.name) for field in integer_fields), None
        )
    if split_column:
        lower_bound, upper_bound = read_jdbc(
            query=f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}"
        ).first()
        if lower_bound is not None:
            return read_jdbc(
                dbtable=table,
                partitionColumn=split_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(connections),
            )
    return read_jdbc(dbtable=table)


def read_documents(
    spark: SparkSession, connector: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a document collection as JSON strings in a ``doc`` column, without declaring a schema.

    ``connector`` is ``text`` for a JSON Lines export, or the name of a Spark data source such as
    ``mongodb``. ``options`` holds the location and credentials.
    """
    df = spark.read.format(connector).options(**(options or {})).load()
    return (
        df.toDF("doc")
        if connector == "text"
        else df.select(json_object("*").alias("doc"))
    )
