"""Numeric parsing of raw strings, and order value and stock level calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
PRICE_TYPE = "decimal(10,2)"
ORDER_VALUE_TYPE = "decimal(21,2)"


def parse_integer(value: Column, data_type: DataType | str) -> Column:
    """Parse ``5`` or ``5.0``, since exporters write integer columns with nulls as floats."""
    digits = F.regexp_extract(value.cast("string"), r"\A([+-]?\d+)(\.0+)?\z", 1)
    return F.when(digits != "", digits).try_cast(data_type)


def parse_real_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent."""
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as its declared type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_real_number(text)
    return text.try_cast(data_type)


def unit_price(price: Column) -> Column:
    """Round the price half-up to two decimal places; 100,000,000 or more overflows to null."""
    return price.try_cast(PRICE_TYPE)


def order_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price, rounding the price to two decimal places first."""
    return (quantity.try_cast("decimal(16,6)") * unit_price(price)).try_cast(
        ORDER_VALUE_TYPE
    )


def stock_on_hand(stock_level: Column) -> Column:
    """Parse the stock level, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(parse_integer(stock_level, "int"), F.lit(0))


def stock_alert(stock_level: Column) -> Column:
    """Flag zero stock. Missing stock counts as zero; negative stock is not flagged."""
    return stock_on_hand(stock_level) == 0


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
