"""String normalization for names and status values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill import schemas


def token(text: Column | str) -> Column:
    """Lowercase a status for comparison and trim spaces, but not other whitespace."""
    return F.lower(F.trim(text))


def title_case(text: Column | str) -> Column:
    """Trim spaces and capitalize each word, treating only spaces as word delimiters."""
    return F.initcap(F.trim(text))


def normalise_status(
    text: Column | str, status_aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Map an alias to its canonical status. Unrecognized values and nulls map to unknown."""
    pairs = [
        (alias, status)
        for status, aliases in status_aliases.items()
        for alias in aliases
    ]
    lookup = F.create_map(*(F.lit(value) for pair in pairs for value in pair))
    return F.coalesce(
        F.try_element_at(lookup, token(text)), F.lit(schemas.UNKNOWN_STATUS)
    )


def order_status(text: Column | str) -> Column:
    return normalise_status(text, schemas.ORDER_STATUSES)


def event_status(text: Column | str) -> Column:
    return normalise_status(text, schemas.EVENT_STATUSES)


def is_real_order(raw_status: Column | str) -> Column:
    """Return false for test orders and orders with a null status."""
    return F.coalesce(token(raw_status) != schemas.TEST_STATUS, F.lit(False))


def event_rank(status: Column | str) -> Column:
    """Return a canonical status's sort key, to break ties between events in the same second."""
    return F.find_in_set(status, F.lit(",".join(schemas.EVENT_SEQUENCE)))
