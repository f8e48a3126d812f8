"""Event keys shared by the catalog and the storm reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stormcast.schemas import EVENT_KEY_TYPE

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_key(text: Column) -> Column:
    """Storm report id read from text as a decimal ('100000013.0' -> 100000013).

    Missing text, or text that is not a plain decimal number, gives NULL.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(EVENT_KEY_TYPE))
