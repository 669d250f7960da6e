"""Text cleaning expressions for tag and attribute columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def plain_number(c: Column) -> Column:
    """The trimmed text as DOUBLE when it is a plain decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def feature_kind(building: Column, highway: Column) -> Column:
    """'both', 'building', 'road' or 'other' from tag presence (values are not inspected)."""
    return (
        F.when(building.isNotNull() & highway.isNotNull(), "both")
        .when(building.isNotNull(), "building")
        .when(highway.isNotNull(), "road")
        .otherwise("other")
    )
