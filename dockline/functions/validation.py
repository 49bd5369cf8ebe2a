"""Text patterns and parsers for raw trip export fields.

Raw exports carry every field as text. A field is accepted only when it has
the exact exported shape and also parses; Spark's lenient casts alone would
accept blanks, ISO ``T`` separators or exponents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: yyyy-MM-dd HH:mm:ss with an optional fraction.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Accepted coordinate text: a plain decimal number with an optional sign.
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Accepted rider and bike categories, compared exactly.
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("classic_bike", "electric_bike")


def parse_local_timestamp(text: Column) -> Column:
    """Wall-clock timestamp without zone, or NULL when the text is malformed."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_is_valid(text: Column) -> Column:
    """True when the text is a well-formed, existing local timestamp."""
    return F.coalesce(parse_local_timestamp(text).isNotNull(), F.lit(False))


def coordinate_is_valid(text: Column) -> Column:
    """True when the text is NULL or a plain decimal number."""
    return text.isNull() | F.coalesce(
        text.rlike(DECIMAL_PATTERN) & text.try_cast("double").isNotNull(), F.lit(False)
    )


def category_is_valid(text: Column, accepted: tuple[str, ...]) -> Column:
    """True when the text equals one of the accepted values exactly."""
    return F.coalesce(text.isin(*accepted), F.lit(False))
