"""Column expressions used across the warehouse.

Every function takes and returns a ``pyspark.sql.Column`` built from native Spark
expressions, so they stay inside whole-stage code generation; none of them is a
Python UDF.
"""

from countrylake.functions.dates import (
    date_from_parts,
    normalize_timestamp,
    parse_date,
    year_to_date,
)
from countrylake.functions.numbers import (
    coalesce_name,
    nan_to_null,
    nan_to_zero,
    round_half_away,
)
from countrylake.functions.text import plain_name, strip_token, title_case, whitespace_tokens

__all__ = [
    "coalesce_name",
    "date_from_parts",
    "nan_to_null",
    "nan_to_zero",
    "normalize_timestamp",
    "parse_date",
    "plain_name",
    "round_half_away",
    "strip_token",
    "title_case",
    "whitespace_tokens",
    "year_to_date",
]
