"""Projections that change a table's columns: type mapping, binding, dropping, renaming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countrylake.functions.numbers import nan_to_null

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_KEPT = (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)

# Text that converts: an optional ASCII sign, ASCII digits, and for fractions one dot.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def normalize_schema(df: DataFrame) -> DataFrame:
    """Fold names to lower case and map types to storage types.

    Integers become ``long``, floating numbers ``double``; text, booleans, dates and
    timestamps are kept.  Any other type, or two names that fold together, raise.
    """
    seen: dict[str, str] = {}
    exprs = []
    for field in df.schema.fields:
        lower = field.name.lower()
        if lower in seen:
            raise ValueError(f"columns {seen[lower]!r} and {field.name!r} both fold to {lower!r}")
        seen[lower] = field.name
        dtype = field.dataType
        c = F.col(f"`{field.name}`")
        if isinstance(dtype, _INTEGRAL):
            c = c.cast("long")
        elif isinstance(dtype, _FRACTIONAL):
            c = c.cast("double")
        elif not isinstance(dtype, _KEPT) and not isinstance(dtype, T.NullType):
            raise TypeError(f"column {field.name!r} has unmapped type {dtype.simpleString()}")
        exprs.append(c.alias(lower))
    return df.select(*exprs)


def _convert(c: Column, source: T.DataType, target: T.DataType, strict: bool, name: str) -> Column:
    """Convert one column to ``target``; text must look like a plain number to convert."""
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)):
        pattern = _INTEGER_TEXT if isinstance(target, _INTEGRAL) else _DECIMAL_TEXT
        value = F.when(c.rlike(pattern), c.try_cast(target))
    elif source == target:
        return c
    else:
        value = c.try_cast(target)
    if strict:
        message = F.concat(F.lit(f"cannot convert {name}: "), c.cast("string"))
        value = F.when(c.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
    return value


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    by: str = "name",
    strict: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bind columns to a declared schema and convert their values.

    ``by="name"`` picks each declared field by name; ``by="position"`` takes the
    first columns in order and renames them.  Strict mode fails the job on a value
    that does not convert; lenient mode turns it into NULL.  Columns in ``keep``
    pass through unchanged ahead of the declared ones.
    """
    if by == "position":
        if len(df.columns) < len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns cannot bind {len(schema.fields)} fields")
        sources = [df.schema.fields[i] for i in range(len(schema.fields))]
    elif by == "name":
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        sources = [df.schema[f.name] for f in schema.fields]
    else:
        raise ValueError("by must be 'name' or 'position'")
    exprs = [F.col(k) for k in keep]
    for src, field in zip(sources, schema.fields):
        c = _convert(F.col(f"`{src.name}`"), src.dataType, field.dataType, strict, field.name)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def drop_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Drop columns by zero-based position."""
    drop = set(positions)
    bad = [p for p in drop if not 0 <= p < len(df.columns)]
    if bad:
        raise IndexError(f"positions out of range: {sorted(bad)}")
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in drop])


def drop_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns, raising on a name the table does not have."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def select_rename(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Project columns in order; a ``(source, name)`` pair renames on the way."""
    exprs = []
    for item in columns:
        src, dst = (item, item) if isinstance(item, str) else item
        if src not in df.columns:
            raise ValueError(f"column not found: {src!r}")
        exprs.append(F.col(f"`{src}`").alias(dst))
    return df.select(*exprs)


def nan_to_null_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in every floating column, or in the named ones."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, _FRACTIONAL)}
    targets = floating if columns is None else set(columns)
    return df.select(
        *[nan_to_null(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])
