"""Set operations: tagged unions and plain appends.  Duplicates are always kept."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(
    inputs: Mapping[str, tuple[DataFrame, Sequence[str | tuple[str, str]]]],
    tag_column: str = "table_name",
) -> DataFrame:
    """Stack differently named tables under common names, tagging each row's source.

    ``inputs`` maps a tag to ``(frame, columns)``; ``columns`` lists the output
    columns in order, a ``(source, name)`` pair renaming.  This is ``UNION ALL``.
    """
    parts = []
    for tag, (df, columns) in inputs.items():
        exprs = [F.lit(tag).alias(tag_column)]
        for item in columns:
            src, dst = (item, item) if isinstance(item, str) else item
            exprs.append(F.col(src).alias(dst))
        parts.append(df.select(*exprs))
    return concat_batches(parts)


def concat_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames of one schema, matching columns by name."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to concatenate")
    return reduce(lambda a, b: a.unionByName(b), frames)
