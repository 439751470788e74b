"""DataFrame -> DataFrame building blocks of the warehouse."""

from countrylake.operators.checks import ConstraintViolation, assert_constraints, key_constraint_check
from countrylake.operators.columns import (
    conform_schema,
    drop_by_name,
    drop_by_position,
    nan_to_null_columns,
    normalize_schema,
    rename_columns,
    select_rename,
)
from countrylake.operators.filters import allowlist_filter, drop_missing_values, drop_null_or_zero
from countrylake.operators.joins import bounded_broadcast
from countrylake.operators.records import (
    distinct_on_key,
    join_latest_period,
    latest_period_per_group,
    latest_record_per_key,
    multi_key_sort,
    surrogate_key,
    top_per_key,
)
from countrylake.operators.reshape import (
    grid_crop,
    matrix_to_series,
    melt_series,
    ranking_text_table,
)
from countrylake.operators.resolve import (
    alias_full_join,
    attach_code,
    broadcast_codes,
    code_by_alias,
    code_by_name,
    country_lookup,
    lookup_row_bound,
    match_count_audit,
    seed_code_table,
    unmatched_names,
)
from countrylake.operators.unions import concat_batches, tagged_union

__all__ = [
    "ConstraintViolation",
    "alias_full_join",
    "allowlist_filter",
    "assert_constraints",
    "attach_code",
    "broadcast_codes",
    "bounded_broadcast",
    "code_by_alias",
    "code_by_name",
    "concat_batches",
    "conform_schema",
    "country_lookup",
    "distinct_on_key",
    "drop_by_name",
    "drop_by_position",
    "drop_missing_values",
    "drop_null_or_zero",
    "grid_crop",
    "join_latest_period",
    "key_constraint_check",
    "latest_period_per_group",
    "latest_record_per_key",
    "lookup_row_bound",
    "match_count_audit",
    "matrix_to_series",
    "melt_series",
    "multi_key_sort",
    "nan_to_null_columns",
    "normalize_schema",
    "ranking_text_table",
    "rename_columns",
    "seed_code_table",
    "select_rename",
    "surrogate_key",
    "tagged_union",
    "top_per_key",
    "unmatched_names",
]
