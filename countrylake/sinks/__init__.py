"""Where the warehouse writes: replaced tables, views, SQL scripts and JDBC exports."""

from countrylake.sinks.jdbc import jdbc_sink
from countrylake.sinks.tables import (
    ensure_namespace,
    load_probe,
    replace_table,
    row_counts,
    sql_literal,
    table_property,
)
from countrylake.sinks.views import drop_view, publish_view, sql_file_transform

__all__ = [
    "drop_view",
    "ensure_namespace",
    "jdbc_sink",
    "load_probe",
    "publish_view",
    "replace_table",
    "row_counts",
    "sql_file_transform",
    "sql_literal",
    "table_property",
]
