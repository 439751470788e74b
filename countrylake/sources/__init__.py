"""Scans that turn landed files and payloads into typed DataFrames."""

from countrylake.sources.files import MissingColumn, csv_scan, workbook_files, xlsx_scan
from countrylake.sources.indicators import (
    empty_answers,
    http_transport,
    indicator_fetch,
    indicator_json_flatten,
    latest_fetch,
    latest_observations,
    replay_transport,
    slot_transport,
)
from countrylake.sources.pages import form_feed_pages, page_scan
from countrylake.sources.seed import default_seed, seed_aliases, seed_countries
from countrylake.sources.series import MissingDimension, period_columns, period_date, wide_series_scan
from countrylake.sources.sheets import sheet_grid_scan

__all__ = [
    "MissingColumn",
    "MissingDimension",
    "csv_scan",
    "default_seed",
    "empty_answers",
    "form_feed_pages",
    "http_transport",
    "indicator_fetch",
    "indicator_json_flatten",
    "latest_fetch",
    "latest_observations",
    "page_scan",
    "period_columns",
    "period_date",
    "replay_transport",
    "seed_aliases",
    "seed_countries",
    "sheet_grid_scan",
    "slot_transport",
    "wide_series_scan",
    "workbook_files",
    "xlsx_scan",
]
