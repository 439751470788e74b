"""countrylake: a country-level statistics warehouse built from Spark DataFrame operations.

The package ingests raw feeds (CSV and workbook exports, report page text, indicator
API payloads, wide series exports and spreadsheet ranges), cleans and reshapes them,
resolves feed-specific country spellings to ISO-3 codes, keys the tables and publishes
regional history and latest-value views.

Sub-packages:

* ``functions``  - column expressions (title case, exact rounding, date parsing, ...)
* ``operators``  - DataFrame -> DataFrame building blocks (filters, reshaping, joins, top-1)
* ``sources``    - scans that turn landed files and payloads into typed DataFrames
* ``sinks``      - table replacement, JDBC export, catalog views and SQL scripts
* ``plans``      - the datasets, regional views, analytics and the whole-warehouse refresh
* ``streaming``  - incremental ingestion of the seismic feed and of indicator payloads
"""

__version__ = "0.1.0"
