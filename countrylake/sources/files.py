"""File scans: CSV and XLSX workbooks.

CSV goes through Spark's own reader.  Workbooks are zip archives of XML; one task
reads each file's first sheet into rows with the standard
library and binds it by the file's own header; types are applied as Spark expressions.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countrylake.operators.columns import normalize_schema
from countrylake.session import ship_to_executors

CSV_SUFFIXES = (".csv",)
WORKBOOK_SUFFIXES = (".xlsx",)
_ROWS_PER_BATCH = 5_000


def _check_suffix(paths: Sequence[str], allowed: tuple[str, ...]) -> None:
    for p in paths:
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if "." in name and not name.lower().endswith(allowed):
            raise ValueError(f"unsupported file type: {p} (expected {', '.join(allowed)})")


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read header-bearing CSV files into a typed table.

    Types are inferred by Spark; integers become ``bigint``, fractions ``double``,
    and everything else stays text: dates, ``true``, ``NA``, and integers too long
    for ``bigint``.  Quoted fields may hold commas and doubled quotes.  ``null_tokens``
    opts in further missing-value markers.  Non-CSV files are rejected.

    Every file is read by its own header, whatever the order of its columns; case counts for
    nothing.  A column that a file lacks is NULL there.  With a ``schema``, further columns are
    left out.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    _check_suffix(paths, CSV_SUFFIXES)
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line)
    groups = [(group, reader.csv(group).columns) for group in _files_by_header(spark, paths)]
    if schema is None:
        schema = _inferred_schema(reader.option("inferSchema", True), groups)
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = {f.name.lower(): f for f in schema}
    df = None
    for group, names in groups:  # each file's columns go by its own header
        own = T.StructType([T.StructField(n, fields[n.lower()].dataType if n.lower() in fields else T.StringType()) for n in names])
        rows = reader.schema(own).csv(group)
        rows = rows.select(*[F.col(f"`{n}`").alias(fields[n.lower()].name) for n in names if n.lower() in fields])
        df = rows if df is None else df.unionByName(rows, allowMissingColumns=True)
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns]
    df = df.select("*", *absent).select(*[f"`{f.name}`" for f in schema])
    if null_tokens:
        tokens = list(null_tokens)
        df = df.select(
            *[
                F.when(F.col(f"`{f.name}`").isin(tokens), None).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    return normalize_schema(df)


def _files_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The paths to scan together: all as they are given when every file has the same first line, else one list a header."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place")
    )
    starts = lines.where(F.col("_metadata.file_block_start") == 0)
    headers = starts.groupBy("path").agg(F.rtrim(F.min_by("value", "place"), F.lit("\r")).alias("header")).cache()
    try:
        if headers.select("header").distinct().limit(2).count() < 2:
            return [paths]
        groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("files")).orderBy("files").collect()
    finally:
        headers.unpersist()
    return [[unquote(file) for file in row["files"]] for row in groups]


def _inferred_schema(reader: DataFrameReader, groups: list[tuple[list[str], list[str]]]) -> T.StructType:
    """Names in the order in which files bring them, each with the narrowest type that holds it in every file."""
    ranks = {T.IntegerType(): 1, T.LongType(): 1, T.DoubleType(): 2}
    found: dict[str, tuple[str, int]] = {}
    for group, _ in groups:
        rows = reader.csv(group)
        for field in rows.schema:
            name, rank = found.get(field.name.lower(), (field.name, 0))
            own = ranks.get(field.dataType, 3)
            if own == 3 and len(groups) > 1 and rows.where(F.col(f"`{field.name}`").isNotNull()).isEmpty():
                own = 0  # a column without values fits any type
            found[field.name.lower()] = (name, max(rank, own))
    kinds = {0: T.StringType(), 1: T.LongType(), 2: T.DoubleType(), 3: T.StringType()}
    return T.StructType([T.StructField(name, kinds[rank]) for name, rank in found.values()])


# ---------------------------------------------------------------------------
# Workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """The text of a string item: one piece, or several formatted ones; reading aids are no part of it."""
    pieces = [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)]
    return "".join(t.text or "" for t in pieces)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL_NS)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def workbook_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Row number and cells, as text, of each stored row of a workbook's first sheet; skipped cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        number = 0
        with z.open(_first_sheet_path(z)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag == f"{{{_NS['m']}}}row":
                    number = int(row.get("r", number + 1))
                    yield number, _cells(row, shared)
                    row.clear()


def _cells(row, shared: list[str]) -> list[str | None]:
    cells: list[str | None] = []
    for c in row.findall("m:c", _NS):
        place = _column_index(c.get("r")) if c.get("r") else len(cells)
        cells += [None] * (place - len(cells))
        kind, v = c.get("t", "n"), c.findtext("m:v", None, _NS) or None  # an empty value is none
        if kind == "inlineStr":
            node = c.find("m:is", _NS)
            v = None if node is None else _text_of(node)
        elif v is not None and kind == "s":
            v = shared[int(v)]
        elif v is not None and kind == "b":
            v = "TRUE" if v == "1" else "FALSE"
        cells.append(v)
    return cells


class MissingColumn(ValueError):
    """A workbook's header lacks a requested column."""


def _bound_rows(columns: list[str], header_row: int):
    """(file_id, file_name, content) to the wanted cells of each row below the header, found by the file's own header."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, name, content in batch.itertuples(index=False):
                places, rows = None, []
                for number, cells in workbook_rows(bytes(content)):
                    if number == header_row:
                        header = [(h or "").lower() for h in cells]
                        missing = [c for c in columns if c.lower() not in header]
                        if missing:
                            raise MissingColumn(f"{name} has no column {', '.join(missing)}")
                        places = [header.index(c.lower()) for c in columns]
                    elif number > header_row and places is not None:
                        rows.append((file_id, name, number, [cells[i] if i < len(cells) else None for i in places]))
                        if len(rows) == _ROWS_PER_BATCH:
                            yield pd.DataFrame(rows, columns=["file_id", "file_name", "row_no", "cells"])
                            rows = []
                if places is None:
                    raise MissingColumn(f"{name} has no header row, so no column {', '.join(columns)}")
                yield pd.DataFrame(rows, columns=["file_id", "file_name", "row_no", "cells"])

    return run


def workbook_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_id, file_name, content)`` of the workbooks below ``paths``; a file's id is its path."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    _check_suffix(paths, WORKBOOK_SUFFIXES)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    return files.select(F.col("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def xlsx_scan(files: DataFrame, schema: T.StructType | str, header_row: int = 1) -> DataFrame:
    """The first sheet of every workbook as one typed table: ``file_id``, ``file_name``, ``row_no`` and ``schema``.

    ``files`` holds ``file_id``, ``file_name`` and ``content``, landed in a table or read by ``workbook_files``.  Each
    file's own header says which column is which, without regard to case or order; a file that lacks one fails the job
    with ``MissingColumn``.  Further columns are left out, text stays as it is, and empty cells are NULL.
    """
    ship_to_executors(files.sparkSession)
    wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    id_type = files.schema["file_id"].dataType.simpleString()
    rows = files.select("file_id", "file_name", "content").mapInPandas(
        _bound_rows(wanted.names, header_row), f"file_id {id_type}, file_name string, row_no int, cells array<string>"
    )
    return rows.select(
        "file_id", "file_name", "row_no",
        *[_typed(F.get("cells", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(wanted)],
    )


def _typed(cell: Column, kind: T.DataType) -> Column:
    """Workbooks store every number as a floating one, so integers may carry an exponent or a fraction of zero."""
    return cell.cast("double").cast(kind) if isinstance(kind, T.IntegralType) else cell.cast(kind)
