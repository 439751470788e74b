"""Report page scans: document files to one row per page.

An extractor turns a file's bytes and the wanted page numbers into ``(page_no, text)`` pairs, so it needn't decode
the other pages.  ``pdf.pdf_pages`` reads PDF reports, ``form_feed_pages`` text dumps as ``pdftotext`` writes them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from countrylake.session import ship_to_executors
from countrylake.sources.pdf import pdf_pages

Extractor = Callable[[bytes, Collection[int] | None], Iterable[tuple[int, str]]]


def form_feed_pages(content: bytes, pages: Collection[int] | None = None) -> Iterator[tuple[int, str]]:
    """Pages of a UTF-8 text dump separated by form feeds (a trailing one is ignored)."""
    texts = content.decode("utf-8").split("\f")
    if texts[-1] == "":
        texts.pop()
    return ((number, text) for number, text in enumerate(texts) if pages is None or number in pages)


def report_pages(
    files: DataFrame, name_column: str = "file_name", extractor: Extractor = pdf_pages, pages: Sequence[int] | None = None
) -> DataFrame:
    """``(name, page_no, text)`` of the chosen zero-based pages, or of all, of every report in ``content``."""
    ship_to_executors(files.sparkSession)
    wanted = None if pages is None else frozenset(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in batch.itertuples(index=False):
                yield pd.DataFrame([(name, *page) for page in extractor(bytes(content), wanted)], columns=[name_column, "page_no", "text"])

    return files.select(name_column, "content").mapInPandas(extract, f"{name_column} string, page_no int, text string")


def page_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    extractor: Extractor = pdf_pages,
    pages: Sequence[int] | None = None,
    glob: str | None = None,
) -> DataFrame:
    """``(path, page_no, text)`` of the chosen pages, or of all, of every report file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return report_pages(reader.load(path if isinstance(path, str) else list(path)), "path", extractor, pages)
