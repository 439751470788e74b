"""Text out of PDF reports; the small files are made up here."""

from __future__ import annotations

import zlib

import pytest
from folders import data_folder
from pyspark.sql import functions as F

from countrylake import jobs
from countrylake.sources.pages import page_scan, report_pages
from countrylake.sources.pdf import UnreadablePdf, pdf_pages

TEXTS = [
    (rb"BT /F1 9 Tf 1 0 0 1 56 800 Tm (One \(a\) \\ \226 \351) Tj 1 0 0 1 56 788 Tm [(Tw) -12 (o Tm \(b)] TJ ET", "One (a) \\ – é\nTwo Tm (b"),
    (rb"BT 1 0 0 1 5 8 Tm (a (nested) b) Tj 0 -12 Td <48692E> Tj ET", "a (nested) b\nHi."),
    (rb"BT ET", ""),
]


def pdf(streams, deflated=(True, False, True), broken=()):
    """A file whose page tree lists its pages in another order than they are stored in."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [3 0 R 10 0 R] >>", 3: b"<< /Type /Pages /Kids [14 0 R 12 0 R] >>"}
    for number, stream, flat in zip((14, 12, 10), streams, deflated, strict=True):
        data = b"broken" if number in broken else zlib.compress(stream) if flat else stream
        filtered = b" /Filter /FlateDecode" if flat or number in broken else b""
        objects[number] = b"<< /Type /Page /Contents %d 0 R >>" % (number + 1)
        objects[number + 1] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (len(data), filtered, data)
    out, table = b"%PDF-1.4\n", b"xref\n"
    for number, body in sorted(objects.items()):
        table += b"%d 1\n%010d 00000 n \n" % (number, len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    return out + table + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(out)


def test_pages_come_in_reading_order():
    assert list(pdf_pages(pdf([s for s, _ in TEXTS]))) == [(n, text) for n, (_, text) in enumerate(TEXTS)]
    with pytest.raises(UnreadablePdf):
        list(pdf_pages(b"%PDF-1.5 something else"))


def test_other_pages_are_not_decoded(spark, scratch_dir):
    content = pdf([s for s, _ in TEXTS], broken=(12, 10))
    with pytest.raises(zlib.error):
        list(pdf_pages(content))
    with open(f"{scratch_dir}/a.pdf", "wb") as out:
        out.write(content)
    assert [tuple(r)[1:] for r in page_scan(spark, scratch_dir, pages=[0]).collect()] == [(0, TEXTS[0][1])]


def test_landed_reports_hold_one_ranking_each(spark):
    folder = data_folder("sf0.01")
    files = spark.read.parquet(f"{folder}/report_files.parquet")
    pages = report_pages(files)
    headed = pages.where(F.col("text").contains("RANK COUNTRY SCORE CHANGE")).groupBy("file_name").agg(F.collect_list("page_no").alias("at"))
    found = [sorted(r["at"]) for r in headed.collect()]
    assert len(found) == files.count() and all(b == a + 1 for a, b in found)
    rows = jobs.report_file_rankings(spark, folder).collect()
    assert len(rows) > 20 * len(found) and all(r["report_year"] and 0 <= r["gti_score"] <= 10 for r in rows)
