"""Text of the pages of a PDF report.

Reads files with a plain cross-reference table whose fonts use the Windows Latin encoding, as reporting tools write them;
encrypted files and object streams are refused.  Only the pages asked for are decoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator

import regex

_REFERENCE = regex.compile(rb"(\d+)\s+\d+\s+R")
# A string, whose brackets may nest; a hexadecimal string; a new place with its height; a move to another line.
_SHOWN = regex.compile(
    rb"(?<text>\((?:[^()\\]++|\\.|(?&text))*+\))|<(?<hex>[0-9A-Fa-f\s]*)>|(?<height>[-+.\d]+)\s+Tm\b|(?<move>\bT[dD*])", regex.DOTALL
)
_ESCAPE = regex.compile(rb"\\([0-7]{1,3}|\r\n|.)", regex.DOTALL)
_SIGNS = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class UnreadablePdf(ValueError):
    """The file isn't a PDF of the kind that this module reads."""


class _Document:
    def __init__(self, content: bytes):
        self.content, self.places, trailer = content, {}, b""
        start = regex.search(rb"startxref\s+(\d+)\s+%%EOF\s*$", content)
        while start:
            at = int(start[1])
            table = regex.compile(rb"\s*xref\s+(.*?)trailer(.*?)startxref", regex.DOTALL).match(content, at)
            if not table:
                raise UnreadablePdf("no plain cross-reference table")
            first = 0
            for line in table[1].splitlines():
                cells = line.split()
                if len(cells) == 2:
                    first = int(cells[0])
                elif cells:
                    if cells[2] == b"n":
                        self.places.setdefault(first, int(cells[0]))
                    first += 1
            trailer = trailer or table[2]
            start = regex.search(rb"/Prev\s+(\d+)", table[2])
        if not trailer or b"/Encrypt" in trailer:
            raise UnreadablePdf("no trailer, or an encrypted file")
        self.root = self.links(trailer, b"Root")[0]

    def head(self, number: int) -> tuple[bytes, int]:
        """The dictionary of an object, and where it ends."""
        start = self.places[number]
        ends = [e for e in (self.content.find(mark, start) for mark in (b"stream", b"endobj")) if e >= 0]
        return self.content[start : min(ends)], min(ends)

    def links(self, head: bytes, key: bytes) -> list[int]:
        """The objects that an entry refers to."""
        found = regex.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", head)
        return [int(n) for n in _REFERENCE.findall(found[1])] if found else []

    def stream(self, number: int) -> bytes:
        head, end = self.head(number)
        start = end + len(b"stream") + (2 if self.content[end + 6 : end + 8] == b"\r\n" else 1)
        linked = self.links(head, b"Length")
        size = regex.search(rb"obj\s+(\d+)", self.head(linked[0])[0]) if linked else regex.search(rb"/Length\s+(\d+)", head)
        data = self.content[start : start + int(size[1])]
        return zlib.decompress(data) if b"/FlateDecode" in head else data

    def pages(self) -> Iterator[bytes]:
        """The dictionaries of all pages in reading order."""
        left = self.links(self.head(self.root)[0], b"Pages")
        while left:
            head, _ = self.head(left.pop())
            if b"/Kids" in head:
                left += reversed(self.links(head, b"Kids"))
            else:
                yield head


def _shown_lines(stream: bytes) -> Iterator[str]:
    line, height = b"", None
    for token in _SHOWN.finditer(stream):
        if token["text"] is not None:
            line += _ESCAPE.sub(lambda e: bytes([int(e[1], 8) & 255]) if e[1].isdigit() else _SIGNS.get(e[1], e[1]), token["text"][1:-1])
        elif token["hex"] is not None:
            digits = b"".join(token["hex"].split())
            line += bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode())
        elif token["move"] or token["height"] != height:
            if line:
                yield line.decode("cp1252", "replace")
            line, height = b"", token["height"]
    if line:
        yield line.decode("cp1252", "replace")


def pdf_pages(content: bytes, pages: Collection[int] | None = None) -> Iterator[tuple[int, str]]:
    """Number, from zero, and text of the chosen pages, or of all; lines are joined by line feeds."""
    document = _Document(content)
    for number, head in enumerate(document.pages()):
        if pages is None or number in pages:
            yield number, "\n".join(_shown_lines(b"\n".join(map(document.stream, document.links(head, b"Contents")))))
