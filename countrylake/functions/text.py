"""Text expressions: title case, token removal and white-space tokenisation."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything else is a gap.
_WORD = r"[\p{L}\p{N}]+"
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
# Maximal runs of characters that are not Unicode white space (no-break space included).
_NON_SPACE_RUN = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Capitalise every run of letters and digits and lower-case the rest of it.

    Punctuation, spaces and other characters are kept and end a run, so
    ``GUINEA-BISSAU`` becomes ``Guinea-Bissau`` and ``COTE D'IVOIRE`` becomes
    ``Cote D'Ivoire``.  Spark's ``initcap`` only breaks on spaces, hence this form.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike("^" + _WORD),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def strip_token(c: Column | str, token: str = "GTI") -> Column:
    """Remove every occurrence of a literal token, case-sensitively."""
    return F.replace(_col(c), F.lit(token), F.lit(""))


def whitespace_tokens(c: Column | str) -> Column:
    """Split text at runs of Unicode white space; no empty tokens are produced."""
    return F.regexp_extract_all(_col(c), F.lit(_NON_SPACE_RUN), 0)


@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """Letters that decompose into one base letter and accents, and those base letters."""
    pairs = []
    for letter in map(chr, range(0xC0, 0x2000)):
        base = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
        if len(base) == 1 and base != letter:
            pairs.append((letter, base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_name(c: Column | str) -> Column:
    """A name without accents, in lower case, with one space for each run of other characters and none at its ends."""
    letters = F.regexp_replace(F.translate(_col(c), *_accents()), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(F.lower(letters), r"[^\p{L}\p{Nd}]+", " "))
