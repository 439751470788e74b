"""Country name resolution: the alias lookup and attaching ISO-3 codes to feeds.

Feeds spell countries their own way.  The lookup pairs every canonical country with
each of its aliases; a feed row gets the code of the lookup entries whose name equals
its country name exactly.  The lookup is dimension-sized, so it is reduced to one row
per name and broadcast after a size check; fact rows never shuffle for the codes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.functions.numbers import coalesce_name
from countrylake.operators.joins import bounded_broadcast

ALIAS = "alias"
NAME = "name"


def alias_full_join(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Full outer join of countries to aliases on ``name = canonical_name``, exactly.

    Countries without aliases keep a row with NULL alias columns; aliases whose
    canonical name is no country keep a row with NULL country columns.
    """
    c = countries.select("id", "iso", "name", "iso3")
    a = aliases.select("canonical_name", "alias")
    return c.join(a, c["name"] == a["canonical_name"], "full").select(
        c["id"], c["iso"], c["name"], c["iso3"], a["canonical_name"], a["alias"]
    )


def country_lookup(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per country and alias pairing, with the name feeds are matched against.

    ``knoema_country_name`` is the alias, or the country's own name when it has none.
    """
    pairs = alias_full_join(countries, aliases)
    return pairs.select(
        "id", "iso", "name", "iso3", coalesce_name("alias", "name").alias("knoema_country_name")
    )


def code_table(lookup: DataFrame, match: str = ALIAS) -> DataFrame:
    """Reduce the lookup to one ``(match_name, iso3)`` row per name.

    ``match="alias"`` matches feed names against ``knoema_country_name``;
    ``match="name"`` against canonical names only.  With several entries for a name
    the smallest non-NULL code wins, so a duplicate alias under a non-country does
    not hide the real code.
    """
    column = {ALIAS: "knoema_country_name", NAME: "name"}[match]
    return (
        lookup.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_match_name"))
        .agg(F.min("iso3").alias("_iso3"))
    )


def seed_code_table(
    countries: DataFrame, aliases: DataFrame, match: str = ALIAS, row_bound: int | None = None
) -> DataFrame:
    """The same table as ``code_table(country_lookup(countries, aliases), match)``, built
    without the full outer join.

    By canonical name it is the countries alone.  By alias it is every alias with the
    code of its country (NULL when the canonical name is no country), plus every
    country that has no alias, under its own name.  Both joins broadcast the other
    seed list, whose size ``row_bound`` proves (else it is counted).
    """
    c = countries.select(F.col("name").alias("_name"), F.col("iso3").alias("_code"))
    if match == NAME:
        pairs = c.select(F.col("_name").alias("_match_name"), "_code")
    else:
        a = aliases.select("canonical_name", "alias")
        named = a.join(bounded_broadcast(c, row_bound=row_bound), a["canonical_name"] == c["_name"], "left")
        via_alias = named.select(coalesce_name("alias", "_name").alias("_match_name"), "_code")
        lonely = c.join(
            bounded_broadcast(a.select("canonical_name"), row_bound=row_bound),
            c["_name"] == a["canonical_name"],
            "left_anti",
        )
        pairs = via_alias.unionByName(lonely.select(F.col("_name").alias("_match_name"), "_code"))
    return pairs.where(F.col("_match_name").isNotNull()).groupBy("_match_name").agg(F.min("_code").alias("_iso3"))


def lookup_row_bound(countries: DataFrame, aliases: DataFrame) -> int:
    """An upper bound on the rows of any code table built from these seed lists.

    A code table has one row per distinct name, and every name is a country name or
    an alias, so it has at most as many rows as both lists together.
    """
    return countries.count() + aliases.count()


def broadcast_codes(lookup: DataFrame, match: str = ALIAS, row_bound: int | None = None) -> DataFrame:
    """The code table with a match flag, hinted for broadcast once its size is checked.

    Build it once and pass it as ``codes`` to several ``attach_code`` calls to check
    the size only once; ``row_bound`` (see ``lookup_row_bound``) spares the count.
    """
    return bounded_broadcast(code_table(lookup, match).withColumn("_matched", F.lit(True)), row_bound=row_bound)


def attach_code(
    df: DataFrame,
    lookup: DataFrame | None,
    name_column: str,
    match: str = ALIAS,
    code_column: str = "country_code",
    matched_column: str | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Add ``code_column``: the ISO-3 code of the lookup entries matching the name.

    A left join against the broadcast code table: the row count never changes and
    unmatched rows get NULL.  ``matched_column``, when given, flags rows whose name
    found an entry, even one whose code is NULL.  ``codes`` may carry a table built
    by ``broadcast_codes`` in place of ``lookup``.
    """
    if codes is None:
        codes = broadcast_codes(lookup, match)
    joined = df.join(codes, df[name_column] == codes["_match_name"], "left")
    extra = [F.col("_iso3").alias(code_column)]
    if matched_column:
        extra.append(F.coalesce(F.col("_matched"), F.lit(False)).alias(matched_column))
    return joined.select(*[df[c] for c in df.columns], *extra)


def code_by_alias(df: DataFrame, lookup: DataFrame, name_column: str = "country", **kw) -> DataFrame:
    """Attach codes by matching names to aliases (or own names of alias-less countries)."""
    return attach_code(df, lookup, name_column, ALIAS, **kw)


def code_by_name(df: DataFrame, lookup: DataFrame, name_column: str = "country", **kw) -> DataFrame:
    """Attach codes by matching canonical country names only; aliases are ignored."""
    return attach_code(df, lookup, name_column, NAME, **kw)


def match_count_audit(coded: Mapping[str, DataFrame], matched_column: str = "_matched") -> DataFrame:
    """``(table_name, updated_rows)``: rows per coded table whose name found an entry.

    Each input must carry the boolean ``matched_column`` from ``attach_code``.  Every
    table is reduced to one count before the union, so nothing but counts moves.
    """
    parts = [
        df.agg(F.count_if(F.col(matched_column)).alias("updated_rows")).select(
            F.lit(name).alias("table_name"), "updated_rows"
        )
        for name, df in coded.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_names(
    sources: Mapping[str, tuple[DataFrame, str, str]], codes: Mapping[str, DataFrame]
) -> DataFrame:
    """``(source, name, rows)`` for names that match no lookup entry exactly.

    ``sources`` maps a source label to ``(frame, name_column, match)``, ``codes`` each
    kind of match to its code table.  Names are anti-joined against that and counted with a partial
    aggregation, so a hot name never gathers its rows in one task.  NULL names form
    one row with name NULL.
    """
    parts = []
    for label, (df, column, match) in sources.items():
        names = codes[match]
        misses = df.select(F.col(column).alias("name")).join(
            names, F.col("name") == names["_match_name"], "left_anti"
        )
        parts.append(
            misses.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(label).alias("source"), "name", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
