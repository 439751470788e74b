"""Spark SQL definitions of the published catalog views.

Catalog views store a query, not a frame, so the regional views are restated here in
Spark SQL over the warehouse tables; they then always read the current version of
each table.  They follow the DataFrame definitions in ``views`` rule for rule, and
the tests check that both give the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from countrylake.plans.regions import GULF_STATES, INDICATOR_METRICS, SERIES_VARIABLES
from countrylake.sinks.tables import sql_literal


@dataclass(frozen=True)
class Layout:
    """Namespaces of the warehouse: loaded feeds, internal sheets, and the published layer."""

    external: str = "external_data"
    internal: str = "internal_data"
    public: str = "warehouse"


def _in(values: Sequence[str]) -> str:
    return "(" + ", ".join(sql_literal(v) for v in values) + ")"


def _round(expr: str, scale: int) -> str:
    return (
        f"CASE WHEN isnan({expr}) THEN {expr} WHEN abs({expr}) >= 1e19 THEN {expr} "
        f"ELSE CAST(round(CAST({expr} AS DECIMAL(38,18)), {scale}) AS DOUBLE) END"
    )


def proper_country_sql(layout: Layout) -> str:
    return f"""
SELECT c.id, c.iso, c.name, c.iso3, coalesce(m.alias, c.name) AS knoema_country_name
FROM {layout.public}.country_data c FULL JOIN {layout.public}.country_name_mapping m ON c.name = m.canonical_name"""


# Per series table: (tag, table, country column, variable column).
SERIES_SOURCES = (
    ("burglary", "knoema_burglary", "location", "variable"),
    ("crime", "knoema_crime", "country", "indicator"),
    ("homicide", "knoema_homicide", "country", "indicator"),
)


def _regional_series_union(
    layout: Layout, countries: Sequence[str], variables: Mapping[str, Sequence[str]]
) -> str:
    parts = []
    for tag, table, country, variable in SERIES_SOURCES:
        parts.append(
            f"""SELECT {sql_literal(tag)} AS table_name, country_code, {country} AS country, {variable} AS variable,
       date, {_round('value', 0)} AS value
FROM {layout.external}.{table}
WHERE {country} IN {_in(countries)} AND {variable} IN {_in(variables[tag])}
  AND value IS NOT NULL AND NOT isnan(value)"""
        )
    return "\nUNION ALL\n".join(parts)


def regional_series_history_sql(
    layout: Layout, countries: Sequence[str] = GULF_STATES, variables: Mapping[str, Sequence[str]] = SERIES_VARIABLES
) -> str:
    return f"""
SELECT table_name, country_code, country, variable, date, max(value) AS value
FROM ({_regional_series_union(layout, countries, variables)}) rows
GROUP BY table_name, country_code, country, variable, date"""


def regional_series_latest_sql(
    layout: Layout, countries: Sequence[str] = GULF_STATES, variables: Mapping[str, Sequence[str]] = SERIES_VARIABLES
) -> str:
    return f"""
SELECT table_name, country_code, country, variable, top.date AS date, top.value AS value
FROM (
  SELECT table_name, country_code, country, variable, max(struct(date, value)) AS top
  FROM ({_regional_series_union(layout, countries, variables)}) rows
  GROUP BY table_name, country_code, country, variable) latest"""


def regional_incidents_sql(layout: Layout, countries: Sequence[str] = GULF_STATES) -> str:
    return f"""
SELECT country_txt AS country, country_code, eventdate, region_txt AS region, provstate, city, latitude, longitude,
  location, summary, attacktype1_txt AS attack_type_1, attacktype2_txt AS attack_type_2, targtype1_txt AS target_type,
  targsubtype1_txt AS target_subtype_1, targsubtype2_txt AS target_subtype_2, corp1, target1,
  natlty1_txt AS nationality, corp2, target2, gname, motive, weaptype1_txt AS weapon_type,
  weapdetail AS weapon_detail, nanvl(nkill, CAST(NULL AS DOUBLE)) AS number_killed,
  nanvl(nwound, CAST(NULL AS DOUBLE)) AS number_wounded, propcomment, addnotes, scite1, scite2, scite3, dbsource
FROM {layout.external}.global_terrorism_db
WHERE country_txt IN {_in(countries)}"""


CRIME_SOURCES = (
    ("homicide", "unodc_homicide"),
    ("violent_crime", "unodc_violent_crime"),
    ("corruption", "unodc_corruption"),
)


def regional_crime_stats_sql(layout: Layout, countries: Sequence[str] = GULF_STATES) -> str:
    parts = [
        f"""SELECT {sql_literal(tag)} AS table_name, iso3_code, country, indicator, dimension, category, sex, year,
       measurement, {_round('value', 0)} AS value
FROM {layout.external}.{table} WHERE country IN {_in(countries)}"""
        for tag, table in CRIME_SOURCES
    ]
    return "\n" + "\nUNION ALL\n".join(parts)


def _indicator_rows(layout: Layout, countries: Sequence[str], metrics: Sequence[str]) -> str:
    return f"""SELECT * FROM {layout.external}.worldbank_crime_terror
WHERE country IN {_in(countries)} AND metric IN {_in(metrics)}"""


def regional_indicators_sql(
    layout: Layout, countries: Sequence[str] = GULF_STATES, metrics: Sequence[str] = INDICATOR_METRICS
) -> str:
    rounded = _round("nanvl(value, CAST(NULL AS DOUBLE))", 2)
    return f"""
SELECT country_code, country, metric, year, value FROM (
  SELECT country_code, country, metric, year, {rounded} AS value
  FROM ({_indicator_rows(layout, countries, metrics)}) kept) rounded
WHERE value IS NOT NULL AND value <> 0"""


def regional_indicators_latest_sql(
    layout: Layout, countries: Sequence[str] = GULF_STATES, metrics: Sequence[str] = INDICATOR_METRICS
) -> str:
    return f"""
SELECT k.country, k.country_code, k.year, k.metric, coalesce(nanvl(k.value, 0.0D), 0.0D) AS value
FROM ({_indicator_rows(layout, countries, metrics)}) k
JOIN (SELECT metric, max(year) AS latest_year FROM ({_indicator_rows(layout, countries, metrics)}) r GROUP BY metric) l
  ON k.metric = l.metric AND k.year = l.latest_year"""


# The warehouse tables that each view reads.
VIEW_TABLES = {
    "proper_country": ("country_data", "country_name_mapping"),
    "knoema_middle_east_data_full": tuple(table for _, table, _, _ in SERIES_SOURCES),
    "knoema_middle_east_data_latest_record": tuple(table for _, table, _, _ in SERIES_SOURCES),
    "terrorism_middle_east": ("global_terrorism_db",),
    "unodc_middle_east": tuple(table for _, table in CRIME_SOURCES),
    "worldbank_middle_east": ("worldbank_crime_terror",),
    "worldbank_middle_east_2": ("worldbank_crime_terror",),
}


# Published view name -> (definition, name of the job whose rows it returns).
def published_views(layout: Layout, include_undeployed: bool = False) -> dict[str, str]:
    """The deployed views and their SQL; ``worldbank_middle_east_2`` only on request."""
    views = {
        "proper_country": proper_country_sql(layout),
        "knoema_middle_east_data_full": regional_series_history_sql(layout),
        "knoema_middle_east_data_latest_record": regional_series_latest_sql(layout),
        "terrorism_middle_east": regional_incidents_sql(layout),
        "unodc_middle_east": regional_crime_stats_sql(layout),
        "worldbank_middle_east": regional_indicators_sql(layout),
    }
    if include_undeployed:
        views["worldbank_middle_east_2"] = regional_indicators_latest_sql(layout)
    return views
