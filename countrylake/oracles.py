"""Independent DuckDB statements of what the jobs return, used to test them.

Each constant is one DuckDB ``SELECT`` over the raw input tables registered as views
under their own names (``countries``, ``incidents``, ...).  They restate each job's
rules in plain SQL, without any of the library's code, so a test can run both and
compare the rows.  Shared steps are CTE fragments joined into each statement.
"""

from __future__ import annotations

from countrylake.plans.regions import (
    BURGLARY_AND_CRIME_VARIABLES,
    CRIME_INDICATORS,
    GULF_STATES,
    HOMICIDE_VARIABLES,
    INDICATOR_METRICS,
)


def _list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


GULF = _list(GULF_STATES)
METRICS = _list(INDICATOR_METRICS)

# Unicode white space, as Java's (?U)\s: controls 9-13, space, NEL, no-break space and the Z separators.
NON_SPACE_RUN = r"[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def _title(expr: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all(" + expr + r", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), "
        r"lambda p: CASE WHEN regexp_matches(p, '^[\p{L}\p{N}]') THEN upper(substr(p, 1, 1)) || lower(substr(p, 2)) "
        "ELSE p END), '')"
    )


def _round(expr: str, scale: int) -> str:
    return (
        f"(CASE WHEN isnan({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE) END)"
    )


def _nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


LOOKUP_CTES = f"""
seeded AS (
  SELECT id, iso, {_title('name')} AS name, nicename, iso3, numcode, phonecode FROM countries
),
lookup AS (
  SELECT s.id, s.iso, s.name, s.iso3, coalesce(a.alias, s.name) AS knoema_country_name
  FROM seeded s FULL JOIN country_aliases a ON s.name = a.canonical_name
),
alias_codes AS (
  SELECT knoema_country_name AS match_name, min(iso3) AS iso3 FROM lookup
  WHERE knoema_country_name IS NOT NULL GROUP BY 1
),
name_codes AS (
  SELECT name AS match_name, min(iso3) AS iso3 FROM lookup WHERE name IS NOT NULL GROUP BY 1
)"""

SERIES_CTES = """
series_rows AS (
  SELECT dataset, country, variable, measure, frequency,
         CAST(strptime(substr(period, 2), '%Y_%m_%d') AS DATE) AS date, value
  FROM series_wide UNPIVOT INCLUDE NULLS (value FOR period IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
)"""

OBSERVATION_JSON = '[{"indicator":{"value":"VARCHAR"},"country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]'

INDICATOR_CTES = f"""
latest_pages AS (
  SELECT * FROM indicator_payloads
  QUALIFY row_number() OVER (PARTITION BY indicator_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
page_obs AS (
  SELECT indicator_id, page, unnest(arr) AS o FROM (
    SELECT indicator_id, page, from_json(json_extract(payload, '$[1]'), '{OBSERVATION_JSON}') AS arr
    FROM latest_pages WHERE json_type(json_extract(payload, '$[1]')) = 'ARRAY')
),
indicator_rows AS (
  SELECT o.indicator.value AS metric, o.country.value AS country,
         CASE WHEN regexp_full_match(o.date, '[0-9]{{4}}') THEN make_date(TRY_CAST(o.date AS INTEGER), 1, 1) END AS year,
         o.value AS value
  FROM page_obs
)"""

RANKING_CTES = f"""
page_lines AS (
  SELECT page_id, file_name, report_year, page_no,
         unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no
  FROM ranking_pages
),
line_tokens AS (
  SELECT *, regexp_extract_all(line, '{NON_SPACE_RUN}') AS t FROM page_lines WHERE line_no >= 3
),
ranking_lines AS (
  SELECT file_name, report_year, page_no, CAST(line_no AS INTEGER) AS line_no,
         t[1] AS rank, t[2] AS country, t[3] AS score, t[4] AS change
  FROM line_tokens WHERE len(t) = 4
),
ranking_typed AS (
  SELECT file_name, report_year, page_no, line_no, country,
         CASE WHEN regexp_full_match(rank, '[+-]?[0-9]+') THEN TRY_CAST(rank AS INTEGER) END AS gti_rank,
         CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(score AS DOUBLE) END AS gti_score,
         CASE WHEN regexp_full_match(replace(change, 'GTI', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(replace(change, 'GTI', '') AS DOUBLE) END AS changeinscore_yoy
  FROM ranking_lines
),
ranking_rows AS (
  SELECT file_name, report_year, gti_rank, country, gti_score, changeinscore_yoy FROM ranking_typed
  WHERE gti_rank IS NOT NULL AND gti_score IS NOT NULL AND changeinscore_yoy IS NOT NULL
)"""

INCIDENT_ROWS_CTE = f"""
incident_rows AS (
  SELECT country_txt, region_txt, provstate, city,
         {_nan_null('latitude')} AS latitude, {_nan_null('longitude')} AS longitude,
         location, summary, attacktype1_txt, attacktype2_txt, targtype1_txt, targsubtype1_txt,
         targsubtype2_txt, corp1, target1, natlty1_txt, corp2, target2, gname, motive, weaptype1_txt,
         weapdetail, {_nan_null('nkill')} AS nkill, {_nan_null('nwound')} AS nwound, propcomment,
         addnotes, scite1, scite2, scite3, dbsource,
         make_date(iyear, CASE WHEN imonth = 0 THEN 1 ELSE imonth END, CASE WHEN iday = 0 THEN 1 ELSE iday END)
           AS eventdate
  FROM incidents
)"""

INCIDENTS_CODED_CTE = """
incidents_coded AS (
  SELECT i.*, c.iso3 AS country_code FROM incident_rows i LEFT JOIN alias_codes c ON i.country_txt = c.match_name
)"""

SHEET_CTES = """
sheet_values AS (
  SELECT fetch_id, range_name, CAST(from_json(payload, '{"values":[["VARCHAR"]]}')."values" AS VARCHAR[][]) AS v
  FROM sheet_payloads
),
sheet_grid AS (
  SELECT fetch_id, range_name, CAST(row_no AS INTEGER) AS row_no,
         list_transform(range(w), lambda i: r[i + 1]) AS cells
  FROM (
    SELECT fetch_id, range_name, unnest(v) AS r, generate_subscripts(v, 1) AS row_no,
           list_max(list_transform(v, lambda x: coalesce(len(x), 0))) AS w
    FROM sheet_values WHERE len(v) > 0)
)"""

INCIDENT_VIEW_TAIL = """eventdate, region_txt AS region, provstate, city, latitude, longitude,
  location, summary, attacktype1_txt AS attack_type_1, attacktype2_txt AS attack_type_2, targtype1_txt AS target_type,
  targsubtype1_txt AS target_subtype_1, targsubtype2_txt AS target_subtype_2, corp1, target1,
  natlty1_txt AS nationality, corp2, target2, gname, motive, weaptype1_txt AS weapon_type,
  weapdetail AS weapon_detail, nkill AS number_killed, nwound AS number_wounded, propcomment, addnotes,
  scite1, scite2, scite3, dbsource"""
INCIDENT_VIEW_COLUMNS = "country_txt AS country, " + INCIDENT_VIEW_TAIL

SERIES_SELECTED = f"""
selected_series AS (
  SELECT s.dataset AS table_name, c.iso3 AS country_code, s.country, s.variable, s.date, {_round('s.value', 0)} AS value
  FROM series_rows s LEFT JOIN alias_codes c ON s.country = c.match_name
  WHERE s.country IN {GULF} AND s.value IS NOT NULL AND NOT isnan(s.value)
    AND ((s.dataset IN ('burglary', 'crime') AND s.variable IN {_list(BURGLARY_AND_CRIME_VARIABLES)})
      OR (s.dataset = 'homicide' AND s.variable IN {_list(HOMICIDE_VARIABLES)}))
)"""

REGIONAL_INDICATOR_ROWS = f"""
regional_indicator_rows AS (
  SELECT i.*, c.iso3 AS country_code FROM indicator_rows i LEFT JOIN name_codes c ON i.country = c.match_name
  WHERE i.country IN {GULF} AND i.metric IN {METRICS}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


SEED_DIMENSION_SQL = _with(LOOKUP_CTES) + "SELECT * FROM seeded"

TITLE_CASE_SQL = f"SELECT id, name, {_title('name')} AS title_name FROM countries"

COUNTRY_LOOKUP_SQL = _with(LOOKUP_CTES) + "SELECT * FROM lookup"

ALIAS_FULL_JOIN_SQL = _with(LOOKUP_CTES) + """
SELECT s.id, s.iso, s.name, s.iso3, a.canonical_name, a.alias
FROM seeded s FULL JOIN country_aliases a ON s.name = a.canonical_name"""

ALLOWLIST_FILTER_SQL = f"SELECT * FROM crime_stats WHERE country IN {GULF} AND indicator IN {_list(CRIME_INDICATORS)}"

DROP_MISSING_VALUES_SQL = _with(SERIES_CTES) + "SELECT * FROM series_rows WHERE value IS NOT NULL AND NOT isnan(value)"

DROP_NULL_OR_ZERO_SQL = _with(INDICATOR_CTES) + f"""
SELECT metric, country, year, value FROM (
  SELECT metric, country, year, {_round(_nan_null('value'), 2)} AS value FROM indicator_rows)
WHERE value IS NOT NULL AND value <> 0"""

MELT_SERIES_SQL = """
SELECT dataset, country, variable, measure, frequency, unit, period AS date, value
FROM series_wide UNPIVOT INCLUDE NULLS (value FOR period IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))"""

RANKING_TEXT_TABLE_SQL = _with(RANKING_CTES) + "SELECT file_name, page_no, line_no, rank, country, score, change FROM ranking_lines"

CONFORM_SCHEMA_SQL = _with(RANKING_CTES) + f"""
SELECT file_name, page_no, line_no,
  CASE WHEN regexp_full_match(rank, '[+-]?[0-9]+') THEN TRY_CAST(rank AS INTEGER) END AS gti_rank,
  country,
  CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(score AS DOUBLE) END AS gti_score,
  CASE WHEN regexp_full_match(change, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(change AS DOUBLE) END
    AS changeinscore_yoy
FROM ranking_lines"""

STRIP_TOKEN_SQL = _with(RANKING_CTES) + """
SELECT file_name, page_no, line_no, change, replace(change, 'GTI', '') AS change_clean FROM ranking_lines"""

WHITESPACE_TOKENS_SQL = f"""
SELECT page_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) - 1 AS INTEGER) AS line_no,
       regexp_extract_all(unnest(string_split(text, chr(10))), '{NON_SPACE_RUN}') AS tokens
FROM ranking_pages"""

YEAR_TO_DATE_SQL = """
SELECT year, CASE WHEN regexp_full_match(CAST(year AS VARCHAR), '[0-9]{4}') THEN make_date(CAST(year AS INTEGER), 1, 1) END
  AS year_date
FROM (SELECT DISTINCT year FROM crime_stats)"""

PARSE_DATE_SQL = "SELECT seq, updated, CAST(substr(updated, 1, 10) AS DATE) AS updated_date FROM quake_feed"

DATE_FROM_PARTS_SQL = """
SELECT eventid, iyear, imonth, iday,
  make_date(iyear, CASE WHEN imonth = 0 THEN 1 ELSE imonth END, CASE WHEN iday = 0 THEN 1 ELSE iday END) AS eventdate
FROM incidents"""

ROUND_HALF_AWAY_SQL = f"""
SELECT dataset, country, indicator, year, value, {_round('value', 0)} AS value_0, {_round('value', 2)} AS value_2
FROM crime_stats"""

NAN_TO_NULL_SQL = f"SELECT eventid, {_nan_null('nkill')} AS nkill, {_nan_null('nwound')} AS nwound FROM incidents"

NAN_TO_ZERO_SQL = """
SELECT eventid, CASE WHEN isnan(nkill) THEN 0.0 ELSE nkill END AS nkill,
       CASE WHEN isnan(nwound) THEN 0.0 ELSE nwound END AS nwound
FROM incidents"""

NORMALIZE_TIMESTAMP_SQL = """
SELECT seq, datetime, CAST(datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time FROM quake_feed"""

LATEST_PERIOD_PER_GROUP_SQL = _with(INDICATOR_CTES) + f"""
SELECT metric, max(year) AS latest_year FROM indicator_rows
WHERE country IN {GULF} AND metric IN {METRICS} GROUP BY metric"""

JOIN_LATEST_PERIOD_SQL = _with(INDICATOR_CTES) + f"""
, kept AS (SELECT * FROM indicator_rows WHERE country IN {GULF} AND metric IN {METRICS}),
latest AS (SELECT metric, max(year) AS latest_year FROM kept GROUP BY metric)
SELECT k.metric, k.country, k.year, k.value FROM kept k JOIN latest l ON k.metric = l.metric AND k.year = l.latest_year"""

DISTINCT_ON_KEY_SQL = """
SELECT * FROM crime_stats
QUALIFY row_number() OVER (
  PARTITION BY dataset, iso3_code, country, indicator, dimension, category, sex, age, year, measurement
  ORDER BY value DESC NULLS LAST, region DESC NULLS LAST, subregion DESC NULLS LAST, source DESC NULLS LAST) = 1"""

LATEST_RECORD_PER_KEY_SQL = """
SELECT * FROM quake_feed
QUALIFY row_number() OVER (
  PARTITION BY event_code ORDER BY CAST(updated AS TIMESTAMPTZ) DESC NULLS LAST, seq DESC) = 1"""

REGIONAL_SERIES_HISTORY_SQL = _with(LOOKUP_CTES, SERIES_CTES, SERIES_SELECTED) + """
SELECT table_name, country_code, country, variable, date, max(value) AS value FROM selected_series
GROUP BY table_name, country_code, country, variable, date"""

REGIONAL_SERIES_LATEST_SQL = _with(LOOKUP_CTES, SERIES_CTES, SERIES_SELECTED) + """
SELECT table_name, country_code, country, variable, date, value FROM selected_series
QUALIFY row_number() OVER (
  PARTITION BY table_name, country_code, country, variable ORDER BY date DESC, value DESC) = 1"""

MULTI_KEY_SORT_SQL = REGIONAL_SERIES_HISTORY_SQL + """
ORDER BY table_name ASC NULLS LAST, country_code ASC NULLS LAST, country ASC NULLS LAST, variable ASC NULLS LAST,
         date DESC NULLS FIRST"""

TAGGED_UNION_SQL = _with(SERIES_CTES) + "SELECT dataset AS table_name, country, variable, date, value FROM series_rows"

SELECT_RENAME_SQL = _with(INCIDENT_ROWS_CTE) + f"SELECT {INCIDENT_VIEW_COLUMNS} FROM incident_rows"

REGIONAL_INCIDENTS_SQL = _with(LOOKUP_CTES, INCIDENT_ROWS_CTE, INCIDENTS_CODED_CTE) + f"""
SELECT country_txt AS country, country_code, {INCIDENT_VIEW_TAIL}
FROM incidents_coded WHERE country_txt IN {GULF}"""

REGIONAL_CRIME_STATS_SQL = f"""
SELECT dataset AS table_name, iso3_code, country, indicator, dimension, category, sex,
       make_date(CAST(year AS INTEGER), 1, 1) AS year, measurement, {_round('value', 0)} AS value
FROM crime_stats WHERE country IN {GULF}"""

REGIONAL_INDICATORS_SQL = _with(LOOKUP_CTES, INDICATOR_CTES, REGIONAL_INDICATOR_ROWS) + f"""
SELECT country_code, country, metric, year, value FROM (
  SELECT country_code, country, metric, year, {_round(_nan_null('value'), 2)} AS value FROM regional_indicator_rows)
WHERE value IS NOT NULL AND value <> 0"""

REGIONAL_INDICATORS_LATEST_SQL = _with(LOOKUP_CTES, INDICATOR_CTES, REGIONAL_INDICATOR_ROWS) + """
, latest AS (SELECT metric, max(year) AS latest_year FROM regional_indicator_rows GROUP BY metric)
SELECT r.country, r.country_code, r.year, r.metric,
       CASE WHEN r.value IS NULL OR isnan(r.value) THEN 0.0 ELSE r.value END AS value
FROM regional_indicator_rows r JOIN latest l ON r.metric = l.metric AND r.year = l.latest_year"""

CODE_BY_ALIAS_SQL = _with(LOOKUP_CTES, RANKING_CTES) + """
SELECT r.*, c.iso3 AS country_code FROM ranking_rows r LEFT JOIN alias_codes c ON r.country = c.match_name"""

CODE_BY_NAME_SQL = _with(LOOKUP_CTES, INDICATOR_CTES) + """
SELECT i.*, c.iso3 AS country_code FROM indicator_rows i LEFT JOIN name_codes c ON i.country = c.match_name"""

MATCH_COUNT_AUDIT_SQL = _with(LOOKUP_CTES, SERIES_CTES, INDICATOR_CTES, RANKING_CTES) + """
SELECT 'global_terrorism_index' AS table_name, count(c.match_name) AS updated_rows
  FROM ranking_rows r LEFT JOIN alias_codes c ON r.country = c.match_name
UNION ALL
SELECT 'global_terrorism_db', count(c.match_name) FROM incidents i LEFT JOIN alias_codes c ON i.country_txt = c.match_name
UNION ALL
SELECT 'knoema_' || s.dataset, count(c.match_name)
  FROM series_rows s LEFT JOIN alias_codes c ON s.country = c.match_name GROUP BY s.dataset
UNION ALL
SELECT 'worldbank_crime_terror', count(c.match_name)
  FROM indicator_rows i LEFT JOIN name_codes c ON i.country = c.match_name"""

UNMATCHED_COUNTRY_NAMES_SQL = _with(LOOKUP_CTES, SERIES_CTES, INDICATOR_CTES, RANKING_CTES) + """
SELECT 'incidents' AS source, country_txt AS name, count(*) AS rows FROM incidents
  WHERE country_txt IS NULL OR country_txt NOT IN (SELECT match_name FROM alias_codes) GROUP BY 2
UNION ALL
SELECT 'ranking', country, count(*) FROM ranking_rows
  WHERE country IS NULL OR country NOT IN (SELECT match_name FROM alias_codes) GROUP BY 2
UNION ALL
SELECT 'series', country, count(*) FROM series_rows
  WHERE country IS NULL OR country NOT IN (SELECT match_name FROM alias_codes) GROUP BY 2
UNION ALL
SELECT 'indicators', country, count(*) FROM indicator_rows
  WHERE country IS NULL OR country NOT IN (SELECT match_name FROM name_codes) GROUP BY 2"""

INDICATOR_FETCH_SQL = """
WITH latest AS (
  SELECT * FROM indicator_payloads
  QUALIFY row_number() OVER (PARTITION BY indicator_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
first_pages AS (
  SELECT i.indicator_id, 1 AS page, coalesce(l.http_status, 404) AS http_status, l.payload
  FROM (SELECT DISTINCT indicator_id FROM indicator_payloads) i
  LEFT JOIN latest l ON l.indicator_id = i.indicator_id AND l.page = 1
),
more AS (
  SELECT indicator_id, unnest(range(2, TRY_CAST(json_extract_string(payload, '$[0].pages') AS INTEGER) + 1)) AS page
  FROM first_pages WHERE TRY_CAST(json_extract_string(payload, '$[0].pages') AS INTEGER) > 1
)
SELECT indicator_id, CAST(page AS INTEGER) AS page, CAST(http_status AS INTEGER) AS http_status, payload FROM first_pages
UNION ALL
SELECT m.indicator_id, CAST(m.page AS INTEGER), CAST(coalesce(l.http_status, 404) AS INTEGER), l.payload
FROM more m LEFT JOIN latest l ON l.indicator_id = m.indicator_id AND l.page = m.page"""

INDICATOR_JSON_FLATTEN_SQL = f"""
SELECT fetch_id, indicator_id, CAST(obs_no AS INTEGER) AS obs_no, o.indicator.value AS metric,
       o.country.value AS country, o.date AS date, o.value AS value
FROM (
  SELECT fetch_id, indicator_id, unnest(arr) AS o, generate_subscripts(arr, 1) - 1 AS obs_no FROM (
    SELECT fetch_id, indicator_id, from_json(json_extract(payload, '$[1]'), '{OBSERVATION_JSON}') AS arr
    FROM indicator_payloads WHERE json_type(json_extract(payload, '$[1]')) = 'ARRAY'))"""

WIDE_SERIES_SCAN_SQL = """
SELECT dataset, country, variable, measure, frequency, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM series_wide"""

SHEET_GRID_SCAN_SQL = _with(SHEET_CTES) + "SELECT * FROM sheet_grid"

GRID_CROP_SQL = _with(SHEET_CTES) + """
SELECT fetch_id, range_name, row_no, cells[2:] AS cells FROM sheet_grid
WHERE row_no > CASE WHEN starts_with(range_name, 'Acronyms') THEN 3 ELSE 1 END"""

ACRONYMS_DATASET_SQL = _with(SHEET_CTES) + """
SELECT cells[2] AS term, cells[3] AS overview, cells[4] AS description, cells[5] AS selected, cells[6] AS notes
FROM sheet_grid WHERE range_name = 'Acronyms!A1:ZZ' AND row_no > 3"""

PROJECT_ASSETS_DATASET_SQL = _with(SHEET_CTES) + """
SELECT cells[2] AS master_asset_list, cells[3] AS scope, cells[4] AS hotel, cells[5] AS notes
FROM sheet_grid WHERE range_name = 'Project Assets!A1:ZZ' AND row_no > 1"""

EARTHQUAKE_DATASET_SQL = """
SELECT CAST(datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS datetime, latitude, longitude, depth, mag, magtype, nst, gap,
       dmin, rms, net, event_code, updated, place, type, horizontalerror, deptherror, magerror, magnst, status,
       locationsource, magsource
FROM quake_feed"""

CRIME_STATS_DATASET_SQL = "SELECT * REPLACE (make_date(CAST(year AS INTEGER), 1, 1) AS year) FROM crime_stats"

RANKING_DATASET_SQL = _with(RANKING_CTES) + "SELECT * FROM ranking_rows"

INDICATOR_DATASET_SQL = _with(INDICATOR_CTES) + "SELECT * FROM indicator_rows"

SERIES_DATASET_SQL = _with(SERIES_CTES) + "SELECT * FROM series_rows"

INCIDENT_COUNTRY_YEAR_SUMMARY_SQL = _with(LOOKUP_CTES, INCIDENT_ROWS_CTE, INCIDENTS_CODED_CTE) + """
SELECT country_code, CAST(year(eventdate) AS INTEGER) AS year, count(*) AS incidents,
       coalesce(sum(nkill), 0.0) AS killed, coalesce(sum(nwound), 0.0) AS wounded
FROM incidents_coded GROUP BY 1, 2"""

_INCIDENT_REQUIRED = (
    "INT_ANY", "INT_IDEOL", "INT_LOG", "INT_MISC", "attacktype1", "attacktype1_txt", "country",
    "country_txt", "crit1", "crit2", "crit3", "dbsource", "extended", "gname", "iday",
    "imonth", "individual", "iyear", "property", "region", "region_txt", "success", "suicide",
    "targtype1", "targtype1_txt", "vicinity", "weaptype1", "weaptype1_txt",
)

KEY_CONSTRAINT_CHECK_SQL = (
    """
SELECT 'duplicate_key' AS "check", 'eventid' AS "column", CAST(eventid AS VARCHAR) AS value, count(*) AS violations
FROM incidents WHERE eventid IS NOT NULL GROUP BY eventid HAVING count(*) > 1
UNION ALL
SELECT 'null_key', 'eventid', NULL, count(*) FROM incidents WHERE eventid IS NULL HAVING count(*) > 0"""
    + "".join(
        f"""
UNION ALL
SELECT 'null_required', '{c}', NULL, count(*) FROM incidents WHERE "{c}" IS NULL HAVING count(*) > 0"""
        for c in _INCIDENT_REQUIRED
    )
)

QUAKE_STREAM_INGEST_SQL = """
SELECT CAST(datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS datetime, latitude, longitude, depth, mag, magtype, nst, gap,
       dmin, rms, net, event_code, updated, place, type, horizontalerror, deptherror, magerror, magnst, status,
       locationsource, magsource
FROM quake_feed
QUALIFY row_number() OVER (
  PARTITION BY event_code ORDER BY CAST(updated AS TIMESTAMPTZ) DESC NULLS LAST, seq DESC) = 1"""

PAYLOAD_STREAM_FLATTEN_SQL = _with(INDICATOR_CTES) + """
SELECT indicator_id, page, o.indicator.value AS metric, o.country.value AS country,
       CASE WHEN regexp_full_match(o.date, '[0-9]{4}') THEN make_date(TRY_CAST(o.date AS INTEGER), 1, 1) END AS year,
       o.value AS value
FROM page_obs"""

# Floating incident columns that the loaded table keeps; NaN in them becomes NULL.
_INCIDENT_KEPT_DOUBLES = (
    "latitude", "longitude", "specificity", "doubtterr", "multiple", "targsubtype1", "natlty1", "guncertain1",
    "weapsubtype1", "nkill", "nkillus", "nkillter", "nwound", "nwoundus", "nwoundte", "propextent", "propvalue",
)
_INCIDENT_EXCLUDED = (
    "eventid", "approxdate", "resolution", "iyear", "imonth", "iday", "extended", "alternative", "compclaim",
    "attacktype2", "attacktype3", "targtype2", "targsubtype2", "natlty2", "targtype3", "targsubtype3", "natlty3",
    "guncertain2", "guncertain3", "claimmode3", "nperps", "nperpcap", "claimed", "claimmode", "claim2", "claim3",
    "claimmode2",
)

INCIDENT_DATASET_SQL = (
    "SELECT * EXCLUDE (" + ", ".join(_INCIDENT_EXCLUDED) + ") REPLACE ("
    + ", ".join(f"{_nan_null(c)} AS {c}" for c in _INCIDENT_KEPT_DOUBLES)
    + """),
  make_date(iyear, CASE WHEN imonth = 0 THEN 1 ELSE imonth END, CASE WHEN iday = 0 THEN 1 ELSE iday END) AS eventdate
FROM incidents"""
)

# Query name -> DuckDB statement of its result.
EARTHQUAKE_EVENTS_CTE = """
earthquakes AS (
  SELECT * FROM quake_feed
  QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY CAST(updated AS TIMESTAMPTZ) DESC, seq DESC) = 1
)"""

EARTHQUAKE_COUNTRY_SUMMARY_SQL = _with(LOOKUP_CTES, EARTHQUAKE_EVENTS_CTE) + """
, named AS (
  SELECT e.event_code, max_by(struct_pack(code := c.iso3), length(c.match_name)) AS best
  FROM earthquakes e JOIN alias_codes c ON ends_with(e.place, ', ' || c.match_name) GROUP BY 1
)
SELECT best.code AS country_code, CAST(year(CAST(datetime AS TIMESTAMPTZ)) AS INTEGER) AS year, count(*) AS quakes,
       max(CASE WHEN NOT isnan(mag) THEN mag END) AS strongest
FROM earthquakes LEFT JOIN named USING (event_code) WHERE type = 'earthquake' GROUP BY ALL"""

REGIONAL_SCORECARD_SQL = f"""
WITH ranking AS ({RANKING_DATASET_SQL}),
found AS (
  SELECT 'knoema_' || table_name AS source, variable AS metric, country, date, value FROM ({REGIONAL_SERIES_HISTORY_SQL})
  UNION ALL SELECT 'unodc_' || table_name, indicator || ' ' || measurement, country, year, value FROM ({REGIONAL_CRIME_STATS_SQL})
  WHERE dimension = 'Total' AND category = 'Total' AND sex = 'Total'
  UNION ALL SELECT 'worldbank_crime_terror', metric, country, year, value FROM ({REGIONAL_INDICATORS_SQL})
  UNION ALL SELECT 'global_terrorism_index', 'gti_score', country, make_date(report_year, 1, 1), gti_score FROM ranking WHERE country IN {GULF}
),
dated AS (
  SELECT source, metric, country, date, max(value) AS value FROM found
  WHERE value IS NOT NULL AND NOT isnan(value) AND date IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY source, metric, country ORDER BY date DESC) AS n FROM dated)
SELECT a.source, a.metric, a.country, a.date, a.value, b.date AS previous_date, b.value AS previous_value,
       a.value - b.value AS change,
       CAST(1 + (SELECT count(*) FROM numbered o WHERE o.n = 1 AND o.source = a.source AND o.metric = a.metric AND o.value > a.value) AS INTEGER) AS region_rank
FROM numbered a LEFT JOIN numbered b ON a.source = b.source AND a.metric = b.metric AND a.country = b.country AND b.n = 2
WHERE a.n = 1"""

_KM = "12742.0 * asin(sqrt(least(1.0, sin(radians(e.latitude - s.latitude) / 2) ** 2 + cos(radians(s.latitude)) * cos(radians(e.latitude)) * sin(radians(e.longitude - s.longitude) / 2) ** 2)))"
_PLACED = "abs(latitude) <= 90 AND abs(longitude) <= 180"

SITE_EXPOSURE_SQL = _with(EARTHQUAKE_EVENTS_CTE) + f"""
, sites AS (SELECT DISTINCT latitude, longitude FROM incidents WHERE country_txt IN {GULF} AND {_PLACED}),
shocks AS (
  SELECT s.latitude, s.longitude, count(*) AS quakes, max(CASE WHEN NOT isnan(mag) THEN mag END) AS strongest, min({_KM}) AS nearest_km
  FROM sites s JOIN (SELECT * FROM earthquakes WHERE type = 'earthquake' AND {_PLACED}) e ON {_KM} <= 100 GROUP BY ALL
),
attacks AS (
  SELECT s.latitude, s.longitude, count(DISTINCT eventid) AS attacks
  FROM sites s JOIN (SELECT * FROM incidents WHERE {_PLACED}) e ON {_KM} <= 25 GROUP BY ALL
)
SELECT latitude, longitude, coalesce(quakes, 0) AS quakes, strongest, round(nearest_km, 6) AS nearest_km, coalesce(attacks, 0) AS attacks
FROM sites LEFT JOIN shocks USING (latitude, longitude) LEFT JOIN attacks USING (latitude, longitude)"""

ORACLES = {
    "earthquake_country_summary": EARTHQUAKE_COUNTRY_SUMMARY_SQL,
    "regional_scorecard": REGIONAL_SCORECARD_SQL,
    "seed_dimension": SEED_DIMENSION_SQL,
    "title_case": TITLE_CASE_SQL,
    "country_lookup": COUNTRY_LOOKUP_SQL,
    "alias_full_join": ALIAS_FULL_JOIN_SQL,
    "allowlist_filter": ALLOWLIST_FILTER_SQL,
    "drop_missing_values": DROP_MISSING_VALUES_SQL,
    "drop_null_or_zero": DROP_NULL_OR_ZERO_SQL,
    "melt_series": MELT_SERIES_SQL,
    "ranking_text_table": RANKING_TEXT_TABLE_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "strip_token": STRIP_TOKEN_SQL,
    "whitespace_tokens": WHITESPACE_TOKENS_SQL,
    "year_to_date": YEAR_TO_DATE_SQL,
    "parse_date": PARSE_DATE_SQL,
    "date_from_parts": DATE_FROM_PARTS_SQL,
    "round_half_away": ROUND_HALF_AWAY_SQL,
    "nan_to_null": NAN_TO_NULL_SQL,
    "nan_to_zero": NAN_TO_ZERO_SQL,
    "normalize_timestamp": NORMALIZE_TIMESTAMP_SQL,
    "latest_period_per_group": LATEST_PERIOD_PER_GROUP_SQL,
    "join_latest_period": JOIN_LATEST_PERIOD_SQL,
    "distinct_on_key": DISTINCT_ON_KEY_SQL,
    "key_constraint_check": KEY_CONSTRAINT_CHECK_SQL,
    "latest_record_per_key": LATEST_RECORD_PER_KEY_SQL,
    "multi_key_sort": MULTI_KEY_SORT_SQL,
    "tagged_union": TAGGED_UNION_SQL,
    "select_rename": SELECT_RENAME_SQL,
    "grid_crop": GRID_CROP_SQL,
    "code_by_alias": CODE_BY_ALIAS_SQL,
    "code_by_name": CODE_BY_NAME_SQL,
    "match_count_audit": MATCH_COUNT_AUDIT_SQL,
    "unmatched_country_names": UNMATCHED_COUNTRY_NAMES_SQL,
    "indicator_fetch": INDICATOR_FETCH_SQL,
    "indicator_json_flatten": INDICATOR_JSON_FLATTEN_SQL,
    "wide_series_scan": WIDE_SERIES_SCAN_SQL,
    "sheet_grid_scan": SHEET_GRID_SCAN_SQL,
    "earthquake_dataset": EARTHQUAKE_DATASET_SQL,
    "crime_stats_dataset": CRIME_STATS_DATASET_SQL,
    "incident_dataset": INCIDENT_DATASET_SQL,
    "ranking_dataset": RANKING_DATASET_SQL,
    "indicator_dataset": INDICATOR_DATASET_SQL,
    "series_dataset": SERIES_DATASET_SQL,
    "acronyms_dataset": ACRONYMS_DATASET_SQL,
    "project_assets_dataset": PROJECT_ASSETS_DATASET_SQL,
    "regional_series_history": REGIONAL_SERIES_HISTORY_SQL,
    "regional_series_latest": REGIONAL_SERIES_LATEST_SQL,
    "regional_incidents": REGIONAL_INCIDENTS_SQL,
    "regional_crime_stats": REGIONAL_CRIME_STATS_SQL,
    "regional_indicators": REGIONAL_INDICATORS_SQL,
    "regional_indicators_latest": REGIONAL_INDICATORS_LATEST_SQL,
    "incident_country_year_summary": INCIDENT_COUNTRY_YEAR_SUMMARY_SQL,
    "quake_stream_ingest": QUAKE_STREAM_INGEST_SQL,
    "payload_stream_flatten": PAYLOAD_STREAM_FLATTEN_SQL,
}
