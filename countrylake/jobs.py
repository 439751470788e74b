"""Runnable jobs over a folder of raw input tables.

Each function takes a SparkSession and the folder that holds the raw Parquet tables
(``countries``, ``country_aliases``, ``incidents``, ``quake_feed``, ``crime_stats``,
``series_wide``, ``ranking_pages``, ``indicator_payloads``, ``sheet_payloads``) and
returns the DataFrame the job produces.  They compose the library's operators the
way the warehouse uses them; ``loads`` holds the jobs that write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake import operators as op
from countrylake.functions import (
    date_from_parts,
    nan_to_null,
    nan_to_zero,
    normalize_timestamp,
    parse_date,
    round_half_away,
    strip_token,
    title_case,
    whitespace_tokens,
    year_to_date,
)
from countrylake.plans import analytics, datasets, places, refresh, views
from countrylake.plans.published import Layout
from countrylake.plans.regions import CRIME_INDICATORS, GULF_STATES, INDICATOR_METRICS
from countrylake import streaming
from countrylake.session import read_table
from countrylake.sinks.tables import replace_table
from countrylake.sources import indicators as indicator_source
from countrylake.sources import series as series_source
from countrylake.sources import sheets as sheet_source
from countrylake.sources.files import xlsx_scan
from countrylake.sources.pages import report_pages
from countrylake.sources.seed import COUNTRY_REQUIRED, seed_aliases, seed_countries

# Columns the incident feed promises are never NULL; the key check's default.
INCIDENT_REQUIRED = (
    "INT_ANY", "INT_IDEOL", "INT_LOG", "INT_MISC", "attacktype1", "attacktype1_txt", "country",
    "country_txt", "crit1", "crit2", "crit3", "dbsource", "eventid", "extended", "gname", "iday",
    "imonth", "individual", "iyear", "property", "region", "region_txt", "success", "suicide",
    "targtype1", "targtype1_txt", "vicinity", "weaptype1", "weaptype1_txt",
)
CRIME_KEY = (
    "dataset", "iso3_code", "country", "indicator", "dimension", "category", "sex", "age", "year", "measurement",
)
WORKBOOK_SCHEMA = (
    "iso3_code string, country string, region string, subregion string, indicator string, dimension string, "
    "category string, sex string, age string, year bigint, measurement string, value double, source string"
)
# Names of a series' dimensions in the matrix exports; each source has its own.
MATRIX_DIMENSIONS = {
    "country": ["Country", "Location"], "variable": ["Variable", "Indicator"],
    "measure": ["Measure"], "frequency": ["Frequency"],
}
MELT_IDS = ("dataset", "country", "variable", "measure", "frequency", "unit")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.lookup_from_seed(_t(spark, folder, "countries"), _t(spark, folder, "country_aliases"))


def _codes(spark: SparkSession, folder: str, match: str) -> DataFrame:
    """The broadcast code table, its size bounded by the seed lists' row counts."""
    countries, aliases = _t(spark, folder, "countries"), _t(spark, folder, "country_aliases")
    bound = op.lookup_row_bound(countries, aliases)
    codes = op.seed_code_table(seed_countries(countries), seed_aliases(aliases), match, row_bound=bound)
    return op.bounded_broadcast(codes.withColumn("_matched", F.lit(True)), row_bound=bound)


def _ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    return op.ranking_text_table(_t(spark, folder, "ranking_pages"))


def _indicators_coded(spark: SparkSession, folder: str, regional: bool = False) -> DataFrame:
    rows = _regional_indicator_input(spark, folder) if regional else indicator_dataset(spark, folder)
    return op.attach_code(rows, None, "country", codes=_codes(spark, folder, "name"))


def _rankings_coded(spark: SparkSession, folder: str) -> DataFrame:
    rows = datasets.ranking_dataset(_t(spark, folder, "ranking_pages"))
    return op.attach_code(rows, None, "country", codes=_codes(spark, folder, "alias"))


def _incidents_coded(spark: SparkSession, folder: str) -> DataFrame:
    rows = datasets.incident_dataset(_t(spark, folder, "incidents"))
    return op.attach_code(rows, None, "country_txt", codes=_codes(spark, folder, "alias"))


def _series_coded(spark: SparkSession, folder: str) -> DataFrame:
    rows = datasets.series_dataset(_t(spark, folder, "series_wide"))
    return op.attach_code(rows, None, "country", codes=_codes(spark, folder, "alias"))


def _regional_indicator_input(spark: SparkSession, folder: str) -> DataFrame:
    payloads = _t(spark, folder, "indicator_payloads")
    return datasets.indicator_dataset(payloads, countries=GULF_STATES, metrics=INDICATOR_METRICS)


# --- scalar functions -------------------------------------------------------------


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Country names as given and title-cased."""
    c = _t(spark, folder, "countries")
    return c.select("id", "name", title_case("name").alias("title_name"))


def strip_change_token(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking change text with every literal ``GTI`` removed."""
    lines = _ranking_lines(spark, folder)
    return lines.select("file_name", "page_no", "line_no", "change", strip_token("change", "GTI").alias("change_clean"))


def page_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every report page split into white-space tokens."""
    pages = _t(spark, folder, "ranking_pages")
    lines = pages.select("page_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("page_id", F.col("line_no").cast("int").alias("line_no"), whitespace_tokens("line").alias("tokens"))


def crime_year_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct crime-statistics year with 1 January of it."""
    years = _t(spark, folder, "crime_stats").select("year").distinct()
    return years.select("year", year_to_date("year").alias("year_date"))


def quake_update_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar date of each seismic report's update time."""
    q = _t(spark, folder, "quake_feed")
    return q.select("seq", "updated", parse_date("updated").alias("updated_date"))


def incident_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's date from its year, month and day (0 meaning unknown)."""
    i = _t(spark, folder, "incidents")
    return i.select("eventid", "iyear", "imonth", "iday", date_from_parts("iyear", "imonth", "iday").alias("eventdate"))


def crime_values_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Crime-statistics values rounded exactly to 0 and 2 places."""
    c = _t(spark, folder, "crime_stats")
    return c.select(
        "dataset", "country", "indicator", "year", "value",
        round_half_away("value", 0).alias("value_0"),
        round_half_away("value", 2).alias("value_2"),
    )


def casualties_nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Incident casualty figures with NaN as NULL."""
    i = _t(spark, folder, "incidents")
    return i.select("eventid", nan_to_null("nkill").alias("nkill"), nan_to_null("nwound").alias("nwound"))


def casualties_nan_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Incident casualty figures with NaN as zero."""
    i = _t(spark, folder, "incidents")
    return i.select("eventid", nan_to_zero("nkill").alias("nkill"), nan_to_zero("nwound").alias("nwound"))


def quake_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each seismic report's offset-bearing time as UTC wall-clock time."""
    q = _t(spark, folder, "quake_feed")
    return q.select("seq", "datetime", normalize_timestamp("datetime").alias("event_time"))


# --- operators ----------------------------------------------------------------------


def seed_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The country seed list with title-cased names."""
    return seed_countries(_t(spark, folder, "countries"))


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country and alias pairing with the name feeds are matched against."""
    return _lookup(spark, folder)


def alias_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical countries fully joined to their aliases."""
    return op.alias_full_join(seed_countries(_t(spark, folder, "countries")), seed_aliases(_t(spark, folder, "country_aliases")))


def allowlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Crime statistics of the Gulf states for three chosen indicators."""
    return op.allowlist_filter(
        _t(spark, folder, "crime_stats"), {"country": GULF_STATES, "indicator": CRIME_INDICATORS}
    )


def drop_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Series observations without NULL or NaN values."""
    return op.drop_missing_values(datasets.series_dataset(_t(spark, folder, "series_wide")))


def drop_null_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator values rounded to two places, missing and zero dropped."""
    return op.drop_null_or_zero(datasets.indicator_dataset(_t(spark, folder, "indicator_payloads")))


def melt_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series export unpivoted to one row per series row and period column."""
    return op.melt_series(_t(spark, folder, "series_wide"), MELT_IDS, var_name="date", value_name="value")


def ranking_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """Four-token ranking lines of the report pages, as text."""
    return _ranking_lines(spark, folder)


def conform_ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking lines bound to the ranking schema, unconvertible fields as NULL."""
    lines = op.rename_columns(
        _ranking_lines(spark, folder), {"rank": "gti_rank", "score": "gti_score", "change": "changeinscore_yoy"}
    )
    return op.conform_schema(
        lines, datasets.RANKING_SCHEMA, by="name", strict=False, keep=("file_name", "page_no", "line_no")
    )


def latest_period_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Latest year per metric among the regional indicator rows."""
    return op.latest_period_per_group(_regional_indicator_input(spark, folder), "metric", "year")


def join_latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """Regional indicator rows lying in their metric's latest year."""
    rows = _regional_indicator_input(spark, folder)
    latest = op.latest_period_per_group(rows, "metric", "year")
    return op.join_latest_period(rows, latest, "metric", "year", max_groups=len(INDICATOR_METRICS))


def distinct_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """One crime-statistics row per series key and year: the greatest value."""
    return op.distinct_on_key(_t(spark, folder, "crime_stats"), CRIME_KEY, "value")


def key_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key and required-column violations of the incident feed."""
    return op.key_constraint_check(_t(spark, folder, "incidents"), ["eventid"], INCIDENT_REQUIRED)


def latest_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest report of each seismic event."""
    q = _t(spark, folder, "quake_feed")
    return op.latest_record_per_key(q, ["event_code"], [F.col("updated").try_cast("timestamp"), F.col("seq")])


def multi_key_sort(spark: SparkSession, folder: str) -> DataFrame:
    """The regional series history in source, code, country, variable, newest-date order."""
    history = views.regional_series_history(_series_coded(spark, folder))
    return op.multi_key_sort(history, ["table_name", "country_code", "country", "variable"], ["date"])


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """The three series tables stacked under common names with a source tag."""
    tables = datasets.series_tables(datasets.series_dataset(_t(spark, folder, "series_wide")))
    return op.tagged_union(
        {
            "burglary": (tables["burglary"], [("location", "country"), "variable", "date", "value"]),
            "crime": (tables["crime"], ["country", ("indicator", "variable"), "date", "value"]),
            "homicide": (tables["homicide"], ["country", ("indicator", "variable"), "date", "value"]),
        }
    )


def normalize_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The incident export with names folded to lower case and storage types."""
    return op.normalize_schema(_t(spark, folder, "incidents"))


def drop_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The incident export without its event id, approximate date and resolution columns."""
    return op.drop_by_position(_t(spark, folder, "incidents"), datasets.INCIDENT_DROPPED_POSITIONS)


def drop_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The normalised incident export without the 24 columns the loaded table leaves out."""
    return op.drop_by_name(op.normalize_schema(_t(spark, folder, "incidents")), datasets.INCIDENT_DROPPED_COLUMNS)


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident with the published column set and readable names."""
    return views.incident_columns(datasets.incident_dataset(_t(spark, folder, "incidents")))


def grid_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet grid rows without banner rows and margin cells."""
    return op.grid_crop(sheet_source.sheet_grid_scan(_t(spark, folder, "sheet_payloads")))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Crime-statistics rows with a dense unique id."""
    return op.surrogate_key(datasets.crime_stats_dataset(_t(spark, folder, "crime_stats")))


def code_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking rows with ISO-3 codes matched through aliases."""
    return _rankings_coded(spark, folder)


def code_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows with ISO-3 codes matched by canonical name only."""
    return _indicators_coded(spark, folder)


def match_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per coded table whose country name found a lookup entry.

    The three series tables come from one export, so they are counted in one
    aggregation by dataset instead of three passes over it.
    """
    by_alias = {"codes": _codes(spark, folder, "alias"), "matched_column": "_matched"}
    coded = {
        "global_terrorism_index": op.attach_code(
            datasets.ranking_dataset(_t(spark, folder, "ranking_pages")), None, "country", **by_alias
        ),
        "global_terrorism_db": op.attach_code(
            datasets.incident_dataset(_t(spark, folder, "incidents")).select("country_txt"), None, "country_txt",
            **by_alias,
        ),
        "worldbank_crime_terror": op.attach_code(
            datasets.indicator_dataset(_t(spark, folder, "indicator_payloads")), None, "country",
            codes=_codes(spark, folder, "name"), matched_column="_matched",
        ),
    }
    series = op.attach_code(
        datasets.series_dataset(_t(spark, folder, "series_wide")).select("dataset", "country"),
        None, "country", **by_alias,
    )
    per_dataset = series.groupBy("dataset").agg(F.count_if("_matched").alias("updated_rows"))
    tags = spark.createDataFrame([(d,) for d in datasets.SERIES_DATASETS], "dataset string")
    series_counts = tags.join(F.broadcast(per_dataset), "dataset", "left").select(
        F.concat(F.lit("knoema_"), F.col("dataset")).alias("table_name"),
        F.coalesce(F.col("updated_rows"), F.lit(0)).cast("long").alias("updated_rows"),
    )
    return op.match_count_audit(coded).unionByName(series_counts)


def unmatched_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Country names per coded source that match no lookup entry, with their row counts."""
    return op.unmatched_names(
        {
            "incidents": (datasets.incident_dataset(_t(spark, folder, "incidents")), "country_txt", "alias"),
            "ranking": (datasets.ranking_dataset(_t(spark, folder, "ranking_pages")), "country", "alias"),
            "series": (datasets.series_dataset(_t(spark, folder, "series_wide")), "country", "alias"),
            "indicators": (datasets.indicator_dataset(_t(spark, folder, "indicator_payloads")), "country", "name"),
        },
        {match: _codes(spark, folder, match) for match in ("alias", "name")},
    )


# --- sources ------------------------------------------------------------------------


def indicator_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of each indicator, replayed from the landed fetch archive."""
    landed = _t(spark, folder, "indicator_payloads")
    answers = indicator_source.indicator_fetch(landed.select("indicator_id"), indicator_source.replay_transport(landed))
    return answers.select("indicator_id", "page", "http_status", "payload")


def indicator_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed indicator payload flattened to one row per observation."""
    return indicator_source.indicator_json_flatten(_t(spark, folder, "indicator_payloads"))


def wide_series_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The series exports checked for their dimensions, with their period columns."""
    return series_source.wide_series_scan(_t(spark, folder, "series_wide"))


def sheet_grid_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet range payloads as numbered, padded grid rows."""
    return sheet_source.sheet_grid_scan(_t(spark, folder, "sheet_payloads"))


def crime_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed crime-statistics workbook as one typed table."""
    return xlsx_scan(_t(spark, folder, "workbook_files"), WORKBOOK_SCHEMA)


def report_file_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly ranking tables out of the landed PDF reports; the year is the one in the file's name."""
    pages = report_pages(_t(spark, folder, "report_files"))
    plain = F.regexp_replace("text", "[\u2013\u2212](?=[0-9])", "-")  # a dash typed for a minus
    year = F.regexp_extract("file_name", "(?:19|20)[0-9]{2}", 0).try_cast("int")
    return datasets.ranking_dataset(pages.withColumn("text", plain).withColumn("report_year", year))


def matrix_series(spark: SparkSession, folder: str) -> DataFrame:
    """Date-by-series matrix exports as one row per series."""
    return op.matrix_to_series(_t(spark, folder, "series_matrix"), MATRIX_DIMENSIONS)


# --- datasets -----------------------------------------------------------------------


def earthquake_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The seismic export as loaded."""
    return datasets.earthquake_dataset(_t(spark, folder, "quake_feed"))


def incident_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The incident export as loaded."""
    return datasets.incident_dataset(_t(spark, folder, "incidents"))


def crime_stats_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The three crime-statistics workbooks as loaded, stacked."""
    return datasets.crime_stats_dataset(_t(spark, folder, "crime_stats"))


def ranking_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly ranking tables from report page text."""
    return datasets.ranking_dataset(_t(spark, folder, "ranking_pages"))


def indicator_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The long indicator table from the latest fetch of each API page."""
    return datasets.indicator_dataset(_t(spark, folder, "indicator_payloads"))


def series_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The series exports as long rows with dates."""
    return datasets.series_dataset(_t(spark, folder, "series_wide"))


def acronyms_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The acronyms tab of every spreadsheet fetch."""
    return datasets.acronyms_dataset(_t(spark, folder, "sheet_payloads"))


def project_assets_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The project assets tab of every spreadsheet fetch."""
    return datasets.project_assets_dataset(_t(spark, folder, "sheet_payloads"))


# --- views and analytics ------------------------------------------------------------


def regional_series_history(spark: SparkSession, folder: str) -> DataFrame:
    """Regional history of the selected crime series."""
    return views.regional_series_history(_series_coded(spark, folder))


def regional_series_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-missing value of each selected regional crime series."""
    return views.regional_series_latest(_series_coded(spark, folder))


def regional_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents in the Gulf states."""
    return views.regional_incidents(_incidents_coded(spark, folder))


def regional_crime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Crime statistics of the Gulf states, rounded."""
    return views.regional_crime_stats(datasets.crime_stats_dataset(_t(spark, folder, "crime_stats")))


def regional_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Selected regional indicators, rounded, missing and zero dropped."""
    return views.regional_indicators(_indicators_coded(spark, folder, regional=True))


def regional_indicators_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Selected regional indicators in each metric's latest year."""
    return views.regional_indicators_latest(_indicators_coded(spark, folder, regional=True))


def incident_country_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, deaths and injuries per country code and year."""
    return analytics.incident_country_year_summary(_incidents_coded(spark, folder))


def incident_casualty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of deaths per incident by country code."""
    return analytics.incident_casualty_quantiles(_incidents_coded(spark, folder))


def approx_distinct_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct series variables per dataset and country."""
    return analytics.approx_distinct_variables(_t(spark, folder, "series_wide"))


def country_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Attacks, deaths, violence score, homicides and homicide rate per country and year."""
    crime = datasets.crime_stats_dataset(_t(spark, folder, "crime_stats"))
    return analytics.country_year_panel(
        _incidents_coded(spark, folder), _rankings_coded(spark, folder), crime, _indicators_coded(spark, folder)
    )


def incident_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Attacks per country and month, with the months that exceed the whole year before."""
    rows = op.attach_code(_t(spark, folder, "incidents"), None, "country_txt", codes=_codes(spark, folder, "alias"))
    return analytics.incident_monthly_trend(rows)


def incident_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The columns in which reports of the same incident disagree."""
    return analytics.report_conflicts(_t(spark, folder, "incidents"), "eventid")


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest country for every feed spelling without a country code."""
    return analytics.alias_suggestions(unmatched_country_names(spark, folder), _lookup(spark, folder))


def coded_earthquakes(spark: SparkSession, folder: str) -> DataFrame:
    """The newest report of each earthquake with the code of the country that its place names."""
    events = latest_record_per_key(spark, folder).where("type = 'earthquake'").withColumn("datetime", normalize_timestamp("datetime"))
    return places.name_event_countries(events, _codes(spark, folder, "alias"))


def earthquake_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Earthquakes per country and year, with the strongest magnitude."""
    return places.earthquake_country_summary(coded_earthquakes(spark, folder))


def regional_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The Gulf states compared metric by metric: newest value, change and rank."""
    rankings = datasets.ranking_dataset(_t(spark, folder, "ranking_pages"))
    return analytics.regional_scorecard(
        regional_series_history(spark, folder), regional_crime_stats(spark, folder), regional_indicators(spark, folder),
        op.allowlist_filter(rankings, {"country": GULF_STATES}),
    )


def site_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Earthquakes and attacks around every place of a regional incident."""
    quakes = latest_record_per_key(spark, folder).where("type = 'earthquake'")
    return places.site_exposure(regional_incidents(spark, folder), quakes, _t(spark, folder, "incidents"))


# --- warehouse writes ---------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every warehouse table and view from the raw inputs; one report row per object."""
    return refresh.warehouse_refresh(spark, refresh.read_inputs(spark, folder), Layout()).drop("state", "error")


def probe_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dataset tables, then report whether each returns a row."""
    inputs = refresh.read_inputs(spark, folder)
    refresh.build_tables(spark, inputs, Layout(), only=refresh.DATASET_TABLES)
    return refresh.probe_dataset_tables(spark, Layout())


def replace_country_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fully replace the country dimension table with the seeded countries and read it back."""
    layout = Layout()
    countries = seed_countries(_t(spark, folder, "countries"))
    replace_table(countries, "country_data", layout.public, key=["id"], required=COUNTRY_REQUIRED)
    return spark.table(f"{layout.public}.country_data")


# --- streams ------------------------------------------------------------------------

STREAM_NAMESPACE = "streams"


def _stream_of(spark: SparkSession, folder: str, name: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """A table's Parquet files read as a stream, about `batch_bytes` of them per micro-batch.

    A table is a folder of part files or, as small ones are, a single file, which a stream can only find by name.
    """
    stream = spark.readStream.schema(_t(spark, folder, name).schema).option("maxBytesPerTrigger", batch_bytes)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    files, path = _file_system(spark, table)
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _stream_checkpoint(spark: SparkSession, table: str) -> str:
    """Where a stream records its progress: beside its table, so that a later run resumes.

    When the table is missing, the stream starts anew in the next numbered folder.
    """
    base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{STREAM_NAMESPACE}_progress/{table}"
    number = 0
    while True:
        files, path = _file_system(spark, f"{base}/{number + 1}")
        if not files.exists(path):
            break
        number += 1
    if number == 0 or not spark.catalog.tableExists(f"{STREAM_NAMESPACE}.{table}"):
        number += 1
    return f"{base}/{number}"


def _stream_table(label: str, folder: str) -> str:
    """One keyed table per input folder, so streams over different inputs never mix."""
    return f"{label}_{streaming.stream_name(folder)}"


def quake_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the seismic feed into the newest-report-per-event table and read it back."""
    table = _stream_table("quake_latest", folder)
    query = streaming.quake_stream_ingest(
        _stream_of(spark, folder, "quake_feed"), STREAM_NAMESPACE, table, _stream_checkpoint(spark, table)
    )
    query.awaitTermination()
    return spark.table(f"{STREAM_NAMESPACE}.{table}")


def payload_stream_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed indicator payloads into the latest-page store and return its observations."""
    table = _stream_table("indicator_pages", folder)
    query = streaming.payload_stream_flatten(
        _stream_of(spark, folder, "indicator_payloads"), STREAM_NAMESPACE, table, _stream_checkpoint(spark, table)
    )
    query.awaitTermination()
    return streaming.payload_observations(spark, STREAM_NAMESPACE, table)
