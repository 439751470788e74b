"""Summaries over the coded warehouse tables.

All of them are aggregations that combine map-side (counts, sums, sketches), so a
country holding a large share of the rows is reduced in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countrylake.functions.dates import date_from_parts
from countrylake.functions.numbers import nan_to_null
from countrylake.functions.text import plain_name

# percentile_approx accuracy: rank error at most n / accuracy, i.e. 0.01% of n.
QUANTILE_ACCURACY = 10_000
# Base-2 logarithm of the distinct-count sketch's registers; small counts are exact, large ones within about 1%.
DISTINCT_LG_REGISTERS = 14

HOMICIDE_COUNTS = {
    "indicator": "Victims of intentional homicide", "measurement": "Counts",
    "dimension": "Total", "category": "Total", "sex": "Total", "age": "Total",
}
HOMICIDE_RATE = "Homicide victims (per 100,000 people)"


def incident_country_year_summary(incidents: DataFrame) -> DataFrame:
    """Incidents, deaths and injuries per country code and calendar year.

    NULL codes and NULL years form their own groups; NaN casualty figures count as
    missing and a group without figures sums to 0.
    """
    return incidents.groupBy(
        "country_code", F.year("eventdate").cast("int").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum(nan_to_null("nkill")), F.lit(0.0)).alias("killed"),
        F.coalesce(F.sum(nan_to_null("nwound")), F.lit(0.0)).alias("wounded"),
    )


def incident_casualty_quantiles(incidents: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country code: incidents with a death figure, and approximate p50 and p90 of it.

    The quantiles come from mergeable sketches; each is an actual value of the group
    whose rank is within ``n / accuracy`` of the exact rank.
    """
    known = incidents.where(F.col("nkill").isNotNull() & ~F.isnan("nkill"))
    q = F.percentile_approx("nkill", [0.5, 0.9], accuracy)
    return known.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country_code",
        "n",
        F.get(F.col("_q"), 0).alias("p50"),
        F.get(F.col("_q"), 1).alias("p90"),
    )


def approx_distinct_variables(series: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Approximate number of distinct variables per dataset and country of the exports."""
    return series.groupBy("dataset", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("variable", F.lit(lg_registers))).alias("variables")
    )


def country_year_panel(
    incidents: DataFrame, rankings: DataFrame, crime: DataFrame, indicators: DataFrame
) -> DataFrame:
    """One row per country code and year over four coded sources.

    Incidents and deaths add up; of the violence score, homicide count and homicide rate the greatest value counts,
    NULL where no source gives one.  Each source is reduced to the panel's own columns, so one aggregation that
    combines map-side serves all of them.
    """
    years = {
        "incidents": incidents.select(
            "country_code", F.year("eventdate").alias("year"), F.lit(1).cast("long").alias("incidents"),
            nan_to_null("nkill").alias("killed"),
        ),
        "violence_score": rankings.select(
            "country_code", F.col("report_year").cast("int").alias("year"), nan_to_null("gti_score").alias("violence_score")
        ),
        "homicides": crime.where(" AND ".join(f"{c} = '{v}'" for c, v in HOMICIDE_COUNTS.items())).select(
            F.col("iso3_code").alias("country_code"), F.year("year").alias("year"), nan_to_null("value").alias("homicides")
        ),
        "homicide_rate": indicators.where(F.col("metric") == HOMICIDE_RATE).select(
            "country_code", F.year("year").alias("year"), nan_to_null("value").alias("homicide_rate")
        ),
    }
    rows = None
    for column, part in years.items():
        part = part.where(F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col(column).isNotNull())
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("country_code", "year").agg(
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("long").alias("incidents"),
        F.coalesce(F.sum("killed"), F.lit(0.0)).alias("killed"),
        *[F.max(c).alias(c) for c in ("violence_score", "homicides", "homicide_rate")],
    )


def incident_monthly_trend(incidents: DataFrame, months: int = 12) -> DataFrame:
    """Different incidents per country code and calendar month, quiet months included, and whether a month surges.

    ``incidents`` has ``country_code``, ``eventid`` and the three date parts.  A month surges when it has more incidents
    than each of the ``months`` before it; a code's first months have no earlier period to compare with.  The windows
    run over one row per calendar month, never over incidents.
    """
    dated = incidents.select(
        "country_code", "eventid", F.trunc(date_from_parts("iyear", "imonth", "iday"), "month").alias("month")
    ).where("month IS NOT NULL")
    counts = dated.groupBy("country_code", "month").agg(F.count_distinct("eventid").alias("incidents"))
    code = Window.partitionBy("country_code").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(code), -1), "month")
    spans = counts.withColumn("months", F.sequence("month", until, F.expr("interval 1 month")))
    calendar = spans.select("country_code", "incidents", F.posexplode("months").alias("quiet", "month")).withColumn(
        "incidents", F.when(F.col("quiet") == 0, F.col("incidents")).otherwise(F.lit(0).cast("long"))
    )
    before = code.rowsBetween(-months, -1)
    whole = F.count(F.lit(1)).over(before) == months
    return calendar.select(
        "country_code",
        "month",
        "incidents",
        F.when(whole, F.avg("incidents").over(before)).alias("previous_mean"),
        F.when(whole, F.col("incidents") > F.max("incidents").over(before)).alias("surge"),
    )


def report_conflicts(reports: DataFrame, key: str = "eventid") -> DataFrame:
    """The columns in which several reports of one ``key`` hold different values.

    NULL and NaN are one missing value, and missing counts as a value; 0.0 equals -0.0.  Only keys with several rows
    are unpivoted, and their values are made distinct before they meet.
    """
    repeated = reports.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    values = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (nan_to_null(f"`{f.name}`") + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else F.col(f"`{f.name}`"))
            .cast("string").alias("value"),
        )
        for f in reports.schema.fields
        if f.name != key
    ]
    cells = reports.join(repeated, key).select(key, "row_count", F.inline(F.array(*values)))
    return (
        cells.groupBy(key, "column_name", "row_count")
        .agg(F.count_distinct(F.struct("value")).alias("value_count"))
        .where("value_count > 1")
        .select(key, "column_name", "row_count", "value_count")
    )


def alias_suggestions(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each ``name``, the country whose name or alias is nearest by edit distance between plain forms.

    Ties fall to the country whose name comes first.  The lookup, a hand-kept list, travels as one row, so each name
    finds its country in place.
    """
    known = lookup.where("id IS NOT NULL").select(
        "name", "iso3", F.explode(F.array("name", "knoema_country_name")).alias("alias")
    )
    entries = known.where("alias IS NOT NULL").select(plain_name("alias").alias("plain"), "name", "iso3").distinct()
    one_row = entries.agg(F.collect_list(F.struct("plain", "name", "iso3")).alias("entries"))
    asked = names.select("name").where("name IS NOT NULL").distinct().withColumn("_plain", plain_name("name"))
    nearest = F.array_min(
        F.transform(
            "entries",
            lambda e: F.struct(F.levenshtein("_plain", e["plain"]).alias("distance"), e["name"].alias("country"), e["iso3"].alias("iso3")),
        )
    )
    return (
        asked.join(F.broadcast(one_row))
        .withColumn("nearest", nearest)
        .select("name", "nearest.country", "nearest.iso3", "nearest.distance")
    )


def regional_scorecard(history: DataFrame, crime: DataFrame, indicators: DataFrame, rankings: DataFrame) -> DataFrame:
    """Newest value of each metric per country, its change since the value before, and the country's rank.

    The inputs are the regional series history, crime statistics and indicators, and the ranking rows of the region.
    Missing values and rows without a date don't count; of several values for one date the greatest does.  The greatest
    newest value ranks first, whatever its date, and equal values share a rank.
    """
    totals = crime.where("dimension = 'Total' AND category = 'Total' AND sex = 'Total'")
    parts = [
        history.select(F.concat(F.lit("knoema_"), "table_name"), "variable", "country", "date", "value"),
        totals.select(F.concat(F.lit("unodc_"), "table_name"), F.concat_ws(" ", "indicator", "measurement"), "country", "year", "value"),
        indicators.select(F.lit("worldbank_crime_terror"), "metric", "country", "year", "value"),
        rankings.select(
            F.lit("global_terrorism_index"), F.lit("gti_score"), "country", F.make_date("report_year", F.lit(1), F.lit(1)), "gti_score"
        ),
    ]
    rows = parts[0].toDF("source", "metric", "country", "date", "value")
    for part in parts[1:]:
        rows = rows.unionAll(part)
    key = ["source", "metric", "country"]
    dated = rows.where(nan_to_null("value").isNotNull() & F.col("date").isNotNull()).groupBy(*key, "date").agg(F.max("value").alias("value"))
    newest = Window.partitionBy(*key).orderBy(F.desc("date"))
    steps = dated.select(
        "*", F.row_number().over(newest).alias("_n"),
        F.lead("date").over(newest).alias("previous_date"), F.lead("value").over(newest).alias("previous_value"),
    )
    rank = F.rank().over(Window.partitionBy("source", "metric").orderBy(F.desc("value")))
    return steps.where("_n = 1").select(
        *key, "date", "value", "previous_date", "previous_value", (F.col("value") - F.col("previous_value")).alias("change"),
        rank.cast("int").alias("region_rank"),
    )
