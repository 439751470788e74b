"""The country dimension: canonical countries and their aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake.functions.text import title_case

COUNTRY_SCHEMA = (
    "id int, iso string, name string, nicename string, iso3 string, numcode smallint, phonecode int"
)
ALIAS_SCHEMA = "canonical_name string, alias string"
COUNTRY_REQUIRED = ("iso", "name", "nicename", "phonecode")

# A small default seed from the public ISO 3166-1 list: id, alpha-2, upper-case name,
# display name, alpha-3, numeric code, calling code.  The six Gulf states come first.
DEFAULT_COUNTRIES = [
    (1, "SA", "SAUDI ARABIA", "Saudi Arabia", "SAU", 682, 966),
    (2, "AE", "UNITED ARAB EMIRATES", "United Arab Emirates", "ARE", 784, 971),
    (3, "BH", "BAHRAIN", "Bahrain", "BHR", 48, 973),
    (4, "KW", "KUWAIT", "Kuwait", "KWT", 414, 965),
    (5, "QA", "QATAR", "Qatar", "QAT", 634, 974),
    (6, "OM", "OMAN", "Oman", "OMN", 512, 968),
    (7, "KR", "KOREA, REPUBLIC OF", "Korea, Republic of", "KOR", 410, 82),
    (8, "KP", "KOREA, DEMOCRATIC PEOPLE'S REPUBLIC OF", "Korea, Democratic People's Republic of", "PRK", 408, 850),
    (9, "CI", "COTE D'IVOIRE", "Cote D'Ivoire", "CIV", 384, 225),
    (10, "GW", "GUINEA-BISSAU", "Guinea-Bissau", "GNB", 624, 245),
    (11, "EG", "EGYPT", "Egypt", "EGY", 818, 20),
    (12, "IQ", "IRAQ", "Iraq", "IRQ", 368, 964),
]

# Default aliases: (canonical title-cased name, spelling used by a feed).
DEFAULT_ALIASES = [
    ("United Arab Emirates", "UAE"),
    ("Korea, Republic Of", "South Korea"),
    ("Korea, Republic Of", "Korea, Rep."),
    ("Korea, Democratic People'S Republic Of", "North Korea"),
    ("Cote D'Ivoire", "Côte d’Ivoire"),
    ("Egypt", "Egypt, Arab Rep."),
]


def seed_countries(countries: DataFrame) -> DataFrame:
    """Countries with title-cased names; other columns unchanged."""
    return countries.select(
        F.col("id").cast("int").alias("id"),
        "iso",
        title_case("name").alias("name"),
        "nicename",
        "iso3",
        F.col("numcode").cast("smallint").alias("numcode"),
        F.col("phonecode").cast("int").alias("phonecode"),
    )


def seed_aliases(aliases: DataFrame) -> DataFrame:
    """The alias list as given."""
    return aliases.select("canonical_name", "alias")


def default_seed(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The built-in seed: a few public ISO 3166-1 countries and feed aliases."""
    countries = spark.createDataFrame(DEFAULT_COUNTRIES, COUNTRY_SCHEMA)
    aliases = spark.createDataFrame(DEFAULT_ALIASES, ALIAS_SCHEMA)
    return seed_countries(countries), seed_aliases(aliases)
