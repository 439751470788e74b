"""Default filter lists of the regional views.  Every view takes them as parameters."""

# The six Gulf states, matched by name exactly as the feeds write them.
GULF_STATES = ("Saudi Arabia", "United Arab Emirates", "Bahrain", "Kuwait", "Qatar", "Oman")

# Series variables kept per series source in the regional series views.
BURGLARY_AND_CRIME_VARIABLES = (
    "Burglary count",
    "Burglary rate per 100k",
    "Vehicle theft count",
    "Vehicle theft rate per 100k",
    "Organised crime index",
    "Police reliability index",
    "Corruption incidence index",
    "Terrorism incidence index",
)
HOMICIDE_VARIABLES = (
    "Homicide rate per 100k",
    "Rule of law index",
    "Political killings index",
    "Terrorism fatalities",
    "Terrorism injuries",
    "Violent conflict index",
)
SERIES_VARIABLES = {
    "burglary": BURGLARY_AND_CRIME_VARIABLES,
    "crime": BURGLARY_AND_CRIME_VARIABLES,
    "homicide": HOMICIDE_VARIABLES,
}

# Indicator metrics kept in the regional indicator views.
INDICATOR_METRICS = (
    "Homicide victims (per 100,000 people)",
    "Homicide victims, female (per 100,000 female)",
    "Homicide victims, male (per 100,000 male)",
    "Firms citing crime as a major constraint (%)",
    "Rule of law (estimate)",
    "Political stability (estimate)",
)

# Crime-statistics indicators of the default allow-list filter.
CRIME_INDICATORS = ("Victims of intentional homicide", "Serious assault", "Bribery")
