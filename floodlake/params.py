"""Default parameters of the study. Every job takes these as arguments."""

from __future__ import annotations

# Text layouts of time values in the stored tables, tried in this order; none
# carries a zone, and all are read as UTC.
TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd HH:mm",
    "M/d/yyyy",
)

COUNTRY = "Talmeria"
COUNTRY_PATTERN = "talmeria"

# The four states the flood catalog is built for.
TARGET_STATES = ("Abakor", "Coramo", "Fulawa", "Dunesi")

# Gazetteer admin1 codes of the target states.
ADMIN_CODE_TO_STATE = {"05": "Abakor", "50": "Coramo", "26": "Fulawa", "52": "Dunesi"}

# City labels in weather tables that stand for a target state.
CITY_TO_STATE = {"Yemosa": "Dunesi", "Port Yelda": "Coramo", "Marunde": "Fulawa"}

# Archive severity numbers and their names.
ARCHIVE_SEVERITY_NAMES = {1.0: "Low", 1.5: "Medium", 2.0: "High"}

# Severity vocabulary of the catalog; the monitor's 'Moderate' is 'Medium'.
CATALOG_SEVERITY = {"Low": "Low", "Medium": "Medium", "High": "High", "Unknown": "Unknown", "Moderate": "Medium"}

STUDY_YEARS = (2014, 2023)
TRAINING_START = "2014-01-01"

# First and last day of the daily risk panel.
PANEL_DAYS = ("2014-01-01", "2023-12-31")

# Weather imputation constants for the training table.
IMPUTE = {"temperature": 25.0, "humidity": 80.0, "precipitation": 0.0}

TEST_SHARE = 0.2
SEED = 42

WINDOW_STEP_DAYS = 7
SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 30

RUN_DATE = "2024-10-01"

# Run dates of the logged scene searches; the last one was run twice.
SCENE_SEARCH_DATES = ("2024-09-09", "2024-09-16", "2024-09-23", "2024-09-30", "2024-09-30")

# Station search around each site.
STATION_CANDIDATES = 10
STATION_RADIUS_KM = 50.0
EARTH_RADIUS_KM = 6371.0

# Gazetteer feature codes of state capitals, used as the study sites.
SITE_FEATURE_CODES = ("PPLA", "PPLC")

# Land-use classes shown on the dashboard.
LANDUSE_CLASSES = ("residential", "farmland", "forest", "grass", "industrial", "commercial", "cemetery")
