"""Default analysis settings. Each can be overridden by a job parameter."""

from datetime import date

COUNTY = "DAVIDSON"
LOCAL_ZONE = "America/Chicago"

# Weather stations used to represent the county.
STATIONS = ("KBNA", "KJWN")

# Labels in the weather map's menu, ordered from clear to severe.
WEATHER_LABELS = (
    "Clear Sky",
    "Few clouds",
    "Scattered clouds",
    "Broken clouds",
    "Overcast clouds",
    "Light rain",
    "Moderate rain",
    "Heavy rain",
    "Mix snow/rain",
    "Light snow",
    "Snow",
    "Heavy snow",
)
CLEAR_SKY = "Clear Sky"

# Initial date of the date map and the number of days shown on either side.
MAP_DATE = date(2017, 1, 1)
WINDOW_DAYS = 10

# Minimum and maximum map marker size.
MARKER_SIZES = (2.0, 10.0)

# Response time target of eight minutes.
TARGET_RESPONSE_SEC = 480

# Congestion at or above this threshold counts as a traffic jam.
HEAVY_CONGESTION = 0.5

# Models train on data before midnight UTC on this date and score data from then on.
TRAINING_CUTOFF = date(2017, 1, 16)

# Speeds above this threshold are traffic feed error codes, such as 255.
MAX_PLAUSIBLE_MPH = 150.0
