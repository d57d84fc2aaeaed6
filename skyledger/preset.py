"""Operator defaults for the weather feed: schema, validation rules, null markers and labels."""

from skyledger.fields import Field, Kind

CODE = "forecast_site_code"
TEMPERATURE = "screen_temperature"
WEATHER_CODE = "significant_weather_code"

CODE_LIMIT = 100000

# Allowed characters and length for site, region and country names.
NAME_PATTERN = r"""[A-Za-z0-9 &,./\-()"']{1,50}"""

# The 15 source columns, in file order.
SOURCE_FIELDS = (
    Field(
        CODE, "ForecastSiteCode", Kind.INTEGER, required=True, bounds=(1000, CODE_LIMIT)
    ),
    Field(
        "observation_time",
        "ObservationTime",
        Kind.INTEGER,
        required=True,
        bounds=(0, 24),
    ),
    Field("observation_date", "ObservationDate", Kind.DATETIME, required=True),
    Field(
        "wind_direction", "WindDirection", Kind.INTEGER, required=True, bounds=(0, 17)
    ),
    Field("wind_speed", "WindSpeed", Kind.WHOLE, bounds=(0, 255)),
    Field("wind_gust", "WindGust", Kind.WHOLE, bounds=(0, 255)),
    Field("visibility", "Visibility", Kind.WHOLE, bounds=(0, 125000)),
    Field(TEMPERATURE, "ScreenTemperature", Kind.NUMBER, bounds=(-50, 50)),
    Field("pressure", "Pressure", Kind.WHOLE, bounds=(870, 1085)),
    Field(WEATHER_CODE, "SignificantWeatherCode", Kind.WHOLE, bounds=(0, 31)),
    Field("site_name", "SiteName", Kind.TEXT, required=True, pattern=NAME_PATTERN),
    Field("latitude", "Latitude", Kind.NUMBER, required=True, bounds=(-90, 90)),
    Field("longitude", "Longitude", Kind.NUMBER, required=True, bounds=(-180, 80)),
    Field("region", "Region", Kind.TEXT, pattern=NAME_PATTERN),
    Field("country", "Country", Kind.TEXT, pattern=NAME_PATTERN),
)
SOURCE_COLUMNS = tuple(field.name for field in SOURCE_FIELDS)

MEASURES = (
    "wind_direction",
    "wind_speed",
    "wind_gust",
    "visibility",
    TEMPERATURE,
    "pressure",
    WEATHER_CODE,
)

CURATED_COLUMNS = (
    *SOURCE_COLUMNS,
    "observation_date_time",
    "visibility_description",
    "wind_compass",
    "weather_type",
)

# Sort keys for published curated tables (ascending, nulls last).
PUBLICATION_ORDER = ("observation_date", "observation_time", "region", "site_name")

# Live feed schema: report ID, source columns and arrival timestamp.
FEED_SCHEMA = """
    report_id bigint, forecast_site_code bigint, observation_time bigint, observation_date string,
    wind_direction bigint, wind_speed double, wind_gust double, visibility double,
    screen_temperature double, pressure double, significant_weather_code double, site_name string,
    latitude double, longitude double, region string, country string, received_at timestamp_ntz
"""

# Numeric and string sentinels that suppliers use for missing values.
MISSING_NUMBER = -99
MISSING_MARKERS = ("", "-99", "-99.0", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Overrides for stations that report the wrong region.
REGION_OVERRIDES = {3204: "Isle of Man"}

# Wind direction codes, clockwise in steps of 22.5 degrees; north is both 0 and 16.
COMPASS_POINTS = dict(
    enumerate("N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N".split())
)

# Visibility bands, keyed by lower bound in metres.
VISIBILITY_BANDS = {
    0: "Very poor",
    1000: "Poor",
    4000: "Moderate",
    10000: "Good",
    20000: "Very good",
    40000: "Excellent",
}

# Weather code labels, with a default for reports that have no code.
NO_WEATHER_TYPE = "Not available"
WEATHER_TYPES = {
    0: "Clear night",
    1: "Sunny day",
    2: "Partly cloudy (night)",
    3: "Partly cloudy (day)",
    4: "Not used",
    5: "Mist",
    6: "Fog",
    7: "Cloudy",
    8: "Overcast",
    9: "Light rain shower (night)",
    10: "Light rain shower (day)",
    11: "Drizzle",
    12: "Light rain",
    13: "Heavy rain shower (night)",
    14: "Heavy rain shower (day)",
    15: "Heavy rain",
    16: "Sleet shower (night)",
    17: "Sleet shower (day)",
    18: "Sleet",
    19: "Hail shower (night)",
    20: "Hail shower (day)",
    21: "Hail",
    22: "Light snow shower (night)",
    23: "Light snow shower (day)",
    24: "Light snow",
    25: "Heavy snow shower (night)",
    26: "Heavy snow shower (day)",
    27: "Heavy snow",
    28: "Thunder shower (night)",
    29: "Thunder shower (day)",
    30: "Thunder",
}

# Maps British Isles forecast regions to countries, for callers without a lookup table.
REGION_COUNTRIES = {
    "Central Tayside & Fife": "Scotland",
    "Dumfries, Galloway": "Scotland",
    "East Midlands": "England",
    "East of England": "England",
    "Grampian": "Scotland",
    "Highland & Eilean Siar": "Scotland",
    "Isle of Man": "Isle of Man",
    "London & South East": "England",
    "North East England": "England",
    "North West England": "England",
    "Northern Ireland": "Northern Ireland",
    "Orkney & Shetland": "Scotland",
    "South West England": "England",
    "Strathclyde": "Scotland",
    "Wales": "Wales",
    "West Midlands": "England",
    "Yorkshire & Humber": "England",
}

FOG_BELOW_M = 1000
GALE_FROM_MPH = 39
