"""Names, types and declared constraints of the raw and clean loyalty tables."""

from __future__ import annotations

# Raw landing tables, as delivered (every business field is text).
MEMBERS_RAW = "loyalty_history"
ACTIVITY_RAW = "flight_activity"
CALENDAR_RAW = "calendar_days"
DICTIONARY_RAW = "field_dictionary"
REQUESTS_RAW = "member_requests"

# Headers of the CSV exports whose landing column has another name.
LANDING_NAMES = {"table": "table_label"}

MEMBER_TEXT_COLUMNS = (
    "loyalty_number", "country", "province", "city", "postal_code", "gender",
    "education", "salary", "marital_status", "loyalty_card", "clv",
    "enrollment_type", "enrollment_year", "enrollment_month",
    "cancellation_year", "cancellation_month",
)
MEMBER_NUMERIC_COLUMNS = (
    "salary", "clv", "enrollment_year", "enrollment_month",
    "cancellation_year", "cancellation_month",
)
# A member line is usable only when all of these hold a value.
MEMBER_REQUIRED = (
    "loyalty_number", "enrollment_date", "country", "province", "city",
    "postal_code", "gender", "education", "marital_status", "loyalty_card",
    "enrollment_type",
)
MEMBER_COLUMNS = (
    "loyalty_number", "country", "province", "city", "postal_code", "gender",
    "education", "salary", "marital_status", "loyalty_card", "clv",
    "enrollment_type", "enrollment_date", "cancellation_date",
)
# Fields compared when one key was exported on several lines (all but the key).
MEMBER_COMPARED_FIELDS = tuple(c for c in MEMBER_TEXT_COLUMNS if c != "loyalty_number")

ACTIVITY_TEXT_COLUMNS = (
    "loyalty_number", "year", "month", "total_flights", "distance",
    "points_accumulated", "points_redeemed", "dollar_cost_points_redeemed",
)
ACTIVITY_MEASURES = (
    "total_flights", "distance", "points_accumulated", "points_redeemed",
    "dollar_cost_points_redeemed",
)
# Measures published as whole numbers; the others keep two decimals.
ACTIVITY_WHOLE_MEASURES = ("total_flights", "distance", "points_redeemed")
ACTIVITY_DECIMAL_MEASURES = ("points_accumulated", "dollar_cost_points_redeemed")
ACTIVITY_KEY = ("loyalty_number", "activity_date")
ACTIVITY_COLUMNS = ACTIVITY_KEY + ACTIVITY_MEASURES

CALENDAR_COLUMNS = ("date", "start_of_year", "start_of_quarter", "start_of_month")
DICTIONARY_COLUMNS = ("table_name", "field", "description")

# Published column types of the loaded tables (by position).
PUBLISHED_TYPES = {
    "members": (
        ("loyalty_number", "bigint"), ("country", "string"), ("province", "string"),
        ("city", "string"), ("postal_code", "string"), ("gender", "string"),
        ("education", "string"), ("salary", "decimal(12,2)"),
        ("marital_status", "string"), ("loyalty_card", "string"),
        ("clv", "decimal(12,2)"), ("enrollment_type", "string"),
        ("enrollment_date", "date"), ("cancellation_date", "date"),
    ),
    "calendar": (
        ("date", "date"), ("start_of_year", "date"), ("start_of_quarter", "date"),
        ("start_of_month", "date"),
    ),
    "activity": (
        ("loyalty_number", "bigint"), ("activity_date", "date"),
        ("total_flights", "int"), ("distance", "int"),
        ("points_accumulated", "decimal(12,2)"), ("points_redeemed", "int"),
        ("dollar_cost_points_redeemed", "decimal(12,2)"),
    ),
    "dictionary": (
        ("table_name", "string"), ("field", "string"), ("description", "string"),
    ),
}

# Maximum text lengths (characters) of the published VARCHAR columns.
TEXT_LIMITS = {
    "members": (
        ("country", 100), ("province", 100), ("city", 100), ("postal_code", 20),
        ("gender", 20), ("education", 50), ("marital_status", 30),
        ("loyalty_card", 30), ("enrollment_type", 50),
    ),
    "dictionary": (("table_name", 100), ("field", 100)),
}

INT_RANGE = (-2147483648, 2147483647)
DECIMAL_12_2_RANGE = ("-9999999999.99", "9999999999.99")

# Numeric range checks of the published INT and DECIMAL(12,2) columns.
NUMERIC_RANGES = {
    "members": (("salary", "decimal"), ("clv", "decimal")),
    "activity": (
        ("total_flights", "int"), ("distance", "int"),
        ("points_accumulated", "decimal"), ("points_redeemed", "int"),
        ("dollar_cost_points_redeemed", "decimal"),
    ),
}

# Columns the published schema declares NOT NULL.
REQUIRED_COLUMNS = {
    "members": tuple(c for c in MEMBER_COLUMNS if c != "cancellation_date"),
    "activity": ACTIVITY_COLUMNS,
    "calendar": CALENDAR_COLUMNS,
    "dictionary": DICTIONARY_COLUMNS,
}

PRIMARY_KEYS = {
    "members": ("loyalty_number",),
    "activity": ACTIVITY_KEY,
    "calendar": ("date",),
    "dictionary": ("table_name", "field"),
}

CLEAN_TABLES = ("members", "activity", "calendar", "dictionary")
