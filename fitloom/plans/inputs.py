"""Input file formats and the feature sets used to train the models."""

from fitloom.operators.features import FeatureSet
from fitloom.sources.formats import CsvFormat, PointFormat, RecordFormat

SUBSCRIBER_CSV = CsvFormat(
    first_heading="State",
    columns={
        "state_code": "string",
        "account_length": "int",
        "area_code": "int",
        "international_plan": "string",
        "voice_mail_plan": "string",
        "vmail_messages": "int",
        "day_minutes": "double",
        "day_calls": "int",
        "day_charge": "double",
        "eve_minutes": "double",
        "eve_calls": "int",
        "eve_charge": "double",
        "night_minutes": "double",
        "night_calls": "int",
        "night_charge": "double",
        "intl_minutes": "double",
        "intl_calls": "int",
        "intl_charge": "double",
        "service_calls": "int",
        "churn": "boolean",
    },
)

WINE_CSV = CsvFormat(
    first_heading="fixed acidity",
    separator=";",
    columns={
        "fixed_acidity": "double",
        "volatile_acidity": "double",
        "citric_acid": "double",
        "residual_sugar": "double",
        "chlorides": "double",
        "free_sulfur_dioxide": "double",
        "total_sulfur_dioxide": "double",
        "density": "double",
        "ph": "double",
        "sulphates": "double",
        "alcohol": "double",
        "quality": "int",
    },
)

RATING_RECORDS = RecordFormat(
    {"user_id": "bigint", "profile_id": "bigint", "rating": "double"}
)
GENDER_RECORDS = RecordFormat({"profile_id": "bigint", "gender": "string"})
FLOWER_POINTS = PointFormat(header_marker="sepallength")

TYPED_TABLES = (
    "subscribers",
    "subscribers_final",
    "wines",
    "ratings",
    "profiles",
    "seekers",
    "flowers",
)

LINE_FORMATS = {
    "churn_lines": SUBSCRIBER_CSV,
    "wine_lines": WINE_CSV,
    "rating_lines": RATING_RECORDS,
    "gender_lines": GENDER_RECORDS,
    "flower_lines": FLOWER_POINTS,
}

# Drop state and area code, which only encode location, and the charges, which are minutes times a fixed rate.
CHURN_FEATURE_SET = FeatureSet.label_last(
    SUBSCRIBER_CSV.columns,
    drop=(
        "state_code",
        "area_code",
        "day_charge",
        "eve_charge",
        "night_charge",
        "intl_charge",
    ),
    flags=("international_plan", "voice_mail_plan"),
)

WINE_FEATURE_SET = FeatureSet.label_last(WINE_CSV.columns)

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
