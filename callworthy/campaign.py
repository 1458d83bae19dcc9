"""Shared schemas, feature groups and business settings for the savings campaign."""

# The 17 raw columns of a call record, with their Spark types.
RAW_TYPES = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "balance": "double",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "day": "int",
    "month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "y": "string",
}
CONTACT_TYPES = {"contact_id": "bigint", "branch_id": "bigint", **RAW_TYPES}

# Known only after the call, so unavailable at scoring time.
POST_CALL_COLUMNS = ("duration", "y")
REQUEST_TYPES = {
    name: dtype for name, dtype in RAW_TYPES.items() if name not in POST_CALL_COLUMNS
}

# Inclusive bounds on scoring request fields; None means unbounded.
REQUEST_RANGES = {
    "age": (18, 100),
    "day": (1, 31),
    "campaign": (1, None),
    "previous": (0, None),
}

# The 22 model inputs, grouped by encoding.
NUMERIC_FEATURES = (
    "age",
    "balance",
    "day",
    "campaign",
    "previous",
    "was_previously_contacted",
    "days_since_contact",
    "contact_recency_score",
    "campaign_intensity",
    "seasonal_conversion_prior",
    "is_high_season",
)
CATEGORY_FEATURES = (
    "marital",
    "contact",
    "poutcome",
    "housing",
    "loan",
    "credit_default",
    "age_life_stage",
    "contact_channel_trust",
)
FREQUENCY_SOURCES = {
    "job_freq": "job",
    "education_freq": "education",
    "month_freq": "month",
}
NUMERIC_SLOTS = (*NUMERIC_FEATURES, *FREQUENCY_SOURCES)
MODEL_INPUTS = (*CATEGORY_FEATURES, *FREQUENCY_SOURCES, *NUMERIC_FEATURES)

SEASONAL_PRIOR = "seasonal_conversion_prior"
LOOKUP_SOURCES = {SEASONAL_PRIOR: "month", **FREQUENCY_SOURCES}

MONITORED_FEATURES = (
    "age",
    "balance",
    "campaign",
    "previous",
    "days_since_contact",
    "contact_recency_score",
    "campaign_intensity",
    "seasonal_conversion_prior",
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
HIGH_SEASON = ("mar", "sep", "oct", "dec")

# Primary key of the feature table.
KEY = "client_index"

# Output score column shared by all models.
PROBABILITY = "subscription_probability"

SEED = 42
N_FOLDS = 5

# Minimum probability for a positive prediction: by default, and for the nightly call lists.
DEFAULT_THRESHOLD = 0.5
CALL_THRESHOLD = 0.32

COST_PER_CALL = 8.0
REVENUE_PER_CONVERSION = 120.0

# Maximum ROC-AUC drop from the champion that still allows a candidate to be promoted.
GATE_TOLERANCE = 0.01


def external_name(column: str) -> str:
    """Return the column's name in files and requests, which may use the SQL keyword ``default``."""
    return "default" if column == "credit_default" else column
