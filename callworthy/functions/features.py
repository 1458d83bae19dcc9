"""Row-level feature expressions shared by training, batch scoring and streaming."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, try_divide, when

from callworthy.campaign import HIGH_SEASON
from callworthy.functions.literals import sql_string

NEVER_CONTACTED = -1

# Pairs of life stage and exclusive upper age bound.
LIFE_STAGES = (("young_adult", 30), ("family_formation", 45), ("pre_retirement", 60))
LAST_LIFE_STAGE = "retired"


def encode_label_lenient(column: str = "y") -> Column:
    """Encode exactly ``yes`` as 1 and anything else, including null, as 0."""
    return col(column).eqNullSafe("yes").cast("int")


def encode_label_strict(column: str = "y") -> Column:
    """Encode exactly ``yes`` as 1, exactly ``no`` as 0 and anything else as null."""
    return when(col(column) == "yes", 1).when(col(column) == "no", 0)


def clip(column: str, low: float | None, high: float | None) -> Column:
    """Cast the column to double and clip it to the optional bounds, preserving nulls."""
    clipped = value = col(column).cast("double")
    if low is not None:
        clipped = when(value < low, low).otherwise(clipped)
    if high is not None:
        clipped = when(value > high, high).otherwise(clipped)
    return clipped


def contact_history() -> dict[str, Column]:
    """Split ``pdays`` into a flag and a day count, since -1 is a sentinel for "never contacted"."""
    never_contacted = col("pdays").eqNullSafe(NEVER_CONTACTED)
    return {
        "was_previously_contacted": (~never_contacted).cast("int"),
        "days_since_contact": when(never_contacted, 0).otherwise(col("pdays")),
    }


def contact_recency_score() -> Column:
    """Return a score that is highest for a recent, successful contact and 0 if never contacted."""
    recency = try_divide("was_previously_contacted", col("days_since_contact") + 1.0)
    return recency * when(col("poutcome") == "success", 1.0).otherwise(0.5)


def campaign_intensity() -> Column:
    """Return the fraction of all calls to the customer that were made in this campaign."""
    campaign_calls = col("campaign").cast("double")
    total_calls = campaign_calls + col("previous")
    return campaign_calls / when(total_calls == 0, 1.0).otherwise(total_calls)


def age_life_stage() -> Column:
    age = col("age")
    stages = [when(age < upper_bound, stage) for stage, upper_bound in LIFE_STAGES]
    return coalesce(*stages, when(age.isNotNull(), LAST_LIFE_STAGE))


def is_high_season() -> Column:
    return when(col("month").isin(*HIGH_SEASON), 1).otherwise(0)


def contact_channel_trust() -> Column:
    """Return the feature cross of contact channel and previous outcome, such as ``cellular_success``."""
    return concat_ws("_", "contact", "poutcome")


def derived_features() -> dict[str, Column]:
    """Return the five stateless row-level features. Requires the ``contact_history`` columns."""
    return {
        "contact_recency_score": contact_recency_score(),
        "campaign_intensity": campaign_intensity(),
        "age_life_stage": age_life_stage(),
        "is_high_season": is_high_season(),
        "contact_channel_trust": contact_channel_trust(),
    }


def slot_sql(slot: str) -> str:
    """Build SQL for a feature slot's value: a numeric column, or a 1/0 indicator for ``column=category``."""
    name, is_indicator, category = slot.partition("=")
    column = "`" + name.replace("`", "``") + "`"
    return (
        f"double({column} <=> {sql_string(category)})"
        if is_indicator
        else f"double({column})"
    )
