"""Clean raw call records for model training."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from callworthy.campaign import RAW_TYPES
from callworthy.functions.features import (
    clip,
    contact_history,
    encode_label_lenient,
    encode_label_strict,
)
from callworthy.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from callworthy.sources.tables import require_columns

# Call duration is excluded to prevent target leakage; pdays is replaced by the last two columns.
CLEAN_COLUMNS = (
    *(name for name in RAW_TYPES if name not in ("duration", "pdays")),
    "was_previously_contacted",
    "days_since_contact",
)

# The percentiles at which balance is clipped and the number of calls is capped.
CLIP_PERCENTILES = {"balance": (1, 99), "campaign": (95,)}


class BadLabelError(ValueError):
    """Raised when a label is neither ``yes`` nor ``no``."""


class ClipBounds(NamedTuple):
    """Bounds for clipping outliers without dropping rows. A bound is None if its column has no values."""

    balance_low: float | None
    balance_high: float | None
    campaign_high: float | None

    @classmethod
    def fit(cls, contacts_df: DataFrame, rank_error: float | None = None) -> Self:
        """Compute exact bounds, or approximate bounds in a single scan if ``rank_error`` is set."""
        if rank_error is None:
            quantiles = compute_exact_quantiles(contacts_df, CLIP_PERCENTILES, 100)
        else:
            quantiles = compute_approx_quantiles(
                contacts_df, CLIP_PERCENTILES, 100, rank_error
            )
        return cls(
            *(quantiles["balance"] or (None, None)), *(quantiles["campaign"] or (None,))
        )

    def clipped(self) -> dict[str, Column]:
        return {
            "balance": clip("balance", self.balance_low, self.balance_high),
            "campaign": clip("campaign", None, self.campaign_high),
        }


def winsorize(
    df: DataFrame, column: str, lower: int = 1, upper: int = 99, n_quantiles: int = 100
) -> DataFrame:
    """Clip a numeric column to its exact quantiles ``lower / n_quantiles`` and ``upper / n_quantiles``."""
    low, high = compute_exact_quantiles(df, {column: (lower, upper)}, n_quantiles)[
        column
    ] or (None, None)
    return df.withColumn(column, clip(column, low, high))


def clean_contacts(
    contacts_df: DataFrame, rank_error: float | None = None
) -> DataFrame:
    """Drop ``duration``, derive contact history columns, clip outliers, encode the label and deduplicate.

    Clip bounds are fitted on all input rows. Deduplication runs last, so records that differ only in
    duration or in values clipped to the same bound are merged, keeping the smallest ``contact_id``.
    """
    require_columns(contacts_df, ["contact_id", *RAW_TYPES], "The raw contacts table")
    bounds = ClipBounds.fit(contacts_df, rank_error)
    cleaned_df = contacts_df.withColumns(
        {**contact_history(), **bounds.clipped(), "y": encode_label_lenient()}
    )
    deduplicated_df = cleaned_df.groupBy(*CLEAN_COLUMNS).agg(
        F.min("contact_id").alias("contact_id")
    )
    return deduplicated_df.select("contact_id", *CLEAN_COLUMNS)


def clip_amounts(contacts_df: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Return each contact's balance and call count before and after clipping, along with the bounds."""
    amounts_df = contacts_df.select("contact_id", "balance", "campaign").distinct()
    return amounts_df.select(
        "contact_id",
        col("balance").alias("raw_balance"),
        col("campaign").alias("raw_campaign"),
        *(value.alias(name) for name, value in bounds.clipped().items()),
        *(
            lit(bound).cast("double").alias(name)
            for name, bound in bounds._asdict().items()
        ),
    )


def encode_labels(contacts_df: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Strictly encode each contact's label. Invalid labels give a null ``y``, or raise if ``fail_on_invalid``."""
    raw_df = contacts_df.select("contact_id", col("y").alias("raw_y")).distinct()
    labels_df = raw_df.withColumn("y", encode_label_strict("raw_y")).withColumn(
        "is_valid", col("y").isNotNull()
    )
    if fail_on_invalid:
        n_invalid, first_id = (
            labels_df.where(~col("is_valid"))
            .agg(count("*"), F.min("contact_id"))
            .first()
        )
        if n_invalid:
            raise BadLabelError(
                f"{n_invalid:,} labels are neither 'yes' nor 'no', first for contact {first_id}."
            )
    return labels_df
