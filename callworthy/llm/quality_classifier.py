"""Document quality scoring by hierarchical empirical Bayes, combining a text classifier with site-level priors.

The fraction of good documents varies by host around the corpus mean, and by path around the host mean. Each level has
a beta prior whose strength is estimated from the corpus by the method of moments. A site with few documents is
therefore shrunk towards its parent, and if there is no between-site variance all estimates stay at the corpus mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
    when,
)

from callworthy.functions.measures import sigmoid
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.execution import eager
from callworthy.llm.surface_model import SurfaceModel, with_surface_features
from callworthy.operators.joins import SideTable
from callworthy.runtime import materialise

# Lower and upper bounds on a level's prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e9)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lower-cased host and top-level directory. Both are null if the URL cannot be parsed."""
    path = try_parse_url(url, lit("PATH"))
    return lower(try_parse_url(url, lit("HOST"))), regexp_extract(path, "^/([^/]*)/", 1)


@eager
def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Estimate the probability that each document is good, given its text, its ``host`` and its ``path`` on that host.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). The text classifier is fitted on at most ``max_training_rows``
    labelled documents, sampled by a hash of the id; the site statistics sum its probabilities over all documents.
    Site statistics are leave-one-out, so that a document's own text is not counted twice.

    Returns one row per input row: ``doc_id``, the classifier's ``text_quality``, the ``host_quality`` and
    ``path_quality`` posteriors, the combined ``quality``, and ``kept`` (``quality >= min_quality``).

    A text that is null or has no words has quality 0. A null host or path is treated as the empty string. Null labels
    and labels of unknown or null ids are ignored, and multiple labels for one id are averaged. Without labels every
    text with a word has probability 0.5, and with single-class labels the text contributes no evidence. Duplicate rows
    are each counted and returned. Empty input returns an empty result.
    """
    site_cols = [
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    features = materialise(
        with_surface_features(docs.select("doc_id", *site_cols, text_or_empty()))
    )
    has_words = F.col("n_words") > 0
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    model = SurfaceModel.fit(
        features.where(has_words).join(doc_labels, "doc_id"), max_training_rows
    )
    scored = features.select(
        "doc_id",
        "host",
        "path",
        model.evidence.alias("evidence"),
        has_words.cast("long").alias("n"),
        when(has_words, sigmoid(model.log_odds)).otherwise(0.0).alias("good"),
    )

    paths = SideTable.measure(_aggregate_counts(scored, "", "path_", "host", "path"))
    hosts = SideTable.measure(_aggregate_counts(paths.rows, "path_", "host_", "host"))
    n, n_good, sum_squares = (
        total or 0
        for total in scored.agg(
            F.sum("n"), F.sum("good"), F.sum(F.pow("good", 2))
        ).first()
    )
    mean = (n_good + 1) / (n + 2)
    variance = (sum_squares + 1) / (n + 2) - mean**2

    host_n, host_good, path_n, path_good = map(
        F.col, ("host_n", "host_good", "path_n", "path_good")
    )
    host_strength = _estimate_prior_strength(
        hosts.rows, host_n, host_good, lit(mean), variance
    )
    # A path's prior comes from the other paths of its host.
    path_prior = _posterior_mean(
        host_good - path_good, host_n - path_n, lit(mean), host_strength
    )
    path_strength = _estimate_prior_strength(
        hosts.attach(paths.rows, ["host"]), path_n, path_good, path_prior, variance
    )

    host_quality = _posterior_mean(
        host_good - F.col("good"), host_n - F.col("n"), lit(mean), host_strength
    )
    path_quality = _posterior_mean(
        path_good - F.col("good"), path_n - F.col("n"), path_prior, path_strength
    )
    quality = sigmoid(F.col("evidence") + log(path_quality) - log(1 - path_quality))
    return (
        hosts.attach(paths.attach(scored, ["host", "path"]), ["host"])
        .select(
            "doc_id",
            F.col("good").alias("text_quality"),
            host_quality.alias("host_quality"),
            path_quality.alias("path_quality"),
            (F.col("n") * quality).alias("quality"),
        )
        .withColumn("kept", F.col("quality") >= min_quality)
    )


def _aggregate_counts(
    df: DataFrame, old_prefix: str, new_prefix: str, *keys: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(old_prefix + name).alias(new_prefix + name) for name in ("n", "good"))
    )


def _posterior_mean(
    n_good: Column, n: Column, prior: Column, strength: float
) -> Column:
    """Return the beta posterior mean for ``n_good`` successes in ``n`` trials and ``strength`` prior pseudo-counts."""
    return (least(greatest(n_good, lit(0.0)), n) + strength * prior) / (n + strength)


def _estimate_prior_strength(
    sites: DataFrame, n: Column, n_good: Column, prior: Column, variance: float
) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, from the overdispersion of sites around the prior.

    Given the per-document ``variance``, a site's expected squared deviation is ``n * variance`` plus
    ``n * (n - 1) * prior * (1 - prior) / (strength + 1)``. Dividing by ``n`` keeps a very large site from dominating.
    """
    excess, max_excess = (
        sites.where(n > 1)
        .agg(
            F.sum(F.pow(n_good - n * prior, 2) / n - variance),
            F.sum((n - 1) * prior * (1 - prior)),
        )
        .first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    return (
        max_strength
        if excess is None or excess <= 0
        else min(max(max_excess / excess - 1, min_strength), max_strength)
    )
