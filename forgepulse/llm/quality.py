"""Score document quality from the text and from site-level statistics.

A classifier predicts the probability that each document is good. These probabilities are aggregated
to estimate the fraction of good documents per host and per path. The estimates are beta-binomial
posteriors: a host is shrunk towards the corpus mean and a path towards its host, with more
shrinkage for smaller groups. The prior strength is estimated from the variance between hosts and
between paths (empirical Bayes). A path's posterior then replaces the corpus mean as the prior for
its documents.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_ragged
from forgepulse.llm.frames import null_safe_key, text_bytes
from forgepulse.llm.quality_classifier import FEATURES, TextClassifier, text_features
from forgepulse.llm.samples import bounded_sample
from forgepulse.llm.url_filter import extract_url_host, extract_url_path
from forgepulse.llm.word_evidence import WordEvidence
from forgepulse.scratch import frees_scratch, materialize

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e9
_EPSILON = 1e-9
_SUM_COLUMNS = ("size", "good", "squares")


def extract_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, as ``host`` and ``path`` for ``score_quality``."""
    return extract_url_host(url), F.regexp_extract(
        extract_url_path(url), r"^/[^/]*/", 0
    )


def _training_labels(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the mean label ``y`` per id, capped at ``max_examples`` ids to be safe to broadcast."""
    mean_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("y"))
    )
    sampled_labels = (
        mean_labels.join(texts, "id", "semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    return F.broadcast(materialize(sampled_labels))


def _fit_classifier(
    doc_features: DataFrame, train_labels: DataFrame, max_examples: int
) -> TextClassifier:
    examples = materialize(
        doc_features.select("id", "features")
        .dropna()
        .join(train_labels, "id")
        .distinct()
    )
    sample = bounded_sample(
        examples, F.struct("id", "features"), max_examples, examples.count()
    )
    features = as_ragged(sample["features"].combine_chunks())[0].reshape(-1, FEATURES)
    return TextClassifier.fit(features, sample["y"].to_numpy())


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent_keys: list[str]
) -> float:
    """Estimate a level's prior strength, in documents, as within-group over between-group variance.

    Both variances come from an unbalanced ANOVA. Parents with a single group are excluded, as they
    carry no information on between-group variance regardless of their document count.
    """
    size, score_sum, sum_squares = (F.col(f"{level}_{name}") for name in _SUM_COLUMNS)
    total_size = F.sum(size)
    group_sum_squares = F.sum(score_sum * score_sum / size)
    parent_stats = (
        groups.filter(size > 0)
        .groupBy(parent_keys)
        .agg(
            (F.count("*") - 1).alias("freedom_between"),
            (total_size - F.count("*")).alias("freedom_within"),
            (group_sum_squares - F.sum(score_sum) ** 2 / total_size).alias(
                "scatter_between"
            ),
            (F.sum(sum_squares) - group_sum_squares).alias("scatter_within"),
            (total_size - F.sum(size**2) / total_size).alias("spread"),
        )
    )
    sums = [F.sum(name).alias(name) for name in parent_stats.drop(*parent_keys).columns]
    pooled = parent_stats.filter(F.col("freedom_between") > 0).agg(*sums).first()
    if not pooled.freedom_within:
        return _MAX_STRENGTH
    within_var = pooled.scatter_within / pooled.freedom_within
    between_var = (
        pooled.scatter_between - pooled.freedom_between * within_var
    ) / pooled.spread
    if between_var <= 0:
        return _MAX_STRENGTH
    return float(np.clip(within_var / between_var, _MIN_STRENGTH, _MAX_STRENGTH))


def _logit(probability: Column) -> Column:
    probability = F.least(F.greatest(probability, F.lit(_EPSILON)), F.lit(1 - _EPSILON))
    return F.log(probability / (1 - probability))


def shrink_by_site(scored: DataFrame) -> DataFrame:
    """Combine each row's ``text_score`` with those of its ``host`` and ``path``.

    Adds ``host_posterior``, ``path_posterior`` and the combined ``score``. Priors are leave-one-out
    to avoid counting a document's text twice, so the only document on a host keeps its text score.
    A null text score is excluded from the site statistics and results in a score of 0.
    """
    text_score = F.col("text_score")
    scored = materialize(
        scored.withColumns({n: null_safe_key(F.col(n)) for n in ("host", "path")})
    )
    [corpus_mean] = scored.agg(F.coalesce(F.avg(text_score), F.lit(0.5))).first()

    def aggregate_stats(
        df: DataFrame, keys: list[str], sums: list[Column]
    ) -> DataFrame:
        agg_exprs = (
            F.zeroifnull(total).alias(f"{keys[-1]}_{n}")
            for total, n in zip(sums, _SUM_COLUMNS)
        )
        return materialize(df.groupBy(keys).agg(*agg_exprs))

    moments = [F.count(text_score), F.sum(text_score), F.sum(text_score * text_score)]
    paths = aggregate_stats(scored, ["host", "path"], moments)
    hosts = aggregate_stats(
        paths, ["host"], [F.sum(f"path_{name}") for name in _SUM_COLUMNS]
    )
    sites = materialize(paths.join(hosts, "host"))
    strengths = {
        "host": _estimate_prior_strength(hosts, "host", []),
        "path": _estimate_prior_strength(paths, "path", ["host"]),
    }

    def posterior_mean(
        level: str, prior: Column, leave_one_out: bool = False
    ) -> Column:
        size = F.col(f"{level}_size")
        score_sum = F.col(f"{level}_good")
        if leave_one_out:
            size, score_sum = size - 1, score_sum - text_score
        return (score_sum + strengths[level] * prior) / (size + strengths[level])

    prior = posterior_mean(
        "path", posterior_mean("host", F.lit(corpus_mean), True), True
    )
    log_odds = _logit(text_score) + (_logit(prior) - _logit(F.lit(corpus_mean)))
    return scored.join(sites, ["host", "path"]).select(
        *(F.col(n)["name"].alias(n) if n in strengths else n for n in scored.columns),
        posterior_mean("host", F.lit(corpus_mean)).alias("host_posterior"),
        posterior_mean("path", posterior_mean("host", F.lit(corpus_mean))).alias(
            "path_posterior"
        ),
        F.when(text_score.isNull(), 0.0)
        .otherwise(1 / (1 + F.exp(-log_odds)))
        .alias("score"),
    )


@frees_scratch
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Estimate the probability that each document is good, and flag whether to keep it.

    ``labels`` marks some ids as good (1) or bad (0), and the classifier is fitted on at most
    ``max_examples`` of them. The site statistics cover all documents. Returns one row per input
    row: its id, ``host``, ``path``, ``text_score``, the columns of ``shrink_by_site``, and ``keep``
    (whether ``score`` is at least ``threshold``).

    A text without words has a null text score and is not kept, and long texts are not truncated.
    A null host or path forms its own group. Null labels are ignored and duplicate labels averaged;
    with no labels, all texts score 0.5. Duplicate rows are counted separately, extra columns are
    ignored, and empty input returns no rows.
    """
    key = F.col(id_col).alias("id")
    texts = docs.select(key, host, path, text_bytes(text_col)).toDF(
        "id", "host", "path", "text"
    )
    labels = labels.select(key, F.col(label_col).cast("double").alias("label"))
    train_labels = _training_labels(texts, labels, max_examples)
    evidence = WordEvidence.fit(texts.join(train_labels, "id").select("text", "y"))
    features = text_features(F.col("text"), evidence).alias("features")
    doc_features = materialize(texts.select("id", "host", "path", features))
    classifier = _fit_classifier(doc_features, train_labels, max_examples)
    text_score = classifier.probability(F.col("features")).alias("text_score")
    scored = shrink_by_site(doc_features.select("id", "host", "path", text_score))
    return scored.withColumn("keep", F.col("score") >= threshold).withColumnRenamed(
        "id", id_col
    )
