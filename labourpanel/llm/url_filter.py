"""Allow or block URLs using explicit rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Witten-Bell smoothing
interpolates each context with the next shorter one, so rarely observed contexts get less weight. A URL's
``log_ratio`` is its mean log-likelihood difference per character, which is calibrated to a probability on a
held-out fold of the labelled URLs.

Only DataFrame operations are used. The n-gram counts stay in a table, and frequent n-grams are partially
aggregated before the shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.llm.frames import (
    MaterialisedTable,
    pack_columns,
    materialise_with_stats,
    unpack_columns,
)
from labourpanel.operators.joins import join_summary

CLASS_LABELS = ("accepted", "rejected")

# Control characters that mark the start and end of a URL.
START, END = "\x02", "\x03"

# Uniform prior over characters, used as the base case for smoothing.
UNIFORM_PROBABILITY = 1 / 256

# Labelled URLs are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

# Log-likelihoods are summed as integer multiples of this, so the result is independent of summation order.
RESOLUTION = 1e-9

# Variance floor that keeps the calibration finite when the ratios within each class are all equal.
MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class CharacterModels:
    """Per-class counts of each ``gram``, and the total and distinct counts of characters following each context."""

    order: int
    grams: MaterialisedTable
    contexts: MaterialisedTable


@dataclass(frozen=True)
class UrlClassifier:
    """Calibrated character models. The log-odds of rejection are ``slope * log_ratio + intercept``."""

    models: CharacterModels
    slope: float
    intercept: float


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first listed."""

    def when_matches(rule: Rule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    no_match = F.lit(None).cast("struct<name:string,verdict:string>")
    return F.coalesce(
        *map(when_matches, sorted(rules, key=lambda rule: -len(rule.name))), no_match
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams: each character and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(START * order), F.col("url"), F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )


def _explode_suffixes(ngram_col: str, order: int) -> Column:
    """Explode an n-gram into its suffixes of length 1 to ``order + 1``."""
    return F.explode(
        F.array(*(F.right(ngram_col, F.lit(length)) for length in range(1, order + 2)))
    )


def _ngram_context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)


def fit_character_models(examples: DataFrame, order: int) -> CharacterModels:
    """Fit both models from ``url`` and ``is_rejected``, using contexts of up to ``order`` characters."""
    is_rejected = F.col("is_rejected")
    by_ngram = examples.select(
        _explode_ngrams(order).alias("longest"), is_rejected
    ).groupBy("longest")
    ngram_counts = by_ngram.agg(
        F.count_if(~is_rejected).alias("accepted"),
        F.count_if(is_rejected).alias("rejected"),
    )
    suffixes = ngram_counts.select(
        _explode_suffixes("longest", order).alias("gram"), *CLASS_LABELS
    )
    grams = materialise_with_stats(
        suffixes.groupBy("gram").agg(
            *(F.sum(label).alias(label) for label in CLASS_LABELS)
        )
    )
    contexts = grams.rows.groupBy(_ngram_context("gram").alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASS_LABELS),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
            for label in CLASS_LABELS
        ),
    )
    return CharacterModels(order, grams, materialise_with_stats(contexts))


def _log_probability(levels: Column, label: str) -> Column:
    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        num_distinct = level[f"{label}_kinds"]
        return F.coalesce(
            F.try_divide(
                F.coalesce(level[label], F.lit(0)) + num_distinct * backoff_prob,
                total + num_distinct,
            ),
            backoff_prob,
        )

    return F.log(F.aggregate(levels, F.lit(UNIFORM_PROBABILITY), interpolate))


def compute_log_ratios(urls: DataFrame, models: CharacterModels) -> DataFrame:
    """Compute ``log_ratio``, the mean per-character log-likelihood ratio of the rejected to the accepted model.

    Expects distinct ``url`` values. N-grams are keyed by a digest of their URL, so the cost is linear rather than
    quadratic in URL length.
    """
    hashed_urls = urls.select(
        "url", F.unhex(F.left(F.sha2("url", 256), F.lit(32))).alias("digest")
    )
    ngrams = hashed_urls.select(
        "digest", _explode_ngrams(models.order).alias("longest")
    )
    suffixes = (
        ngrams.select("longest")
        .distinct()
        .withColumn("gram", _explode_suffixes("longest", models.order))
    )
    suffix_counts = suffixes.withColumn("context", _ngram_context("gram")).join(
        models.grams.side, "gram", "left"
    )
    count_cols = [
        label + suffix for label in CLASS_LABELS for suffix in ("", "_total", "_kinds")
    ]
    levels = F.array_sort(
        F.collect_list(F.struct(F.length("gram"), *count_cols))
    ).alias("levels")
    ngram_levels = (
        suffix_counts.join(models.contexts.side, "context", "left")
        .groupBy("longest")
        .agg(levels)
    )
    log_ratio = _log_probability(F.col("levels"), "rejected") - _log_probability(
        F.col("levels"), "accepted"
    )
    quantised_ratios = materialise_with_stats(
        ngram_levels.select(
            "longest", F.round(log_ratio / RESOLUTION).cast("long").alias("steps")
        )
    )
    mean = F.sum("steps") * RESOLUTION / F.count("*")
    ratios = (
        ngrams.join(quantised_ratios.side, "longest")
        .groupBy("digest")
        .agg(mean.alias("log_ratio"))
    )
    return hashed_urls.join(ratios, "digest").drop("digest")


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds, assuming each class's ratios are normal with a shared variance.

    Returns the identity mapping if either class has fewer than two URLs, or rejected URLs do not score higher.
    """
    moments = [
        F.count("*").alias("n"),
        F.avg("log_ratio").alias("mean"),
        F.var_pop("log_ratio").alias("variance"),
    ]
    class_stats = {
        row.is_rejected: row
        for row in scored.groupBy("is_rejected").agg(*moments).collect()
        if row.n >= 2
    }
    if len(class_stats) < 2 or class_stats[True].mean <= class_stats[False].mean:
        return 1.0, 0.0
    accepted = class_stats[False]
    rejected = class_stats[True]
    pooled_variance = (
        accepted.n * accepted.variance + rejected.n * rejected.variance
    ) / (accepted.n + rejected.n - 2)
    slope = (rejected.mean - accepted.mean) / max(pooled_variance, MIN_VARIANCE)
    return (
        slope,
        math.log(rejected.n / accepted.n) - slope * (rejected.mean + accepted.mean) / 2,
    )


def fit_classifier(examples: DataFrame, order: int = 5) -> UrlClassifier:
    """Fit and calibrate a classifier on ``url`` and boolean ``is_rejected``, dropping duplicates and nulls."""
    labelled = materialise_with_stats(
        examples.select("url", "is_rejected").dropna().distinct().hint("rebalance")
    ).rows
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    models = fit_character_models(labelled.filter(~is_holdout), order)
    holdout = labelled.filter(is_holdout)
    return UrlClassifier(
        models,
        *_calibrate(
            holdout.join(
                compute_log_ratios(holdout.select("url").distinct(), models), "url"
            )
        ),
    )


def score_urls(urls: DataFrame, classifier: UrlClassifier) -> DataFrame:
    """Return each distinct non-null ``url`` with its ``log_ratio`` and ``block_probability``."""
    log_odds = classifier.slope * F.col("log_ratio") + classifier.intercept
    ratios = compute_log_ratios(urls.select("url").distinct(), classifier.models)
    return ratios.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` for each ``url``.

    The longest matching rule sets the verdict. If none matches, it is ``block`` when the probability exceeds
    ``threshold`` and ``allow`` otherwise, including when there is no training data. If no ``classifier`` is given,
    one is trained on the URLs that match a rule.

    All rows are returned, including duplicates, and URLs are scored without truncation. A null URL is treated as
    an empty string. Input columns with the same names as the new ones are overwritten.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pack_columns(
        pages, url=url, host=extract_host(url), path=extract_path(url)
    )
    with_rules = parsed.withColumn(
        "fitting", match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    if classifier is None:
        classifier = fit_classifier(
            with_rules.select(
                "url", (F.col("fitting.verdict") == "block").alias("is_rejected")
            )
        )
    scored = join_summary(with_rules, score_urls(with_rules, classifier), ["url"])
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumns(
        {
            "rule": F.col("fitting.name"),
            "verdict": F.coalesce("fitting.verdict", model_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )
