"""Rule-based URL filtering with a character language model fallback for unmatched URLs, implemented in Spark SQL.

URLs that the rules allow or block train two variable-order Markov models with Witten-Bell smoothing. A URL's
``log_ratio`` is its mean per-character log-likelihood under the block model minus that under the allow model. A
holdout set of rule-labelled URLs calibrates this ratio into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.llm.frames import salted_join, text_of, unused_column_name
from dealdesk.session import materialize

NGRAM_ORDER = 5
HOLDOUT_MODULUS = 5
MOST_BROADCAST_GRAMS = 500_000
VERDICTS = ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _matching_rule_attribute(
    host: Column, path: Column, rules: Sequence[Rule], attribute: str
) -> Column:
    """Return an attribute of the longest matching rule. Ties prefer the longer host, then block over allow."""
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    dotted_host = F.concat(F.lit("."), host)
    conditions = [
        (dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path), rule)
        for rule in ranked_rules
    ]
    return F.coalesce(
        *(F.when(cond, getattr(rule, attribute)) for cond, rule in conditions),
        F.lit(None).cast("string"),
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Return padded n-grams of length ``order``, ending at each character after the scheme and at the end marker."""
    normalized_url = F.lower(F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    padded = F.concat(F.lit(_START * (order - 1)), normalized_url, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _explode_suffixes(order: int) -> Column:
    return F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 1)))
    )


def _join_ngram_table(
    facts: DataFrame, ngram_table: DataFrame, join_key: str
) -> DataFrame:
    """Join facts to a materialized n-gram table whose ``uses`` is an upper bound on each n-gram's fact count.

    N-grams with more than ``1 / MOST_BROADCAST_GRAMS`` of all uses are broadcast; there are always fewer than
    ``MOST_BROADCAST_GRAMS`` of them. Most facts therefore avoid a shuffle, and the remaining join has no hot keys.
    """
    is_frequent = (
        F.col("uses")
        > (ngram_table.agg(F.sum("uses")).first()[0] or 0) / MOST_BROADCAST_GRAMS
    )
    frequent = F.broadcast(ngram_table.filter(is_frequent))
    rare = ngram_table.filter(~is_frequent)
    return facts.join(frequent, join_key).unionByName(
        facts.join(frequent, join_key, "anti").join(rare, join_key)
    )


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute ln P(last character | context) under the block model minus the allow model for each distinct n-gram.

    A context seen n times with t distinct successors gives ``(count + t * p_lower) / (n + t)``, where ``p_lower`` is
    the probability with the context's first character dropped. An unseen context backs off to ``p_lower``, so each
    prediction uses the longest context that the data supports.
    """
    train_counts = [
        F.count_if(F.col("teaches") == model).alias(model) for model in VERDICTS
    ]
    counts = (
        ngrams.groupBy("gram")
        .agg(*train_counts, F.count("*").alias("uses"))
        .withColumn("suffix", _explode_suffixes(order))
    )
    counts = counts.groupBy("suffix").agg(
        *(F.sum(name).alias(name) for name in (*VERDICTS, "uses"))
    )
    # A context has at most one row per character of the alphabet, which bounds the window partition size.
    context_window = Window.partitionBy(F.left("suffix", F.length("suffix") - 1))
    terms = {}
    for model in VERDICTS:
        n_successors = F.count_if(F.col(model) > 0).over(context_window)
        denominator = F.sum(model).over(context_window) + n_successors
        terms[f"{model}_own"] = F.coalesce(F.try_divide(model, denominator), F.lit(0.0))
        terms[f"{model}_backoff"] = F.coalesce(
            F.try_divide(n_successors, denominator), F.lit(1.0)
        )
    smoothed = materialize(counts.withColumns(terms).select("suffix", "uses", *terms))

    def log_probability(model: str) -> Column:
        probability = F.lit(_UNSEEN_CHARACTER_PROBABILITY)
        for length in range(1, order + 1):
            has_length = F.length("suffix") == length
            discounted, backoff = (
                F.max(F.when(has_length, F.col(f"{model}_{term}")))
                for term in ("own", "backoff")
            )
            probability = discounted + backoff * probability
        return F.log(probability)

    full_ngrams = smoothed.filter(F.length("suffix") == order).select(
        F.col("suffix").alias("gram")
    )
    suffix_terms = _join_ngram_table(
        full_ngrams.withColumn("suffix", _explode_suffixes(order)), smoothed, "suffix"
    )
    log_ratio = log_probability(BLOCK) - log_probability(ALLOW)
    return materialize(
        suffix_terms.groupBy("gram").agg(
            log_ratio.alias("weight"), F.min("uses").alias("uses")
        )
    )


def _fit_calibration(scores: DataFrame) -> tuple[float, float] | None:
    """Return the slope and intercept mapping a log ratio to log-odds, or None if either model has no training data.

    The coefficients come from two equal-variance Gaussians fitted to the holdout URLs. If the holdout set is too
    small to separate the classes, the identity mapping is returned.
    """
    holdout = F.when(F.col("teaches").isNull(), F.col("log_ratio"))
    moments = (
        F.count("teaches").alias("taught"),
        F.avg(holdout).alias("mean"),
        F.var_pop(holdout).alias("variance"),
    )
    stats = {
        row.ruled: row
        for row in scores.filter("ruled IS NOT NULL")
        .groupBy("ruled")
        .agg(*moments)
        .collect()
    }
    if not all(verdict in stats and stats[verdict].taught for verdict in VERDICTS):
        return None
    allowed, blocked = stats[ALLOW], stats[BLOCK]
    if allowed.mean is None or blocked.mean is None or blocked.mean <= allowed.mean:
        return 1.0, 0.0
    slope = (blocked.mean - allowed.mean) / max(
        (allowed.variance + blocked.variance) / 2, _MIN_VARIANCE
    )
    return slope, -slope * (allowed.mean + blocked.mean) / 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = NGRAM_ORDER,
    block_prior: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id``, adding host, path, rule, verdict, ``log_ratio`` and ``p_block``.

    The longest matching rule determines the verdict. An unmatched URL is blocked if ``p_block`` exceeds 0.5, where
    ``block_prior`` is the prior probability that such a URL is unwanted. Each character is predicted from at most
    ``order - 1`` preceding characters. If either model has no training data, ``p_block`` is null and only rules block.

    A null URL is treated as empty, with an empty host and path. URLs are deduplicated before counting and scoring.
    The new columns overwrite columns of the same names, and empty input produces an empty result.
    """
    if order < 1 or not 0 < block_prior < 1:
        raise ValueError("The order must be at least 1, and the prior between 0 and 1")
    url = text_of("url")
    key_col = unused_column_name(pages, "url_key")
    rule_verdict = _matching_rule_attribute(
        extract_host(url), extract_path(url), rules, "verdict"
    )
    train_label = F.when(
        F.pmod(F.xxhash64(url), F.lit(HOLDOUT_MODULUS)) != 0, rule_verdict
    )
    urls = pages.select(url.alias("url")).distinct()
    urls = materialize(
        urls.withColumns(
            {
                key_col: F.unhex(F.md5(url)),
                "ruled": rule_verdict,
                "teaches": train_label,
            }
        )
    )

    ngrams = urls.select(
        key_col,
        "ruled",
        "teaches",
        F.explode(_char_ngrams(F.col("url"), order)).alias("gram"),
    )
    scored_ngrams = _join_ngram_table(ngrams, _ngram_log_ratios(ngrams, order), "gram")
    scores = materialize(
        scored_ngrams.groupBy(key_col, "ruled", "teaches").agg(
            F.avg("weight").alias("log_ratio")
        )
    )

    p_block = F.lit(None).cast("double")
    if calibration := _fit_calibration(scores):
        log_odds = (
            calibration[0] * F.col("log_ratio")
            + calibration[1]
            + math.log(block_prior / (1 - block_prior))
        )
        p_block = 1 / (1 + F.exp(-log_odds))
    pages = pages.drop("log_ratio").withColumn(key_col, F.unhex(F.md5(url)))
    host, path = F.col("host"), F.col("path")
    return (
        salted_join(
            pages, scores.select(key_col, "log_ratio"), key_col, F.col("page_id")
        )
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("rule", _matching_rule_attribute(host, path, rules, "name"))
        .withColumn("p_block", p_block)
        .withColumn("verdict", _matching_rule_attribute(host, path, rules, "verdict"))
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(F.col("p_block") > 0.5, BLOCK), F.lit(ALLOW)),
        )
        .drop(key_col)
    )
