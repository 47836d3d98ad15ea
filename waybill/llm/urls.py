"""Rule-based URL filtering, with a fallback classifier trained on the rules' verdicts.

Allowed and blocked URLs each train a character-level Markov model, whose orders are interpolated
with Witten-Bell smoothing. The implementation uses only built-in Spark expressions.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import text_of
from waybill.operators.rows import with_columns_evaluated_once
from waybill.operators.skew import lookup_join
from waybill.session import materialize_as_parquet, task_count

ALLOW, BLOCK = VERDICTS = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 128
_CALIBRATION_MODULUS = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host, its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Block rules take precedence over allow rules of the same length.
    """
    if unknown := {rule.verdict for rule in rules}.difference(VERDICTS):
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}")
    host, path = (
        F.regexp_extract(text_of("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})

    def matches(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        return host_matches & F.col("path").startswith(rule.path)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    names = (F.when(matches(rule), rule.host + rule.path) for rule in ranked)
    verdicts = (F.when(matches(rule), rule.verdict) for rule in ranked)
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(*names, null_string),
            "verdict": F.coalesce(*verdicts, null_string),
        }
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
    max_grams: int = 500_000,
) -> DataFrame:
    """Run ``apply_url_rules`` and predict a ``verdict`` for URLs that match no rule.

    ``log_ratio`` is the full URL's per-character log-likelihood under the block model minus that
    under the allow model, using contexts of up to ``order`` characters. A fifth of the rule-matched
    URLs are held out to calibrate it into ``block_probability``; the rest are used for training,
    with each distinct URL counted once. No n-grams are pruned. The score table is broadcast if it
    has at most ``max_grams`` rows and joined with ``lookup_join`` otherwise, with the same result.

    Null URLs are treated as empty. If either model has no training data, the probability is 0.5,
    so unmatched URLs are allowed at the default threshold.
    """
    labelled = apply_url_rules(pages.drop("log_ratio", "block_probability"), rules)
    keyed = labelled.select(
        text_of("url").alias("address"), "verdict", F.struct("*").alias("row")
    )
    # Each URL explodes to one row per character, so sizing by bytes would give too few partitions.
    num_partitions = task_count(pages.sparkSession)
    urls = materialize_as_parquet(
        keyed.drop("row").distinct().repartition(num_partitions, "address"), "urls"
    )
    is_held_out = F.pmod(F.xxhash64("address"), F.lit(_CALIBRATION_MODULUS)) == 0
    has_rule = F.col("verdict").isNotNull()

    counts = materialize_as_parquet(
        _gram_counts(urls.filter(has_rule & ~is_held_out), order), "url-grams"
    )
    ratios = materialize_as_parquet(
        _with_log_ratios(urls, counts, order, max_grams), "ratios"
    )
    if counts.select("verdict").distinct().count() == len(VERDICTS):
        slope, intercept = _fit_calibration(ratios.filter(has_rule & is_held_out))
    else:
        slope, intercept = 0.0, 0.0
    probability = 1 / (1 + F.exp(-slope * F.col("log_ratio") - intercept))
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        keyed.join(ratios.drop("verdict"), "address")
        .select("row.*", "log_ratio", probability.alias("block_probability"))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def _char_windows(urls: DataFrame, order: int) -> DataFrame:
    """Explode URLs into one ``window`` per character or end marker, with its preceding context."""
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    windows = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    # Key by URL hash so that the size of each exploded row is independent of URL length.
    keyed = with_columns_evaluated_once(urls, url_key=F.xxhash64("address"))
    return keyed.select("url_key", "verdict", F.explode(windows).alias("window"))


def _gram_counts(urls: DataFrame, order: int) -> DataFrame:
    """Count the character n-grams of length 1 to ``order + 1`` for each verdict."""
    suffixes = F.array(
        *(F.right("window", F.lit(size + 1)) for size in range(order + 1))
    )
    return (
        _char_windows(urls, order)
        .groupBy("verdict", "window")
        .count()
        .withColumn("gram", F.explode(suffixes))
        .groupBy("verdict", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _with_log_ratios(
    urls: DataFrame, counts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Add the ``log_ratio`` of each URL."""
    windows = _char_windows(urls, order).drop("verdict")
    distinct = materialize_as_parquet(
        windows.select("window").distinct(), "url-windows"
    )
    scores = materialize_as_parquet(
        _window_log_ratios(distinct, counts, order), "window-ratios"
    )
    if scores.count() <= max_grams:
        scored = windows.join(F.broadcast(scores), "window")
    else:
        scored = lookup_join(windows, scores, "window")
    ratios = scored.groupBy("url_key").agg(F.avg("log_ratio").alias("log_ratio"))
    return urls.join(ratios, F.xxhash64("address") == F.col("url_key")).drop("url_key")


def _window_log_ratios(windows: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Compute the ``log_ratio`` of the last character of each distinct ``window``.

    Each order scores only its own distinct n-grams. This limits skew: the number of rows per join
    key is bounded by the alphabet size.
    """

    def sum_by_verdict(value: Column) -> Column:
        sums = (
            F.sum(F.when(F.col("verdict") == name, value)).alias(name)
            for name in VERDICTS
        )
        return F.struct(*sums)

    context = F.left("gram", F.length("gram") - 1)
    grams = counts.groupBy("gram").agg(sum_by_verdict(F.col("count")).alias("seen"))
    contexts = counts.groupBy(context.alias("context")).agg(
        sum_by_verdict(F.col("count")).alias("total"),
        sum_by_verdict(F.lit(1)).alias("kinds"),
    )

    def interpolate(verdict: str) -> Column:
        count, total, n_types = (
            F.col(name)[verdict] for name in ("seen", "total", "kinds")
        )
        backoff = F.col(verdict)
        return F.coalesce(
            (F.coalesce(count, F.lit(0)) + n_types * backoff) / (total + n_types),
            backoff,
        )

    def get_suffixes(size: int) -> DataFrame:
        return windows.select(F.right("window", F.lit(size)).alias("gram")).distinct()

    scored = get_suffixes(1).withColumns(
        dict.fromkeys(VERDICTS, F.lit(_UNSEEN_PROBABILITY))
    )
    for size in range(order + 1):
        if size:
            next_order = get_suffixes(size + 1).withColumn(
                "shorter", F.right("gram", F.lit(size))
            )
            scored = next_order.join(
                scored.withColumnRenamed("gram", "shorter"), "shorter"
            )
        scored = (
            scored.join(grams, "gram", "left")
            .withColumn("context", context)
            .join(contexts, "context", "left")
            .select("gram", *(interpolate(name).alias(name) for name in VERDICTS))
        )
    return scored.select("gram", F.log(F.col(BLOCK) / F.col(ALLOW))).toDF(
        "window", "log_ratio"
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Return the slope and intercept that map ``log_ratio`` to the log-odds of blocking.

    Assumes each verdict's ratios are normally distributed with a shared variance. Priors are
    equal, since the class balance of rule-matched URLs says nothing about unmatched ones. Returns
    the identity mapping if either verdict has no URLs.
    """
    moments = F.count("*").alias("urls"), F.avg("log_ratio"), F.var_pop("log_ratio")
    stats = {
        row.verdict: row[1:]
        for row in held_out.groupBy("verdict").agg(*moments).collect()
    }
    if len(stats) < len(VERDICTS):
        return 1.0, 0.0
    counts, (allowed_mean, blocked_mean), variances = zip(
        *(stats[name] for name in VERDICTS)
    )
    variance = max(math.sumprod(counts, variances) / sum(counts), _MIN_VARIANCE)
    slope = max(blocked_mean - allowed_mean, 0.0) / variance
    return slope, -slope * (allowed_mean + blocked_mean) / 2
