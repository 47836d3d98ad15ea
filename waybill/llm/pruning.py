"""Frequency pruning to keep count-based models small enough to broadcast."""

from collections import defaultdict
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


def keep_most_frequent(counts: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Keep up to ``limit`` rows with the highest ``count``, with an equal quota per label.

    Each label's cutoff comes from a log-scale histogram of at most 512 buckets, which avoids a
    sort and keeps or drops tied rows together. ``counts`` is scanned twice.
    """
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    histograms = defaultdict(dict)
    for label, bucket_id, num_rows in (
        counts.groupBy(label_col, bucket).agg(F.count("*")).collect()
    ):
        histograms[label][bucket_id] = num_rows

    cutoffs = {}
    for label, histogram in histograms.items():
        buckets = sorted(histogram, reverse=True)
        totals = zip(buckets, accumulate(map(histogram.get, buckets)))
        cutoffs[label] = next(
            (b for b, total in totals if total > limit // len(histograms)), -1
        )
    if not cutoffs:
        return counts
    return counts.filter(
        bucket > F.create_map(*map(F.lit, chain(*cutoffs.items())))[F.col(label_col)]
    )
