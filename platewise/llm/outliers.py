"""Text statistics and robust multivariate outliers, in Spark SQL functions alone.

Each language and source gets a minimum-covariance-determinant estimate: starting
at the medians, the three quarters of its documents nearest to the current centre
give the next mean and covariance.  Documents far from their group's final
estimate, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import saved

GROUP = ["lang", "source"]
FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
#: Variances added to every estimate: differences within these say nothing about a text.
LEAST_SPREAD = [0.15, 0.1, 0.5, 0.1]
SHARE = 0.75
#: Makes the covariance of the nearest three quarters of normal data in four dimensions unbiased.
CONSISTENCY = 1.485
#: Squared distance that one in 100,000 normal vectors of four dimensions exceeds.
CUTOFF = 28.5


def text_statistics(text: Column) -> dict[str, Column]:
    """Word, symbol and repetition counts of a text; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return {
        "words": F.filter(F.split(F.translate(text, "\t\n\v\f\r", "     "), " "), lambda w: w != ""),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\v\f\r", "") != ""),
        "word_chars": F.length(F.translate(text, " \t\n\v\f\r", "")).cast("long"),
    }


#: A hash of every three-word window above its position, so that sorting brings equal windows together.
WINDOWS = """sort_array(transform(sequence(0, size(words) - 3), i -> shiftleft(
    xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i))"""
#: Positions of windows found twice or more, in text order.
REPEATED = """sort_array(transform(
    filter(windows, (w, i) -> (i > 0 and shiftright(w, bits) = shiftright(windows[i - 1], bits))
        or (i < size(windows) - 1 and shiftright(w, bits) = shiftright(windows[i + 1], bits))),
    w -> w & (shiftleft(1L, bits) - 1)))"""
#: Words under those windows; each window adds what the next one does not cover.
COVERED = """cast(aggregate(transform(repeated, (p, i) -> if(i < size(repeated) - 1, least(3L, repeated[i + 1] - p), 3L)),
    0L, (a, b) -> a + b) as long)"""


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to the columns ``keep``."""
    return (docs.select(*keep, *(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("bits", F.length(F.bin(F.size("words").cast("long"))))
            .withColumn("windows", F.when(F.size("words") >= 3, F.expr(WINDOWS)).otherwise(F.expr("array()").cast("array<long>")))
            .withColumn("repeated", F.expr(REPEATED)).withColumn("n_repeat_words", F.expr(COVERED))
            .select(*keep, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def _distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from its group's estimate."""
    same = [rows[c].eqNullSafe(groups[f"of_{c}"]) for c in GROUP]
    joined, total = rows.join(groups, same), F.lit(0.0)
    for i, name in enumerate(FEATURES):
        gap = F.col(name) - F.col(f"mean_{i}") - sum((F.col(f"l_{i}_{j}") * F.col(f"y_{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", gap / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return joined.withColumn("distance", total).select(*rows.columns, "distance")


def _factored(groups: DataFrame) -> DataFrame:
    """Cholesky factors l_i_j of each group's covariances c_i_j."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2 / 4))) if i == j
                                       else rest / F.col(f"l_{j}_{j}"))
    return groups


def _estimate(rows: DataFrame, start: bool = False) -> DataFrame:
    """Centre and covariance factors per group; at the start medians and the least spread."""
    out = []
    for i, a in enumerate(FEATURES):
        out.append((F.percentile_approx(a, 0.5, 1000) if start else F.avg(a)).alias(f"mean_{i}"))
        for j, b in enumerate(FEATURES[: i + 1]):
            spread = F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            out.append((F.max(spread) if start else F.covar_pop(a, b) * CONSISTENCY + spread).alias(f"c_{i}_{j}"))
    return _factored(rows.groupBy(*(F.col(c).alias(f"of_{c}") for c in GROUP)).agg(*out))


def reject_outliers(docs: DataFrame, steps: int = 3) -> DataFrame:
    """Statistics of every document and whether it is kept.

    A document fails outright with under 50 words or over half of them in
    repeated three-word windows; others are kept unless they are outliers of
    their language and source.  Null languages and sources are groups too, and
    a null or empty text fails with counts of 0.
    """
    counted = with_statistics(docs.select(F.col("doc_id").cast("long"), *GROUP, "text"), ["doc_id", *GROUP])
    words = F.greatest("n_words", F.lit(1))
    rows = saved(counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
                 .withColumns({"word_length": F.log1p(F.col("word_chars") / words), "symbols": F.sqrt(F.col("n_symbols") / words),
                               "repeated_lines": F.log1p("n_dup_lines"), "repeated_words": F.col("n_repeat_words") / words}),
                 "text-statistics")
    sound = rows.where("not base_failed").select(*GROUP, *FEATURES)
    groups = saved(_estimate(sound, start=True), "outlier-groups")
    for _ in range(steps):
        measured = _distance(sound, groups)
        limits = measured.groupBy(*(F.col(c).alias(f"of_{c}") for c in GROUP)).agg(
            F.percentile_approx("distance", SHARE, 1000).alias("limit"))
        near = measured.join(limits, [measured[c].eqNullSafe(limits[f"of_{c}"]) for c in GROUP]).where("distance <= limit")
        groups = saved(_estimate(near.select(*GROUP, *FEATURES)), "outlier-groups")
    judged = _distance(rows.where("not base_failed"), groups).withColumn("kept", F.col("distance") <= CUTOFF)
    failed = rows.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "distance")
