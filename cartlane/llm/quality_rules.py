"""Quality rules: fixed limits plus robust multivariate outliers.

Each document gets text statistics. Fixed limits reject very short and very repetitive
texts. The rest are judged against their own (lang, source): a minimum covariance
determinant estimate gives each group a centre and covariance that bad documents cannot
pull along, and a document whose Mahalanobis distance from that centre is too large is
rejected.

The estimate starts from medians and repeats concentration steps: keep the share of rows
nearest to the present centre, then take mean and covariance of those. Each step is one
grouped aggregation, so a source holding most of the corpus is combined map-side and
never gathered. Everything is built-in column expressions.

A group's estimate is blended with the one over all documents, as if `shared_rows` of those
had joined the group: that decides in a group of few documents and fades as the group grows.

Defined cases: NULL or blank text has no words and fails the fixed limits; NULL lang and
source form groups of their own; repeated rows are judged alike; extra columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlane.llm.storage import stored
from cartlane.llm.text_columns import words_of

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class OutlierRule:
    """Settings of the robust estimate and its cut."""

    core_share: float = 0.75     # rows each concentration step keeps
    steps: int = 3
    max_distance2: float = 60.0  # squared Mahalanobis distance a kept document may have
    shared_rows: int = 100       # weight of all documents in each group's estimate


# Transformed statistics and the smallest standard deviation each is taken to have: most
# clean texts share the value 0 for some of them, which alone would give no spread at all.
FEATURES = {
    "z_length": 0.08,
    "z_symbols": 0.03,
    "z_upper": 0.04,
    "z_lines": 0.06,
    "z_repeats": 0.05,
}
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
# 75th percentile of the chi-squared distribution with as many degrees as features.
_CHI2_75 = 6.626


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_upper of every text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select("doc_id", *keep, text.alias("_text"), words_of(text).alias("_words"))
    df = df.select(
        "doc_id", *keep, "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        without(r"\p{Lu}+").cast("long").alias("n_upper"),
        lines.alias("_lines"),
    )
    # Hashes of 1, 2, 4 and then 5 neighbouring words; the last four starts have no full window.
    pair_up = "zip_with({0}, slice({1}, {2}, greatest(size({1}) - {3}, 0)), (x, y) -> xxhash64(x, y))"
    df = df.select(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols", "n_upper",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("transform(_words, x -> xxhash64(x))").alias("_h1"),
    )
    df = df.withColumn("_h2", F.expr(pair_up.format("_h1", "_h1", 2, 1)))
    df = df.withColumn("_h4", F.expr(pair_up.format("_h2", "_h2", 3, 2)))
    df = df.withColumn("_h5", F.expr(pair_up.format("_h4", "_h1", 5, 4))).drop("_h1", "_h2", "_h4")
    df = df.withColumn("_windows", F.expr("slice(_h5, 1, greatest(size(_h5) - 4, 0))")).drop("_h5")
    # Only texts with a repeated window pay for finding where the repeats lie.
    df = df.withColumn("_sorted", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
        "THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"))
    starts = ("sort_array(transform(filter(_sorted, (x, j) -> "
              "x.h = get(_sorted, j - 1).h OR x.h = get(_sorted, j + 1).h), x -> x.i))")
    covered = F.expr(
        f"aggregate({starts}, struct(0 AS n, -5 AS last), "
        "(a, i) -> struct(a.n + least(5, i - a.last) AS n, i AS last), a -> a.n)")
    return df.select(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("_sorted").isNotNull(), covered).otherwise(0).cast("long").alias("n_repeat_words"),
        "n_upper",
    )


def _features() -> dict[str, Column]:
    """Statistics on scales where clean texts of a group form one compact cloud.

    Shares are taken over n_words + 50, so that a short text needs more than one odd word
    to look unusual.
    """
    padded = F.col("n_words") + 50.0
    return {
        "z_length": F.log((F.col("word_chars") + 250.0) / padded),
        "z_symbols": F.sqrt(F.col("n_symbols") / padded),
        "z_upper": F.sqrt(F.col("n_upper") / padded),
        "z_lines": F.sqrt(F.col("n_dup_lines") / padded),
        "z_repeats": F.sqrt(F.col("n_repeat_words") / padded),
    }


def _with_factor(rows: DataFrame, covariance: Callable[[int, int], Column]) -> DataFrame:
    """Add the lower Cholesky factor l of the matrix with the entries covariance(i, j), i >= j."""
    for j, floor in enumerate(FEATURES.values()):
        inner = lambda i, j=j: sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        least = F.lit(floor * floor * 0.01)
        rows = rows.withColumn(f"l{j}{j}", F.sqrt(F.greatest(covariance(j, j) - inner(j), least)))
        below = {f"l{i}{j}": (covariance(i, j) - inner(i)) / F.col(f"l{j}{j}") for i in range(j + 1, len(_NAMES))}
        rows = rows.withColumns(below) if below else rows
    return rows


def _moments(rows: DataFrame, *by: str) -> DataFrame:
    """Mean and lower Cholesky factor of the covariance of the given rows, by group."""
    p = len(_NAMES)
    sums = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(z).alias(f"m{i}") for i, z in enumerate(_NAMES)],
        *[F.avg(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"s{i}{j}") for i, j in _PAIRS],
    )
    floor = [v * v for v in FEATURES.values()]

    def covariance(i: int, j: int) -> Column:
        value = F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        return F.greatest(value, F.lit(0.0)) + floor[i] if i == j else value
    sums = _with_factor(sums, covariance)
    return sums.select(*by, "n", *[f"m{i}" for i in range(p)], *[f"l{i}{j}" for i, j in _PAIRS])


def _distance2() -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, z in enumerate(_NAMES):
        known = sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append((F.col(z) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return ((left["overall"] == right["_o"]) & left["lang"].eqNullSafe(right["_l"])
            & left["source"].eqNullSafe(right["_s"]))


def _beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row beside its group's values; groups are few, so Spark usually broadcasts them."""
    named = groups.withColumnsRenamed({"overall": "_o", "lang": "_l", "source": "_s"})
    return rows.join(named, _same_group(rows, named), "left").drop("_o", "_l", "_s")


def _blended(estimates: DataFrame, rule: OutlierRule) -> DataFrame:
    """Each group's centre and covariance after `shared_rows` of all documents have joined it."""
    whole = estimates.where("overall").first()
    groups = estimates.where("NOT overall")
    if whole is None:
        return groups
    own = F.col("n") / (F.col("n") + rule.shared_rows * rule.core_share)
    apart = lambda i: F.col(f"m{i}") - whole[f"m{i}"]

    def covariance(i: int, j: int) -> Column:
        group = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j + 1)), F.lit(0.0)) * F.col("spread")
        everyone = sum(whole[f"l{i}{k}"] * whole[f"l{j}{k}"] for k in range(j + 1)) * whole["spread"]
        return own * group + (1 - own) * everyone + own * (1 - own) * apart(i) * apart(j)
    places = range(len(_NAMES))
    mixed = groups.select(
        "overall", "lang", "source", *[(whole[f"m{i}"] + own * apart(i)).alias(f"m{i}") for i in places],
        *[covariance(i, j).alias(f"c{i}{j}") for i, j in _PAIRS])
    return _with_factor(mixed, lambda i, j: F.col(f"c{i}{j}")).drop(*[f"c{i}{j}" for i, j in _PAIRS])


def robust_estimates(stats: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Minimum covariance determinant estimate of every (lang, source), blended with the overall one.

    `stats` has lang, source and the feature columns. Each core's covariance is widened by the
    factor that brings the core's distances to the size a normal cloud would have.
    """
    by = ("overall", "lang", "source")
    scopes = F.array(
        F.struct(F.lit(False).alias("overall"), "lang", "source"),
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("lang"),
                 F.lit(None).cast("string").alias("source")))
    rows = stats.select(F.inline(scopes), *_NAMES)
    floors = list(FEATURES.values())
    estimates = stored(rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(z, 0.5, 2000).alias(f"m{i}") for i, z in enumerate(_NAMES)],
        *[F.lit(floors[i] if i == j else 0.0).alias(f"l{i}{j}") for i, j in _PAIRS],
    ), "centres")
    for step in range(rule.steps + 1):
        cuts = (_beside(rows, estimates).groupBy(*by)
                .agg(F.percentile_approx(_distance2(), rule.core_share, 2000).alias("cut")))
        bounded = stored(_beside(estimates, cuts), "cuts")
        if step < rule.steps:
            core = _beside(rows, bounded).where(_distance2() <= F.col("cut"))
            estimates = stored(_moments(core, *by), "estimates")
    spread = F.greatest(F.col("cut") / _CHI2_75, F.lit(1.0))
    return stored(_blended(bounded.withColumn("spread", spread).drop("cut"), rule), "blended")


def judge_quality(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """One row per document: its statistics, base_failed, distance2 and kept.

    `docs` has doc_id, text, lang and source. `distance2` is NULL for documents that
    fail the fixed limits.
    """
    stats = text_statistics(docs, "lang", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stored(stats.withColumn("base_failed", failed).withColumns(_features()), "statistics")
    estimates = robust_estimates(stats.where(~F.col("base_failed")), rule)
    judged = _beside(stats.withColumn("overall", F.lit(False)), estimates).withColumn(
        "distance2", F.when(~F.col("base_failed"), _distance2()))
    kept = ~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= rule.max_distance2)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", kept.alias("kept"), "distance2")
