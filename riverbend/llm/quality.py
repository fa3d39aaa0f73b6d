"""Quality rules: fixed limits, then outliers among the texts of the same language and source.

Each text has a vector of statistics.  Texts of one language and source are
peers; their centre and covariance are minimum-covariance-determinant
estimates, which follow the most concentrated three quarters of the peers and
ignore the rest.  Estimates from few texts lean on those of the whole
language.  A text far from its peers by Mahalanobis distance is rejected.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.once import evaluate_once
from riverbend.operators.broadcast import broadcast_checked
from riverbend.session import materialize

SPACES = " \t\n\x0b\f\r"
WINDOW = 8
# Smallest and greatest hash of a text's windows: copies have both in common, near copies mostly at least one.
MARKS = ("least_window", "greatest_window")
# Statistics and the least standard deviation that each is taken to have among
# peers: a statistic that is constant among most peers still gets some play.
# All are shares or means, so that a text is as good as its peers at any length.
FEATURES = {"word_length": 0.25, "symbols": 0.08, "repeated_lines": 0.2, "repeated_words": 0.15}
# Share of the peers that the estimates follow, and the factor that makes their
# covariance right for normal data: 0.75 / P(chi2_6 <= q) with P(chi2_4 <= q) = 0.75.
CORE, CONSISTENCY = 0.75, 1.49
# Squared distance that one in 100,000 normal vectors of four statistics exceeds.
FARTHEST = 28.47
# Concentration steps; each lowers the determinant, most of it in the first two.
STEPS = 4
# The estimate of a source is blended with that of its language, which weighs as much as this many texts.
SHARED_TEXTS = 50


def text_statistics(df: DataFrame, text: str, keep: Sequence[str], marks: bool = False) -> DataFrame:
    """``keep`` columns and counts of words, characters in words, symbols, repeated lines and repeated words.

    With ``marks``, the ``MARKS`` by which copies are known follow.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in keep if c not in names]
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    trimmed = F.btrim(content, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    carried = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.lit(None)
    # One barrier per step: a lambda would compute an expression again for each element.
    hashed = evaluate_once(
        df.select(
            carried.alias("row"),
            F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
            F.length(F.regexp_replace(content, r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
            F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )
    )
    count = F.size("words")
    windows = F.when(
        count > WINDOW,
        F.transform(F.sequence(F.lit(1), count - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    rest = ["row", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windowed = evaluate_once(hashed.withColumn("n_words", count.cast("long")).select(*rest, windows.alias("windows")))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ends = [F.array_min("windows").alias(MARKS[0]), F.array_max("windows").alias(MARKS[1])] if marks else []
    sorted_windows = evaluate_once(windowed.select(*rest, *ends, F.when(some, placed).alias("windows")))
    known_by = MARKS if marks else ()
    twice = F.filter(
        "windows",
        lambda w, i: F.coalesce(w["hash"] == F.get("windows", i + 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get("windows", i - 1)["hash"], F.lit(False)),
    )
    found = evaluate_once(sorted_windows.select(*rest, *known_by, F.array_sort(F.transform(twice, lambda w: w["at"])).alias("starts")))
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0),
        lambda total, n: total + n,
    )
    repeated = F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")
    return found.select(*(F.col("row")[c].alias(c) for c in kept), *rest[1:], repeated, *known_by)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features(statistics: DataFrame) -> DataFrame:
    """Transform the counts so that ordinary texts scatter about evenly around a centre."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return statistics.withColumns(
        {
            "word_length": F.col("word_chars") / words,
            "symbols": F.sqrt(F.col("n_symbols") / words),
            "repeated_lines": F.sqrt(F.col("n_dup_lines") / words),
            "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def squared_distance() -> Column:
    """Mahalanobis distance of the features from the joined centre ``m<i>`` and inverse root ``w<i><j>``."""
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        line = sum((F.col(f"w{i}{j}") * (F.col(name) - F.col(f"m{j}")) for j, name in enumerate(list(FEATURES)[: i + 1])), F.lit(0.0))
        total = total + line * line
    return total


def inverse_root(moments: DataFrame) -> DataFrame:
    """Add the inverse of the lower Cholesky factor of the covariances ``c<i><j>`` as ``w<i><j>``."""
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(n):
        moments = moments.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in reversed(range(i)):
            part = sum((F.col(f"w{i}{k}") * F.col(f"l{k}{j}") for k in range(j + 1, i + 1)), F.lit(0.0))
            moments = moments.withColumn(f"w{i}{j}", -part / F.col(f"l{j}{j}"))
    return moments.select("peers", *(f"m{i}" for i in range(n)), *(f"w{i}{j}" for i in range(n) for j in range(i + 1)))


def moments(rows: DataFrame) -> DataFrame:
    """Number of rows, centre and covariance (made right for normal data) of each group of peers in ``rows``."""
    names = list(FEATURES)
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(names)]
    products = [
        (F.covar_pop(names[i], names[j]) * CONSISTENCY).alias(f"c{i}{j}") for i in range(len(names)) for j in range(i + 1)
    ]
    return rows.groupBy("peers").agg(F.count(F.lit(1)).alias("texts"), *means, *products)


def with_least_spread(found: DataFrame) -> DataFrame:
    """Add the least variances to the covariances."""
    return found.withColumns({f"c{i}{i}": F.col(f"c{i}{i}") + least**2 for i, least in enumerate(FEATURES.values())})


def blended(found: DataFrame) -> DataFrame:
    """Moments of each source, drawn towards those of its language the more the fewer texts it has."""
    values = [c for c in found.columns if c[0] in "mc"]
    language = found.where(F.size("peers") == 1).select(F.col("peers")[0].alias("language"), *(F.col(c).alias(f"all_{c}") for c in values))
    own = F.col("texts") / (F.col("texts") + SHARED_TEXTS)
    sources = found.where(F.size("peers") == 2).withColumn("language", F.col("peers")[0])
    return sources.join(broadcast_checked(language), "language").select(
        "peers", *((own * F.col(c) + (1 - own) * F.col(f"all_{c}")).alias(c) for c in values)
    )


def one_of_each(rows: DataFrame) -> DataFrame:
    """Join the copies of a text in a language and source into one row with their mean features."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    least, greatest = MARKS
    joined = rows.groupBy("language", "source", least).agg(F.min(greatest).alias(greatest), *means)
    return joined.groupBy("language", "source", greatest).agg(*means).drop(greatest)


def peer_limits(statistics: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """The estimates for each ``language`` and ``source``, from a stored table of text statistics with marks.

    Only texts that pass the fixed limits count, and copies count once: a text
    that was copied often would otherwise pass for the ordinary one.  The first
    estimate takes the texts near the medians; each step then takes the three
    quarters of the peers that are nearest by the estimate before.  This is done
    for each source and for each language as a whole, and the two are blended.
    """
    rows = features(statistics.where(~base_failed())).select(
        F.coalesce(F.col(language), F.lit("")).alias("language"), F.coalesce(F.col(source), F.lit("")).alias("source"), *MARKS, *FEATURES
    )
    groups = F.array(F.array("language", "source"), F.array("language"))
    rows = materialize(one_of_each(rows).select(F.explode(groups).alias("peers"), *FEATURES), "peer-features")
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in FEATURES]
    start = rows.groupBy("peers").agg(*quartiles)
    n = len(FEATURES)
    estimates = start.select(
        "peers",
        *(F.col(name)[1].alias(f"m{i}") for i, name in enumerate(FEATURES)),
        *(
            (1 / F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.35, F.lit(least)) if i == j else F.lit(0.0)).alias(f"w{i}{j}")
            for i, (name, least) in enumerate(FEATURES.items())
            for j in range(i + 1)
        ),
    )
    assert len(estimates.columns) == 1 + n + n * (n + 1) // 2
    for _ in range(STEPS):
        estimates = materialize(estimates, "peer-estimates")
        near = rows.join(broadcast_checked(estimates), "peers").select("peers", *FEATURES, squared_distance().alias("distance"))
        limits = near.groupBy("peers").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        found = moments(near.join(broadcast_checked(limits), "peers").where("distance <= limit"))
        estimates = inverse_root(with_least_spread(found))
    limits = inverse_root(with_least_spread(blended(materialize(found, "peer-moments"))))
    return materialize(
        limits.select(F.col("peers")[0].alias("language"), F.col("peers")[1].alias("source"), *limits.columns[1:]), "peer-limits"
    )


def judge(statistics: DataFrame, limits: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared, from the peers) and ``kept`` to text statistics.

    A text without estimates for its language and source has no distance and
    only has to pass the fixed limits.
    """
    estimates = limits.withColumnsRenamed({"language": "language of peers", "source": "source of peers"})
    same = (F.coalesce(F.col(language), F.lit("")) == F.col("language of peers")) & (
        F.coalesce(F.col(source), F.lit("")) == F.col("source of peers")
    )
    joined = features(statistics).join(broadcast_checked(estimates), same, "left")
    return joined.select(
        *(F.col(f"`{c}`") for c in statistics.columns),
        base_failed().alias("base_failed"),
        squared_distance().alias("distance"),
        (~base_failed() & (F.coalesce(squared_distance(), F.lit(0.0)) <= FARTHEST)).alias("kept"),
    )


def quality_verdicts(
    df: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang", source: str = "source"
) -> DataFrame:
    """Text statistics and verdict of every row.

    Result: ``key``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in eight-word windows that occur twice or more),
    ``base_failed``, ``distance`` and ``kept``.  NULL, empty and blank texts have
    no words and fail.  NULL languages and sources are groups of their own.
    Repeated rows each get their verdict.
    """
    plain = df.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"), F.col(f"`{source}`").alias("source")
    )
    statistics = materialize(text_statistics(plain, "text", ["key", "lang", "source"], marks=True), "text-statistics")
    return judge(statistics, peer_limits(statistics)).drop("lang", "source", *MARKS).withColumnRenamed("key", key)


def good_documents(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``df`` that the quality rules keep, with its columns.

    The statistics are computed twice, for the estimates and for the verdicts,
    so that texts are neither stored again nor joined.
    """
    plain = df.select(
        F.struct("*").alias("document"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"), F.col(f"`{source}`").alias("source")
    )
    limits = peer_limits(materialize(text_statistics(plain, "text", ["lang", "source"], marks=True), "text-statistics"))
    judged = judge(text_statistics(plain, "text", ["document", "lang", "source"]), limits)
    return judged.where("kept").select("document.*")
