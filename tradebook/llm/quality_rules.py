"""Quality rules: plain limits on text statistics, and robust multivariate outliers.

The statistics of a text are turned into a vector of roughly symmetric features. For each language
and source, the minimum covariance determinant gives a centre and scatter of the bulk of its texts:
from two starting subsets, the mean and covariance of the nearest part of the group are taken again
and again, and the fit with the smaller determinant counts. A group too small for a fit of its own is
judged by that of its language, or else of all texts. Texts whose Mahalanobis distance from the centre
is large are rejected. Everything is a DataFrame expression or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.storage import stored
from tradebook.llm.text import whole, words

#: Fewest words of a text, and most per cent of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Part of a group that a fit rests on.
CORE = 0.75
#: Steps of taking the nearest part anew.
STEPS = 4
#: Groups and languages with fewer texts than this have no scatter worth the name; a wider fit judges their texts.
LEAST_ROWS = 60
#: What a fit rests on: a language and source, a language, or all texts.
GROUP, LANGUAGE, ALL = range(3)
#: Columns that name a fit. Language and source are null where the fit spans all of them.
FIT = ["level", "lang", "source"]
#: Squared distance beyond which a text is an outlier.
CUTOFF = 150.0
#: Features and the least standard deviation taken for each. Without one, a feature that is
#: constant in most texts would make every other value infinitely far away.
FEATURES = {"length": 0.3, "word_length": 0.3, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.08}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts the words that lie in a three-word window found twice or more in the
    text. Sorting the windows' hashes with their places puts equal ones side by side.
    """
    n = F.size("words")
    windows = F.when(
        n >= 3,
        F.transform(
            F.slice("words", 1, F.greatest(n - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")),
        ),
    )
    lines = F.filter(F.split(whole("text"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    same = lambda w, i, step: F.coalesce(F.get("windows", i + step)["hash"] == w["hash"], F.lit(False))
    repeated = F.transform(
        F.filter("windows", lambda w, i: ((i > 0) & same(w, i, -1)) | same(w, i, 1)), lambda w: w["at"]
    )
    covered = F.array_distinct(
        F.concat("repeated", F.transform("repeated", lambda i: i + 1), F.transform("repeated", lambda i: i + 2))
    )
    return (
        docs.select(
            "doc_id",
            F.col("lang").cast("string").alias("lang"),
            F.col("source").cast("string").alias("source"),
            words("text").alias("words"),
            lines.alias("lines"),
            (F.length(whole("text")) - F.length(F.regexp_replace(whole("text"), "[#*$%&|<>]", ""))).alias("n_symbols"),
        )
        .withColumn("windows", F.sort_array(windows))
        .withColumn("repeated", repeated)
        .select(
            "doc_id",
            "lang",
            "source",
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(n >= 3, F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"),
        )
    )


def _features() -> list[Column]:
    words_ = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.col("word_chars") / words_,
        F.sqrt(F.col("n_symbols") / words_),
        F.log1p("n_dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words_),
    ]


def _distance(x: str, centre: str, factor: str) -> Column:
    """Squared Mahalanobis distance of ``x``, by forward substitution with the Cholesky factor's inverse."""
    d = len(FEATURES)
    total = F.lit(0.0)
    for i in range(d):
        along = F.lit(0.0)
        for j in range(i + 1):
            along += F.col(factor)[i * d + j] * (F.col(x)[j] - F.col(centre)[j])
        total += along * along
    return total


def _with_inverse_factor(fits: DataFrame) -> DataFrame:
    """Adds ``factor``, the inverse of the Cholesky factor of ``cov``, row by row, and ``log_det``."""
    d = len(FEATURES)
    for i in range(d):
        for j in range(i + 1):
            rest = F.col("cov")[i * d + j]
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            fits = fits.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(d):
        for i in range(j, d):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest -= F.col(f"l{i}{k}") * F.col(f"v{k}{j}")
            fits = fits.withColumn(f"v{i}{j}", rest / F.col(f"l{i}{i}"))
    factor = F.array(*[F.col(f"v{i}{j}") if j <= i else F.lit(0.0) for i in range(d) for j in range(d)])
    log_det = sum((F.log(f"l{i}{i}") for i in range(d)), F.lit(0.0)) * 2
    return fits.select(*FIT, "start", "n", "centre", factor.alias("factor"), log_det.alias("log_det"))


def _core(points: DataFrame) -> DataFrame:
    """The nearest ``CORE`` of each group's rows by ``distance``.

    Distances are counted in steps of a 32nd of their binary logarithm, so the limit comes from a
    table of bounded size for each group, and whole steps are taken.
    """
    binned = points.withColumn("bin", F.floor(32 * F.log2(F.col("distance") + 1e-6)).cast("int"))
    keys = [*FIT, "start"]
    nearer = Window.partitionBy(*keys).orderBy("bin")
    counts = binned.groupBy(*keys, "bin").count()
    limits = (
        counts.withColumn("upto", F.sum("count").over(nearer))
        .withColumn("all", F.sum("count").over(Window.partitionBy(*keys)))
        .where(F.col("upto") - F.col("count") < CORE * F.col("all"))
        .groupBy(*keys)
        .agg(F.max("bin").alias("limit"))
    )
    return _by_group(binned, limits).where("bin <= limit")


def _by_group(points: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins on language, source and, if both have them, level and start; null languages and sources are groups too."""
    keys = [k for k in (*FIT, "start") if k in points.columns and k in groups.columns]
    groups = groups.select(*[F.col(k).alias(f"of_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    return points.join(groups, on, "left").drop(*[f"of_{k}" for k in keys])


def _fit(core: DataFrame) -> DataFrame:
    """Mean and covariance of each group's rows, with the least deviations added to the diagonal."""
    d, least = len(FEATURES), list(FEATURES.values())
    x = [F.col("x")[i] for i in range(d)]
    sums = core.groupBy(*FIT, "start").agg(
        F.count("*").alias("n"),
        *[F.avg(x[i]).alias(f"m{i}") for i in range(d)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(d) for j in range(i + 1)],
    )
    cov = [
        F.col(f"c{max(i, j)}{min(i, j)}") + F.lit(least[i] ** 2 if i == j else 0.0) for i in range(d) for j in range(d)
    ]
    return _with_inverse_factor(
        sums.select(*FIT, "start", "n", F.array(*[f"m{i}" for i in range(d)]).alias("centre"), F.array(*cov).alias("cov"))
    )


def _spanned(level: str) -> list[Column]:
    """Language and source as the fit of this level has them."""
    return [F.when(F.col(level) < ALL, F.col("lang")).alias("lang"), F.when(F.col(level) == GROUP, F.col("source")).alias("source")]


def _levels(points: DataFrame) -> DataFrame:
    """``lang, source, level, serves``: the level whose fit judges a group, and those whose fits its texts are part of.

    That is the narrowest level with ``LEAST_ROWS`` texts; all texts are taken however few they are.
    Wider fits are only made where a group needs them, and then rest on the large groups too.
    """
    of_language = Window.partitionBy("lang")
    groups = (
        points.groupBy("lang", "source")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "level",
            F.when(F.col("rows") >= LEAST_ROWS, GROUP)
            .when(F.sum("rows").over(of_language) >= LEAST_ROWS, LANGUAGE)
            .otherwise(ALL),
        )
        .withColumn("for_language", F.max(F.col("level") == LANGUAGE).over(of_language))
    )
    widest = groups.agg(F.max("level").alias("widest"))
    serves = F.array(
        F.when(F.col("level") == GROUP, GROUP), F.when(F.col("for_language"), LANGUAGE), F.when(F.col("widest") == ALL, ALL)
    )
    return groups.crossJoin(F.broadcast(widest)).select("lang", "source", "level", F.array_compact(serves).alias("serves"))


def robust_fits(points: DataFrame) -> DataFrame:
    """``lang, source, n, centre, factor`` from rows of ``lang, source, x``: for each group the fit that judges it."""
    d = len(FEATURES)
    levels = stored(_levels(points), "levels")
    served = _by_group(points, levels.select("lang", "source", "serves")).select("lang", "source", "x", F.explode("serves").alias("level"))
    points = stored(served.select("level", *_spanned("level"), "x"), "points")
    groups = points.groupBy(*FIT).agg(
        *[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(d)],
    )
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(s)) for i, s in enumerate(FEATURES.values())]
    z = [F.abs(F.col("x")[i] - F.col(f"q{i}")[1]) / spread[i] for i in range(d)]
    starts = F.array(sum((v * v for v in z), F.lit(0.0)), F.greatest(*z))
    core = _core(_by_group(points, groups).select(*FIT, "x", F.posexplode(starts).alias("start", "distance")))
    for _ in range(STEPS):
        fits = stored(_fit(core), "scatter")
        moved = points.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
        near = _by_group(moved, fits).where(F.col("factor").isNotNull())
        core = _core(near.select(*FIT, "start", "x", _distance("x", "centre", "factor").alias("distance")))
    best = F.min(F.struct("log_det", "start", "n", "centre", "factor")).alias("best")
    fits = stored(_fit(core).groupBy(*FIT).agg(best).select(*FIT, "best.n", "best.centre", "best.factor"), "scatter")
    judged = levels.select(F.struct("lang", "source").alias("group"), "level", *_spanned("level"))
    return _by_group(judged, fits).select("group.lang", "group.source", "n", "centre", "factor")


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the plain limits with too few words or too many in repeated windows. The others
    are kept unless they lie far from the bulk of their language and source, or of a wider group if
    that one is small. Texts that fail take no part in the fits; ``distance`` is null for them alone.
    Null texts have no words; null languages and sources form groups of their own.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed), "text-statistics").withColumn(
        "x", F.array(*_features())
    )
    fits = robust_fits(rows.where("NOT base_failed").select("lang", "source", "x"))
    distance = F.when(~F.col("base_failed"), _distance("x", "centre", "factor"))
    return (
        _by_group(rows, fits)
        .withColumn("distance", distance)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "distance",
            (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))).alias("kept"),
        )
    )
