"""Quality rules: fixed base rules, then robust multivariate outliers.

Every document becomes a vector of transformed statistics (word length,
symbols, repeated lines, repeated passages, capitals, doubled words).  Per language and
source, a minimum-covariance-determinant estimate gives the centre and
covariance of the most concentrated three quarters of the vectors, so junk
cannot pull the estimate towards itself; documents whose Mahalanobis distance
from it is too large are rejected.

Everything is DataFrame expressions.  Text statistics are computed inside the
row, so texts are never shuffled; the estimates are sums and quantiles per
group, combined before the shuffle, so a source holding a third of all rows
costs no more than any other.

Defined results: a null or empty text has no words and fails the base rules.
A null language or source is a value of its own.  Groups smaller than
``MIN_GROUP`` are judged by their language's estimate, and languages smaller
than that by the estimate over all documents.  Larger ones are drawn towards that
estimate, the less the larger they are, so no single document more or less in a
group changes how it is judged.  An empty table gives an empty
result.  Extra input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import boxed, read, staged, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

MIN_GROUP = 200
#: Most groups whose estimates are sent to every task.
SENT_GROUPS = 20_000
#: Share of a group that the covariance is estimated on.
CORE = 0.75
#: Concentration steps; each one lowers the determinant or leaves it.
STEPS = 4
#: Squared distance beyond which a vector is an outlier.
CUTOFF = 40.0

#: Each statistic, and the smallest standard deviation it is credited with.  A
#: statistic that is the same in nearly every document of a group would
#: otherwise make any small deviation infinitely far.
FEATURES = {"word_length": 0.08, "symbols": 0.04, "repeated_lines": 0.08, "repeated_words": 0.08, "capitals": 0.06, "stutters": 0.06}


def _repeated_words(gram_count: Column, sorted_grams: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows'
    hashes sorted with their positions."""
    positions = F.transform(
        sorted_grams,
        lambda g, i: F.when((g["h"] == F.get(sorted_grams, i - 1)["h"]) | (g["h"] == F.get(sorted_grams, i + 1)["h"]), g["at"]),
    )
    found = F.sort_array(F.filter(positions, lambda p: p.isNotNull()))
    step = lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last"))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.when(gram_count > 0, F.aggregate(found, start, step, lambda acc: acc["n"])).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``row`` (the document) and ``stats``: its counts over the whole text,
    whether it fails the base rules, its group and its statistic vector ``x``."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    df = boxed(docs).withColumn("w", words(text))
    df = df.withColumn("h", F.transform("w", lambda w: F.xxhash64(w)))
    h = F.col("h")
    window = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
    df = df.withColumn(
        "g", F.when(F.size("h") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("h") - WINDOW), window)).otherwise(F.array().cast("array<bigint>"))
    )
    # Sorting is only needed for texts in which some window occurs twice.
    g = F.col("g")
    df = df.withColumn(
        "s",
        F.when(
            F.size(F.array_distinct(g)) < F.size(g),
            F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    h = F.col("h")
    df = df.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[\p{Lu}!]")).cast("long").alias("n_capitals"),
        lines.alias("lines"),
        _repeated_words(F.size("s"), F.col("s")).cast("long").alias("n_repeat_words"),
        F.size(F.filter(h, lambda x, i: x == F.get(h, i - 1))).alias("n_stutters"),
    )
    n, chars = F.col("n_words"), F.col("word_chars")
    df = df.withColumn("n_lines", F.size("lines")).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
    )
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    # Shares are pulled towards zero in short texts, where one symbol or one
    # repeated line says little, and spread evenly by the arcsine transform.
    share = lambda k, total, prior: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(k) / (total + prior))))
    x = {
        "word_length": F.log((chars + 50) / (n + 10)),
        "symbols": share("n_symbols", chars, 500),
        "repeated_lines": share("n_dup_lines", F.col("n_lines"), 20),
        "repeated_words": share("n_repeat_words", n, 100),
        "capitals": share("n_capitals", chars, 500),
        "stutters": share("n_stutters", n, 50),
    }
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = F.struct(*fields, failed.alias("base_failed"), *[v.alias(f"x_{k}") for k, v in x.items()])
    return df.select(
        "row",
        # Exploding a single element keeps later filters above this point; moved
        # below it, they would work the statistics out over and over.
        F.explode(F.array(stats)).alias("stats"),
        F.to_json(F.struct(F.col("row.lang"), F.col("row.source")), {"ignoreNullFields": "false"}).alias("group"),
        F.to_json(F.struct(F.col("row.lang")), {"ignoreNullFields": "false"}).alias("language"),
    )


def _squared_distance(x: list[Column], centre: list[Column], factor: dict[tuple[int, int], Column]) -> Column:
    """Mahalanobis distance squared by forward substitution: with covariance
    L·Lᵀ, it is the squared length of the solution z of L·z = x - centre."""
    z: list[Column] = []
    for i in range(len(x)):
        rest = x[i] - centre[i]
        for k in range(i):
            rest = rest - factor[i, k] * z[k]
        z.append(rest / factor[i, i])
    return sum((v * v for v in z[1:]), z[0] * z[0])


def _with_factor(moments: DataFrame) -> DataFrame:
    """Centre ``m_i`` and Cholesky factor ``l_i_k`` of every estimate, from
    counts, sums and sums of products of the standardised vectors."""
    p = len(FEATURES)
    df = moments.select("key", *[(F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in range(p)], "n", *[f"s_{i}_{k}" for i in range(p) for k in range(i + 1)])
    for i in range(p):
        for k in range(i + 1):
            a = F.col(f"s_{i}_{k}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{k}")
            for j in range(k):
                a = a - F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}")
            # Vectors are in units of the smallest credited deviation, so one
            # unit of variance is added rather than letting a factor vanish.
            a = F.sqrt(F.greatest(a, F.lit(0.0)) + 1.0) if i == k else a / F.col(f"l_{k}_{k}")
            df = df.withColumn(f"l_{i}_{k}", a)
    return df.select("key", *[f"m_{i}" for i in range(p)], *[f"l_{i}_{k}" for i in range(p) for k in range(i + 1)])


def _eased(moments: DataFrame, keys: DataFrame) -> DataFrame:
    """Mean moments of every estimate, mixed with those of the wider one (a
    group's language, a language's whole corpus) by ``MIN_GROUP`` documents' worth:
    wholly at the size from which a group has an estimate of its own, hardly in a
    large group."""
    sums = [c for c in moments.columns if c.startswith("s_")]
    means = moments.select("key", F.lit(1).alias("n"), *[(F.col(c) / F.col("n")).alias(c) for c in sums])
    wider = means.filter(F.col("key") == "all")
    done = wider
    for level in (F.col("parent") == "all", F.col("parent") != "all"):
        above = wider.select(F.col("key").alias("parent"), F.struct(*sums).alias("above"))
        own = means.join(keys.filter(level), "key").join(above, "parent")
        share = MIN_GROUP / F.col("size")
        wider = own.select("key", "n", *[(F.col(c) * (1 - share) + F.col(f"above.{c}") * share).alias(c) for c in sums])
        done = done.union(wider)
    return done


def _distance_column(vector: str = "x") -> Column:
    p = range(len(FEATURES))
    return _squared_distance(
        [F.col(f"{vector}_{i}") for i in p], [F.col(f"m_{i}") for i in p], {(i, k): F.col(f"l_{i}_{k}") for i in p for k in range(i + 1)}
    )


def _vectors() -> list[Column]:
    return [(F.col(f"stats.x_{name}") / least).alias(f"x_{i}") for i, (name, least) in enumerate(FEATURES.items())]


def _sent_along(df: DataFrame) -> DataFrame:
    """A table of one row per group, marked to be sent to every task unless the
    groups are too many for that.  Rows then stay where they are, also those of a
    group that holds most of them."""
    return F.broadcast(df) if df.count() <= SENT_GROUPS else df


def fit(statistics: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates: ``key`` (a group, a language,
    or ``all``), centre and Cholesky factor.  Documents failing the base rules
    take no part.  ``statistics`` needs the columns of ``with_statistics``."""
    p = range(len(FEATURES))
    good = statistics.filter(~F.col("stats.base_failed"))
    # Groups too small for an estimate of their own fall under their language,
    # then under the estimate over all documents.
    x = staged(good.select("group", "language", *_vectors()), "quality_vectors")
    sizes = x.groupBy("group", "language").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.select(F.col("group").alias("key"), F.col("language").alias("parent"), F.col("n").alias("size"))
    languages = sizes.groupBy(F.col("language").alias("key"), F.lit("all").alias("parent")).agg(F.sum("n").alias("size"))
    keys = staged(groups.union(languages).filter(F.col("size") >= MIN_GROUP), "quality_keys")
    members = x.withColumn("key", F.explode(F.array("group", "language", F.lit("all")))).select("key", *[f"x_{i}" for i in p])
    members = staged(members.join(_sent_along(keys.select("key").union(members.sparkSession.createDataFrame([("all",)], "key string"))), "key", "left_semi"), "quality_members")
    # Start: the median and the median absolute deviation of each statistic.
    medians = staged(members.groupBy("key").agg(*[F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in p]), "quality_medians")
    spread = members.join(_sent_along(medians), "key").groupBy("key").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in p],
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5, 1000).alias(f"d_{i}") for i in p],
    )
    estimate = staged(
        spread.select(
            "key", *[f"m_{i}" for i in p],
            *[(F.sqrt(F.pow(1.4826 * F.col(f"d_{i}"), F.lit(2.0)) + 1.0) if i == k else F.lit(0.0)).alias(f"l_{i}_{k}") for i in p for k in range(i + 1)],
        ),
        "quality_estimate",
    )
    for step in range(1, STEPS + 1):
        near = members.join(_sent_along(estimate), "key").select("key", *[f"x_{i}" for i in p], _distance_column().alias("d2"))
        limits = staged(near.groupBy("key").agg(F.percentile_approx("d2", CORE, 1000).alias("limit")), "quality_limits")
        core = near.join(_sent_along(limits), "key").filter(F.col("d2") <= F.col("limit"))
        moments = core.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(f"x_{i}").alias(f"s_{i}") for i in p],
            *[F.sum(F.col(f"x_{i}") * F.col(f"x_{k}")).alias(f"s_{i}_{k}") for i in p for k in range(i + 1)],
        )
        if step == STEPS:
            moments = _eased(staged(moments, "quality_moments"), keys)
        estimate = staged(_with_factor(moments), "quality_estimate")
    return estimate


def judge(statistics: DataFrame, estimate: DataFrame) -> DataFrame:
    """``statistics`` with ``distance`` (squared, from the document's group)
    and ``kept``."""
    out = statistics.select("*", *_vectors())
    params = [c for c in estimate.columns if c != "key"]
    for level, key in (("g", F.col("group")), ("a", F.col("language")), ("z", F.lit("all"))):
        side = _sent_along(estimate.select(F.col("key").alias(f"{level}_key"), F.struct(*params).alias(level)))
        out = out.join(side, key == F.col(f"{level}_key"), "left").drop(f"{level}_key")
    out = out.withColumn("e", F.coalesce("g", "a", "z")).select("row", "stats", *[f"x_{i}" for i in range(len(FEATURES))], "e.*")
    out = out.select("row", "stats", _distance_column().alias("distance"))
    return out.withColumn("kept", ~F.col("stats.base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.  They are written
    beside their statistics, which are thus worked out once."""
    statistics = staged(with_statistics(docs), "quality_statistics")
    return judge(statistics, fit(statistics)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    narrow = with_statistics(docs)
    narrow = staged(narrow.withColumn("row", F.struct(F.col("row.doc_id"))), "quality_statistics")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judge(narrow, fit(narrow)).select("row.doc_id", *[f"stats.{c}" for c in counts], "kept", "distance")
