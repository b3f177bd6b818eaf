"""Quality rules: fixed limits first, then robust multivariate outliers within a language and source.

Word statistics of a document form a vector.  For each language and source the minimum covariance
determinant is approached by concentration steps from two starts: the :data:`CORE` share of documents
nearest to the centre gives the next centre and covariance, and the smaller determinant wins.  Documents
whose Mahalanobis distance exceeds :data:`CUTOFF` are rejected.  The smaller a group, the more its estimate
is drawn towards that of its language, and that towards the estimate of all documents.  Each step is a grouped
aggregation over a few numbers per document, so a source of any size is summed where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emberstar.llm.storing import stored

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 5
#: Share of a group that the robust estimates rest on.
CORE = 0.75
#: The core of normal data varies less than all of it: for four statistics and this CORE, its covariance
#: times this factor is that of the whole group.
CONSISTENT = 1.487
STEPS = 3
#: Documents that the wider estimate stands for when it is blended with a group's own.
WEIGHT = 100
#: Squared distance beyond which a document is rejected: the 0.9999 quantile of chi-squared with four degrees of freedom.
CUTOFF = 23.5

#: Transformed statistics, and the standard deviation that each is given at least. Ratios that are zero
#: for nearly all documents would otherwise leave no room for a single symbol or repeated line. Each is low
#: enough for its statistic to reject a document alone.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.10),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.08),
}
NAMES = list(VECTOR)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
#: What stands for the source in the estimates of a whole language, and of all documents.
LANGUAGE, ALL = "language", "all"


def repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.flatten(F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(windows), F.lit(1))), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(F.array_distinct(twice)), zero, lambda to, i: F.struct(
        (to["words"] + i + WINDOW - F.greatest(i, to["end"])).alias("words"), (i + WINDOW).alias("end")), lambda to: to["words"])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` (long).

    A null text has no words.  Lines count only if they hold a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    symbols = F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))

    def joined(column: str, skip: int, other: str) -> Column:
        """Each hash with the one ``skip`` places on in ``other``."""
        return F.zip_with(column, F.slice(other, skip + 1, F.greatest(F.size(other), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    return (
        docs.withColumn("_text", F.array_remove(F.split(whole, SPACE, -1), ""))
        .withColumn("_words", F.transform("_text", lambda w: F.xxhash64(w)))
        .withColumn("_lines", F.filter(F.split(whole, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
        .withColumn("_two", joined("_words", 1, "_words"))
        .withColumn("_four", joined("_two", 2, "_two"))
        .withColumn("_five", F.slice(joined("_four", 4, "_words"), 1,
                                     F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_text", "")).cast("long"),
            "n_symbols": F.when(whole.rlike(f"[{SYMBOLS}]"), symbols).otherwise(0).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.size(F.array_distinct("_five")) < F.size("_five"), repeated_words(F.col("_five")))
            .otherwise(0).cast("long"),
        })
        .drop("_text", "_words", "_lines", "_two", "_four", "_five")
    )


def factor(row: dict[tuple[int, int], Column]) -> dict[tuple[int, int], Column]:
    """The Cholesky factor of a covariance given by its lower triangle."""
    out: dict[tuple[int, int], Column] = {}
    for i, j in PAIRS:
        left = row[i, j] - sum((out[i, k] * out[j, k] for k in range(j)), F.lit(0.0))
        out[i, j] = F.sqrt(left) if i == j else left / out[j, j]
    return out


def distance() -> Column:
    """Squared Mahalanobis distance of a vector to its group's centre ``m_i`` by the factor ``l_i_j``."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        inner = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(inner / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def numbers(kind: str) -> list[str]:
    """Names of the centre ``m_i``, spread ``s_i``, covariance ``c_i_j`` or factor ``l_i_j`` columns."""
    return [f"{kind}_{i}" for i in range(len(NAMES))] if kind in "ms" else [f"{kind}_{i}_{j}" for i, j in PAIRS]


def with_factor(groups: DataFrame) -> DataFrame:
    """``groups`` with the Cholesky factor of their covariance in place of it."""
    floor = [low * low for _, low in VECTOR.values()]
    lower = factor({(i, j): F.col(f"c_{i}_{j}") + (floor[i] if i == j else 0.0) for i, j in PAIRS})
    return groups.withColumns({f"l_{i}_{j}": lower[i, j] for i, j in PAIRS}).drop(*numbers("c"))


def starts(vectors: DataFrame) -> DataFrame:
    """Two first estimates of each group, told apart by ``start``, both from medians and absolute deviations.

    The first takes the statistics as unrelated. The second adds their correlation after each is squashed by
    a hyperbolic tangent, so that far values weigh little more than near ones.
    """
    middle = vectors.groupBy("lang", "source").agg(*(F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(NAMES)))
    # 1.4826 turns the median absolute deviation of normal data into a standard deviation.
    spread = stored(matched(vectors, middle).groupBy("lang", "source").agg(
        *(F.first(m).alias(m) for m in numbers("m")),
        *((1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5)).alias(f"s_{i}") for i, x in enumerate(NAMES))),
        "group-spreads")
    squashed = [F.when(F.col(f"s_{i}") > 0, F.tanh((F.col(x) - F.col(f"m_{i}")) / F.col(f"s_{i}"))).otherwise(0.0)
                for i, x in enumerate(NAMES)]
    related = matched(vectors, spread).groupBy("lang", "source").agg(
        *(F.first(c).alias(c) for c in numbers("m") + numbers("s")),
        *(F.covar_pop(squashed[i], squashed[j]).alias(f"r_{i}_{j}") for i, j in PAIRS))

    def covariance(start: int) -> Column:
        def entry(i: int, j: int) -> Column:
            both = F.col(f"s_{i}") * F.col(f"s_{j}")
            if i == j:
                return both
            size = F.sqrt(F.col(f"r_{i}_{i}") * F.col(f"r_{j}_{j}"))
            return both * F.when(size > 0, F.col(f"r_{i}_{j}") / size).otherwise(0.0) if start else F.lit(0.0)

        return F.struct(F.lit(start).alias("start"), *(entry(i, j).alias(f"c_{i}_{j}") for i, j in PAIRS))

    return related.select("lang", "source", *numbers("m"), F.explode(F.array(covariance(0), covariance(1))).alias("of")).select(
        "lang", "source", "of.start", *numbers("m"), *(f"of.{c}" for c in numbers("c")))


def estimates(vectors: DataFrame) -> DataFrame:
    """Size ``n``, centre and covariance of each ``lang`` and ``source``: of two starts, the one that ends with
    the smaller determinant."""
    group = ["lang", "source", "start"]
    now = starts(vectors)
    for _ in range(STEPS):
        now = stored(with_factor(now), "group-estimates")
        far = stored(matched(vectors, now).select(*group, *NAMES, distance().alias("far")), "group-distances")
        core = stored(far.groupBy(group).agg(F.percentile_approx("far", CORE, 1000).alias("reach"), F.count(F.lit(1)).alias("n")),
                      "group-reach")
        now = matched(far, core).where("far <= reach").groupBy(group).agg(
            F.first("n").alias("n"), *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(NAMES)),
            *((CONSISTENT * F.covar_pop(NAMES[i], NAMES[j])).alias(f"c_{i}_{j}") for i, j in PAIRS))
    kept = ["n", *numbers("m"), *numbers("c")]
    size = sum((F.ln(f"l_{i}_{i}") for i in range(len(NAMES))), F.lit(0.0))
    sized = now.join(with_factor(now).select(*(F.col(c).alias(f"_{c}") for c in group), size.alias("size")),
                     [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    best = sized.groupBy("lang", "source").agg(F.min_by(F.struct(*kept), F.struct("size", "start")).alias("best"))
    return stored(best.select("lang", "source", "best.*"), "group-estimates")


def matched(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join on language, source and, if both have it, start, where null is a value like any other."""
    keys = [k for k in ("lang", "source", "start") if k in rows.columns and k in groups.columns]
    groups = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(groups, same, how).drop(*(f"_{k}" for k in keys))


def blended(own: Column, wider: Column) -> Column:
    """The estimate ``own``, drawn towards ``wider`` as if that stood for :data:`WEIGHT` more documents."""
    share = own["n"] / (own["n"] + WEIGHT)
    return F.struct(own["n"].alias("n"), *(
        (share * own[c] + (1 - share) * wider[c]).alias(c) for c in numbers("m") + numbers("c")))


def with_group(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the estimate that judges them: their group's, blended with their language's, which is
    blended with that of all documents."""
    nothing = F.lit(None).cast(vectors.schema["lang"].dataType)
    wider = F.explode(F.array(F.struct(F.col("lang"), F.lit(LANGUAGE).alias("source")),
                              F.struct(nothing.alias("lang"), F.lit(ALL).alias("source"))))
    wide = estimates(vectors.select(wider.alias("to"), *NAMES).select("to.*", *NAMES))
    own = estimates(vectors.select("lang", "source", *NAMES))
    estimate = F.struct("n", *numbers("m"), *numbers("c"))
    everything = wide.where(F.col("source") == ALL).select(estimate.alias("_all"))
    language = wide.where(F.col("source") == LANGUAGE).crossJoin(F.broadcast(everything)).select(
        F.col("lang").alias("_lang"), blended(estimate, F.col("_all")).alias("_language"))
    groups = own.join(language, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", blended(estimate, F.col("_language")).alias("_group"))
    return matched(vectors, stored(with_factor(groups.select("lang", "source", "_group.*")).drop("n"), "group-estimates"))


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    Fewer than ten words, or more than a fifth of the words in repeated windows, fail a document at
    once and keep it out of the estimates; it has no ``distance``.  An empty table gives an empty result.
    """
    stats = with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    stats = stats.withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    stats = stored(stats, "document-statistics")
    vector = {name: F.expr(formula) for name, (formula, _) in VECTOR.items()}
    good = stats.where("NOT base_failed").withColumns(vector)
    passed = with_group(good).withColumn("distance", distance())
    columns = [*stats.columns, "distance"]
    failed = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.select(columns).unionByName(failed.select(columns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
