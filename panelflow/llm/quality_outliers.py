"""Quality rules: fixed limits, then multivariate outliers within each language and source.

Means and covariances of a few text statistics are estimated from the three quarters of each group's
texts that lie closest together (minimum covariance determinant), so junk does not shift them as long
as it makes up less than about a quarter of the group. Beyond that, junk that is alike counts as usual
there and is kept. Texts far away by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.staging import stage

SPACE = r"[\x20\x09-\x0D]+"
#: Transformed statistics and the least spread that each is taken to have.
FEATURES = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1}
#: Share of a group's texts whose covariance determinant is made least.
CORE_SHARE = 0.75
#: Squared distances are told apart in steps of this factor when the core is cut.
STEP = 1.02


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    All columns of ``docs`` but text are kept; counts replace columns of the same name. A NULL
    text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    others = [f"`{c}`" for c in docs.columns if c not in (
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    split = docs.select(
        *others,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.transform(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)
        ).alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        *others, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    hashes = F.col("_hashes")
    windows = hashed.withColumn(
        "_windows",
        F.when(
            F.size(hashes) > 3,
            F.transform(
                F.slice(hashes, 1, F.size(hashes) - 2),
                lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )
    # Only a text with an equal pair of windows needs their places: equal ones stand side by side
    # once sorted, and each covers the words up to the next, three at most.
    ordered = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    at = F.col("_sorted")
    found = ordered.withColumn(
        "_places",
        F.sort_array(
            F.transform(
                F.filter(
                    at,
                    lambda w, i: F.coalesce(w["h"] == F.get(at, i + 1)["h"], F.lit(False))
                    | F.coalesce(w["h"] == F.get(at, i - 1)["h"], F.lit(False)),
                ),
                lambda w: w["i"],
            )
        ),
    )
    places = F.col("_places")
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return found.select(
        *others, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).alias("n_repeat_words")
    )


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars") / words, F.lit(0.5))).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / (words / 10 + 1)).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
    ]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Weight, sums and sums of products of the features by group."""
    names = list(FEATURES)
    sums = [F.sum(n).alias(f"s_{n}") for n in names]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("w"), *sums, *products)


def _estimates(rows: DataFrame, support: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each (lang, source).

    A group leans on its language, and a language on the whole corpus, as if ``support`` texts of
    the wider group had been added; small groups thus need no rule of their own.
    """
    names = list(FEATURES)
    own = _moments(rows, ["_lang", "_source"])
    values = [c for c in own.columns if c not in ("_lang", "_source")]

    def rolled(keys: list[str], prefix: str) -> DataFrame:
        return own.groupBy(*keys).agg(*[F.sum(v).alias(prefix + v) for v in values])

    joined = own.join(rolled(["_lang"], "l_"), "_lang").crossJoin(F.broadcast(rolled([], "a_")))  # one row
    blended = joined.select(
        "_lang", "_source",
        *[
            (
                (F.col(v) + support * (F.col("l_" + v) + support * F.col("a_" + v) / F.col("a_w")) / (F.col("l_w") + support))
                / (F.col("w") + support)
            ).alias(v)
            for v in values
        ],
    )
    means = blended.select("_lang", "_source", *[F.col(f"s_{n}").alias(f"m_{n}") for n in names], *[
        (F.col(f"p_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") + (F.lit(FEATURES[a] ** 2) if a == b else F.lit(0.0))).alias(f"c_{a}_{b}")
        for i, a in enumerate(names) for b in names[: i + 1]
    ])
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                rest = rest - F.col(f"f_{a}_{k}") * F.col(f"f_{b}_{k}")
            factor = F.sqrt(F.greatest(rest, F.lit(1e-12))) if a == b else rest / F.col(f"f_{b}_{b}")
            means = means.withColumn(f"f_{a}_{b}", factor)
    return means.drop(*[f"c_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``: the squared Mahalanobis distance of each row from its group."""
    names, joined = list(FEATURES), rows.join(estimates, ["_lang", "_source"])
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"f_{a}_{b}") * F.col(f"_y_{b}")
        joined = joined.withColumn(f"_y_{a}", rest / F.col(f"f_{a}_{a}"))
    distance = sum((F.col(f"_y_{a}") * F.col(f"_y_{a}") for a in names), F.lit(0.0))
    return joined.select(*rows.columns, distance.alias("distance"))


def quality_verdicts(
    docs: DataFrame, min_words: int = 50, most_repeated: int = 50, limit: float = 40.0, rounds: int = 3,
    support: float = 200.0,
) -> DataFrame:
    """Statistics and verdict for every text: doc_id, the counts, base_failed, distance and kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` percent of them
    in repeated windows of three. Of the others, those with a squared distance over ``limit`` from
    their language and source are rejected. ``distance`` is NULL where the base rules failed. A NULL
    language or source is a group like any other. One row for each input row.
    """
    rows = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stage(
        rows.select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"),
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        ),
        "text-statistics",
    ).select("*", *_features())
    passed = rows.where(~F.col("base_failed"))
    estimates = _estimates(passed, support)
    for _ in range(rounds):
        # Concentration: the closest share of each group gives the next estimate.
        near = _with_distance(passed, estimates).withColumn(
            "_step", F.ceil(F.log(F.greatest("distance", F.lit(1e-6))) / F.log(F.lit(STEP)))
        )
        counts = near.groupBy("_lang", "_source", "_step").agg(F.count(F.lit(1)).alias("n"))
        steps = counts.groupBy("_lang", "_source").agg(F.sort_array(F.collect_list(F.struct("_step", "n"))).alias("steps"), F.sum("n").alias("all"))
        cut = F.aggregate(
            "steps", F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("cut")),
            lambda seen, step: F.struct(
                (seen["n"] + step["n"]).alias("n"),
                F.when(seen["n"] < CORE_SHARE * F.col("all"), step["_step"]).otherwise(seen["cut"]).alias("cut"),
            ),
        )["cut"]
        core = near.join(steps.select("_lang", "_source", cut.alias("_cut")), ["_lang", "_source"])
        estimates = stage(_estimates(core.where(F.col("_step") <= F.col("_cut")), support), "text-centres")
    judged = _with_distance(passed, estimates).unionByName(
        rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"),
    )
