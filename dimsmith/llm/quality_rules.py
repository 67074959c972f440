"""Quality rules: fixed limits, then documents unlike the rest of their source.

Fixed limits catch texts that are too short or repeat themselves.  Everything
else depends on where a text comes from: tables are normal on one site and junk
on another.  So each language and source describes its own normal documents by
the mean and covariance of four statistics, estimated so that junk has no say in
them: the minimum covariance determinant looks for the three quarters of the
documents that lie closest together.  Documents far from these, measured in
their covariance, are rejected.

Only DataFrame functions are used.  The texts are read once; all later steps work
on a few numbers a document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.tables import written

WINDOW = 5           # words that count as a repeated passage
FEWEST_WORDS = 10
REPEATED_PERCENT = 20
FEWEST_DOCUMENTS = 40  # a source with fewer is pooled with others of its language
CORE = 0.75          # share of the documents that estimates rest on
STEPS = 5            # concentration steps; the estimates hardly move after these
# The core of normally distributed statistics varies less than all of them, by this factor.
CORE_FACTOR = 1.485
# Squared distance that one in 10,000 normally distributed documents exceeds.
FARTHEST = 23.5
# Each statistic and how much it varies at least (standard deviation): where nearly
# all documents of a source have no symbol at all, a single one proves nothing.
STATISTICS = {
    "word_length": (F.log, "word_chars / n_words", 0.15),
    "symbols": (F.log1p, "n_symbols / n_words", 0.05),
    "repeated_lines": (F.sqrt, "n_dup_lines / n_lines", 0.2),
    "repeated_words": (F.sqrt, "n_repeat_words / n_words", 0.2),
}
_SPACE = " \t\n\u000b\f\r"


def _joined(windows: str, others: str, step: int) -> Column:
    """Hashes of longer windows: each window with the one ``step`` words later."""
    starts = F.slice(windows, F.lit(1), F.greatest(F.size(others) - step, F.lit(0)))
    return F.transform(starts, lambda window, i: F.xxhash64(window, F.get(others, i + step)))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    numbered = F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at")))
    ordered = F.sort_array(numbered)

    def repeated(all_: Column) -> Column:
        def place(one: Column, i: Column) -> Column:
            twin = [F.get(all_, i + step)["window"].eqNullSafe(one["window"]) for step in (-1, 1)]
            return F.when(twin[0] | twin[1], one["at"])
        return F.sort_array(F.array_compact(F.transform(all_, place)))

    def covered(places: Column) -> Column:
        # A window covers its words up to where the next repeated one begins.
        def new(at: Column, i: Column) -> Column:
            return F.coalesce(F.least(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(places, new), F.lit(0), lambda total, n: total + n)

    return _let(_let(ordered, repeated), covered)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and what the rules need to know of each text.

    Words are what white space (space and the ASCII controls 9-13) separates.
    ``word_chars``: their characters; ``n_symbols``: characters out of
    ``#*$%&|<>``; ``n_lines``: lines with a word, and ``n_dup_lines`` those equal to
    an earlier one; ``n_repeat_words``: words in five-word windows that occur
    twice or more.  A missing text has none of all."""
    without_space = reduce(lambda text, one: F.replace(text, F.lit(one), F.lit("")), _SPACE, F.col("text"))
    # Each step is a column of its own: used twice in one expression, it would be computed twice.
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "lang", "source", F.length(without_space).alias("word_chars"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                       F.transform(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""),
                                   lambda word: F.xxhash64(word)).alias("words"))
    # Few texts repeat four words in a row; only those are searched for five.
    rows = rows.withColumn("pairs", _joined("words", "words", 1))
    rows = rows.withColumn("fours", _joined("pairs", "pairs", 2))
    repeats = F.size(F.array_distinct("fours")) < F.size("fours")
    rows = rows.withColumns({
        "n_words": F.size("words"), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(repeats, _repeated_words(_joined("fours", "words", WINDOW - 1))).otherwise(0)})
    numbers = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", "lang", "source", *(F.col(name).cast("long") for name in numbers))


def _pools(passed: DataFrame) -> DataFrame:
    """The pool that describes normal documents of each ``lang`` and ``source``: the
    source's own, or one of all small sources of the language, or of all small
    languages."""
    counts = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < FEWEST_DOCUMENTS
    together = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang"))
    pool = (F.when(~small, F.to_json(F.struct("lang", "source", F.lit(1).alias("size"))))
            .when(together >= FEWEST_DOCUMENTS, F.to_json(F.struct("lang"))).otherwise("{}"))
    return counts.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), pool.alias("pool"))


def _distance() -> Column:
    """Squared Mahalanobis distance to the pool's centre, by forward substitution."""
    solved = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"centre{i}")
        for j, earlier in enumerate(solved):
            rest = rest - F.col(f"root{i}{j}") * earlier
        solved.append(rest / F.col(f"root{i}{i}"))
    return sum((part * part for part in solved[1:]), solved[0] * solved[0])


def _with_root(estimates: DataFrame) -> DataFrame:
    """Replace the covariances ``cov{i}{j}`` by their Cholesky root."""
    for i, (_, _, least) in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            left = F.col(f"cov{i}{j}") * CORE_FACTOR
            for k in range(j):
                left = left - F.col(f"root{i}{k}") * F.col(f"root{j}{k}")
            estimates = estimates.withColumn(
                f"root{i}{j}", F.sqrt(left + least ** 2) if i == j else left / F.col(f"root{j}{j}"))
    return estimates.drop(*(f"cov{i}{j}" for i in range(len(STATISTICS)) for j in range(i + 1)))


def normal_documents(members: DataFrame) -> DataFrame:
    """Centre and covariance of the core of each ``pool`` (minimum covariance
    determinant).

    The search starts at the medians.  Each step keeps the documents closest to
    the last centre and estimates anew from them, which never increases the
    determinant.  Pools with too few documents to tell have no row."""
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    medians = [F.percentile_approx(name, 0.5).alias(f"centre{i}") for i, name in enumerate(names)]
    estimates = (members.groupBy("pool").agg(F.count(F.lit(1)).alias("n"), *medians)
                 .where(F.col("n") >= FEWEST_DOCUMENTS).drop("n")
                 .withColumns({f"cov{i}{j}": F.lit(0.0) for i, j in pairs}))
    estimates = written(_with_root(estimates), "normal-documents")
    for _ in range(STEPS):
        near = members.join(estimates, "pool").select("pool", *names, _distance().alias("distance"))
        # Written, so that its size is known and no join has to gather a pool in one task.
        limits = written(near.groupBy("pool").agg(F.percentile_approx("distance", CORE).alias("limit")), "core-limits")
        core = near.join(limits, "pool").where("distance <= limit").groupBy("pool").agg(
            *(F.avg(name).alias(f"centre{i}") for i, name in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"cov{i}{j}") for i, j in pairs))
        estimates = written(_with_root(core), "normal-documents")
    return estimates


def judge_documents(docs: DataFrame) -> DataFrame:
    """Apply the rules to documents with ``doc_id``, ``text``, ``lang`` and ``source``.

    Other columns are not read.  Returns one row per input row: ``doc_id``, the
    numbers of :func:`text_statistics`, ``base_failed`` (fewer than 10 words, or more than
    20 % of them in repeated passages), ``distance`` (squared, from the normal
    documents of its language and source; missing where that is not measured) and
    ``kept``.  A missing language or source is one of its own.  Where too few
    documents are left to compare with, the fixed limits alone decide."""
    stats = text_statistics(docs)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    stats = written(stats.withColumn("base_failed", failed), "text-statistics")
    passed = stats.where("NOT base_failed")
    pools = written(_pools(passed), "pools")
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    members = passed.join(pools, own)
    values = {name: change(F.expr(share)) for name, (change, share, _) in STATISTICS.items()}
    members = written(members.withColumns(values), "pool-members")
    normal = normal_documents(members.select("pool", *STATISTICS))
    measured = members.join(normal, "pool", "left").withColumn("distance", _distance())
    unmeasured = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = [*stats.columns, "distance"]
    judged = measured.select(columns).union(unmeasured.select(columns)).drop("lang", "source")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True)))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the numbers behind it."""
    judged = judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")
