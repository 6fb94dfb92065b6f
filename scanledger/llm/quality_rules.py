"""Filter documents by simple text measures whose cutoffs are set at a controlled risk.

A rule rejects a document when one of its measures is above a cutoff. The labelled documents are
parted by hash. One part, for tuning, gives each rule of a stratum (language) the cutoff that rejects
the most bad documents beyond the good ones, and the order of the rules by what they gain. The other
part, the holdout, decides how many of them apply, in that order: all rules so far together may
reject at most ``RISK`` of the good documents by an exact binomial test. Testing stops at the first
failure, so the allowed error ``ERROR`` is shared among strata only (Bonferroni). Everything runs as
Spark expressions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.repeats import identified
from scanledger.llm.storage import materialize

# With 4 strata, 0.01 can be shown with 440 good documents in a stratum's holdout, 0.001 only with 4,400.
RISK = 0.01
ERROR = 0.05
TUNING_PARTS = 4  # one of so many parts of the labels is for tuning

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"

# What each rule measures, and the cutoffs it may take.
RULES = {
    "long_words": ("word_chars / n_words", [8, 9, 10, 12, 14, 17, 20, 30, 50]),
    "short_words": ("n_words / word_chars", [0.2, 0.22, 0.25, 0.28, 0.33, 0.4, 0.5, 0.7]),
    "symbols": ("n_symbols / n_words", [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated_words": ("n_repeat_words / n_words", [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45]),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(column: str, characters: str) -> F.Column:
    return F.translate(F.col(column), characters, "")


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, doc and tag (see :func:`identified`), stratum and the counts of every text.

    ``n_repeat_words`` counts words inside a window of 3 words that occurs twice or more in the
    text; equal windows are found by sorting their hashes with their places.
    """
    docs = identified(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    counted = docs.select(
        "doc_id", "doc", "tag", "stratum", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        F.length(_without("text", SPACE)).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(_without("text", SYMBOLS))).cast("bigint").alias("n_symbols"),
    )
    windows = counted.withColumns({
        "n_words": F.size("words").cast("bigint"),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
        "windows": F.expr("""CASE WHEN size(words) > 3 THEN sort_array(transform(slice(words, 1, size(words) - 2),
            (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS hash, i AS place))) END"""),
    }).drop("words", "lines")
    repeated = windows.withColumn("places", F.expr("""sort_array(transform(filter(windows,
        (w, i) -> w.hash <=> get(windows, i - 1).hash OR w.hash <=> get(windows, i + 1).hash), w -> w.place))""")).drop("windows")
    covered = F.expr("""aggregate(coalesce(places, array()), struct(0 AS n, 0 AS end),
        (a, p) -> struct(a.n + p + 3 - greatest(p, a.end) AS n, p + 3 AS end), a -> CAST(a.n AS bigint))""")
    return repeated.withColumn("n_repeat_words", covered).drop("places")


def _fails_basics() -> F.Column:
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _values() -> F.Column:
    """Each rule's value for a document, with its possible cutoffs."""
    return F.array(*(
        F.struct(F.lit(name).alias("rule"), F.expr(f"try_divide({value.replace(' / ', ', ')})").cast("double").alias("value"), F.array(*(F.lit(float(c)) for c in cutoffs)).alias("cutoffs"))
        for name, (value, cutoffs) in RULES.items()
    ))


def _chance_of_fewer(risk: float) -> F.Column:
    """Chance of ``wrong`` rejections or fewer among ``good`` documents if the risk were ``risk``."""
    return F.expr(f"""aggregate(sequence(0L, wrong), struct(good * ln(1 - {risk}D) AS term, 0D AS total),
        (a, j) -> struct(a.term + ln((good - j) / (j + 1D) * {risk}D / (1 - {risk}D)) AS term, a.total + exp(a.term) AS total),
        a -> a.total)""")


def set_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """stratum, rule and cutoff for every rule that applies there.

    ``labels`` has doc_id and quality (1: good, 0: bad; null is no label). Of several labels of a
    document the best counts.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))
    tunes = F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_PARTS)) == 0
    placed = measures.where(~_fails_basics()).join(known, "doc_id").select("stratum", "is_good", tunes.alias("tunes"), _values().alias("values"))
    # Stored, so that Spark knows how small it is and doesn't deal the holdout out by stratum.
    order = materialize(_tuned(placed.where("tunes"), risk), "tuned_rules")
    # The first rule that would reject each good document of the holdout; 0: none.
    rejected_by = F.expr("array_position(transform(rules, r -> exists(values, v -> v.rule = r.rule AND v.value > r.cutoff)), true)")
    first = placed.where("is_good AND NOT tunes").join(order, "stratum").groupBy("stratum", rejected_by.alias("first")).count()
    held = first.groupBy("stratum").agg(F.sum("count").alias("good"), F.collect_list(F.struct("first", "count")).alias("counts"))
    wrong = F.expr("aggregate(filter(counts, c -> c.first BETWEEN 1 AND place + 1), 0L, (a, c) -> a + c.count)")
    together = held.join(order, "stratum").select("stratum", "good", "counts", F.posexplode("rules").alias("place", "r")).withColumn("wrong", wrong)
    # More rules never reject fewer good documents, so all that pass come before the first that fails.
    strata = measures.select("stratum").distinct().count()
    passed = together.where((F.col("wrong") < F.col("good") * risk) & (_chance_of_fewer(risk) * strata <= error))
    return passed.select("stratum", "r.rule", "r.cutoff")


def _tuned(placed: DataFrame, risk: float) -> DataFrame:
    """For each stratum its ``rules``: rule and cutoff, the one that gains most first."""
    # How many documents lie between two cutoffs, then how many lie above each.
    bins = placed.select("stratum", "is_good", F.inline("values")).withColumn("above", F.expr("size(filter(cutoffs, c -> value > c))"))
    counts = bins.groupBy("stratum", "rule", "cutoffs", "above").agg(F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad"))
    each = Window.partitionBy("stratum", "rule")
    higher = each.orderBy(F.desc("above"))
    sums = counts.select(
        "stratum", "rule", "above", F.get("cutoffs", F.col("above") - 1).alias("cutoff"), F.sum("good").over(each).alias("good"),
        F.sum("good").over(higher).alias("wrong"), F.sum("bad").over(higher).alias("caught"),
    )
    useful = sums.where((F.col("above") > 0) & (F.col("wrong") <= F.col("good") * risk) & (F.col("caught") > F.col("wrong")))
    best = useful.groupBy("stratum", "rule").agg(F.max(F.struct((F.col("caught") - F.col("wrong")).alias("gain"), "cutoff")).alias("best"))
    return best.groupBy("stratum").agg(F.array_sort(F.collect_list(F.struct((-F.col("best.gain")).alias("order"), "rule", "best.cutoff"))).alias("rules"))


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed``, ``kept`` and ``failed_rules``."""
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    failed = F.transform(F.filter(_values(), lambda v: v["value"] > F.element_at("limits", v["rule"])), lambda v: v["rule"])
    judged = measures.join(limits, "stratum", "left").withColumns({
        "base_failed": _fails_basics(), "failed_rules": F.coalesce(failed, F.array().cast("array<string>")),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("limits")


def judge_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures and verdict of every document.

    A document fails at once with fewer than 50 words or when over half of its words are in
    repeated windows; else the rules decide, with the cutoffs of its stratum. Without enough
    labels in a stratum no rule applies there. A null text has no words, a null stratum is one of
    its own, and repeated rows are judged alike.
    """
    measures = materialize(measure(documents, stratum), "quality_measures")
    return judge(measures, materialize(set_cutoffs(measures, labels), "quality_cutoffs"))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return judge_documents(documents, labels).select("doc_id", *MEASURES, "base_failed", "kept", "failed_rules")


def keep_good_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass, with their own columns."""
    rejected = judge_documents(documents, labels, stratum).where("NOT kept").select(F.struct("doc", "tag").alias("_rejected")).distinct()
    # The measures take a null text for an empty one, and so must the key here.
    key = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).cast("bigint").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"))
    return documents.join(rejected, key == F.col("_rejected"), "left_anti")
