"""Quality rules whose cutoffs are chosen from labelled documents with a bounded risk.

Each rule rejects documents in which one measure is above a cutoff. A cutoff may
only be used in a language if the labelled good documents there prove, by an exact
binomial test, that the rule rejects at most ``rule_risk`` of them. The error level
is divided by the number of tests made. Of the cutoffs that pass, a rule takes the
one that gains most; where none passes, the rule stays off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Cutoffs that each rule may use, by the measure it looks at, in percent.
RULES = {
    "symbols": (10, 20, 40, 80, 120, 160),  # symbols per 100 words
    "repeats": (5, 10, 15, 20),  # words in repeated windows, of all words
    "duplicate_lines": (10, 20, 40, 60),  # lines equal to an earlier one, of all lines with words
    "capitals": (15, 30, 50, 70),  # A-Z, of all characters in words
    "exclamations": (1, 3, 6, 12),  # exclamation marks, of all characters in words
}

#: A wrongly rejected good document weighs as much as this many rejected bad ones.
GOOD_WEIGHT = 20


def text_measures(documents: DataFrame) -> DataFrame:
    """Add the counts behind the rules, computed on whole texts; a null text counts as empty.

    Repeated words are found by sorting the hashes of all windows of a text, so
    the cost is n log n in its words whatever it repeats. Columns that the later
    steps read several times are steps of their own, or Spark would repeat them.
    """
    text = F.coalesce("text", F.lit(""))
    parts = documents.select(
        "*",
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("_capitals"),
        F.regexp_count(text, F.lit("!")).alias("_exclamations"),
    )
    hashed = parts.select(
        "*",
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
    ).drop("_words", "_lines")
    starts = F.sequence(F.lit(0), F.size("_hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    windowed = hashed.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, windows)).drop("_hashes")
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    by_hash = windowed.withColumn("_sorted", F.when(repeats, by_hash)).drop("_windows")

    def twin(entry: Column, at: Column) -> Column:
        same = [F.coalesce(F.get("_sorted", at + d)["h"] == entry["h"], F.lit(False)) for d in (-1, 1)]
        return same[0] | same[1]

    repeated = F.array_sort(F.transform(F.filter("_sorted", twin), lambda e: e["i"]))
    placed = by_hash.withColumn("_repeated", repeated).drop("_sorted")
    covered = F.aggregate(
        "_repeated",
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["total"] + i + WINDOW - F.greatest(a["end"], i)).alias("total"), (i + WINDOW).alias("end")),
        lambda a: a["total"],
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_repeated")


def rule_measures() -> dict[str, Column]:
    """The measure of each rule, in percent; 0 for a text without words."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(100.0 * F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "symbols": share("n_symbols", "n_words"),
        "repeats": share("n_repeat_words", "n_words"),
        "duplicate_lines": share("n_dup_lines", "_n_lines"),
        "capitals": share("_capitals", "word_chars"),
        "exclamations": share("_exclamations", "word_chars"),
    }


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact P(X <= successes) for X binomial with ``trials`` and ``rate``, summed in logarithms."""
    zero = trials * F.log1p(F.lit(-rate))
    odds = rate / (1 - rate)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((trials - i + 1) / i * F.lit(odds))
        high, low = F.greatest(a["total"], term), F.least(a["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(zero.alias("term"), zero.alias("total"))
    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("bigint"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add, lambda a: a["total"]))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, rule_risk: float, error: float) -> DataFrame:
    """One row per language with a column per rule: its cutoff, or null where the rule is off."""
    values = F.array(*[
        F.struct(F.lit(rule).alias("rule"), sum((F.col(f"_{rule}_pct") > c).cast("int") for c in cutoffs).alias("passed"))
        for rule, cutoffs in RULES.items()
    ])
    labelled = measured.join(labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]), "doc_id")
    counts = labelled.select("stratum", "quality", F.inline(values)).groupBy("stratum", "rule", "passed").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    # Documents above a cutoff: all that passed it or a higher one. A window holds a rule's few cutoffs.
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("passed"))
    whole = Window.partitionBy("stratum", "rule")
    table = F.create_map(*[x for rule, cutoffs in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, cutoffs)))])
    tested = counts.select(
        "stratum", "rule", "passed", F.sum("good").over(above).alias("good_lost"), F.sum("bad").over(above).alias("bad_lost"),
        F.sum("good").over(whole).alias("good"),
    ).where("passed > 0 and bad_lost > 0")
    tests = sum(map(len, RULES.values())) * F.greatest(F.lit(1), counts.select(F.count_distinct("stratum")).scalar())
    plausible = F.col("good_lost") <= rule_risk * F.col("good")
    proven = F.when(plausible, binomial_tail(F.col("good_lost"), F.col("good"), rule_risk) <= F.lit(error) / tests)
    gain = F.col("bad_lost") - GOOD_WEIGHT * F.col("good_lost")
    usable = tested.where(proven & (gain > 0)).withColumn("cutoff", F.get(table[F.col("rule")], F.col("passed") - 1))
    best = [F.max_by(F.when(F.col("rule") == r, F.col("cutoff")), F.when(F.col("rule") == r, F.struct(gain, "cutoff"))).alias(r) for r in RULES]
    return usable.groupBy("stratum").agg(*best)


def judge_documents(documents: DataFrame, labels: DataFrame, rule_risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over 20% of them in repeated windows) and
    kept: not failed, and above no cutoff of its language. Documents without a
    language form a language of their own; in a language with too few labels only
    the base rule works. Empty texts fail. Repeated rows are judged alike.
    """
    measures = [value.alias(f"_{rule}_pct") for rule, value in rule_measures().items()]
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = text_measures(documents.select("doc_id", "lang", "text")).select(*base, stratum, *measures).checkpoint()
    cutoffs = choose_cutoffs(measured, labels, rule_risk, error)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = [F.coalesce(F.col(f"_{rule}_pct") > F.col(rule), F.lit(False)) for rule in RULES]
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    return measured.join(cutoffs, "stratum", "left").select(*base, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
