"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source is taken as many whole times as fit into
its target; of the rest, it gives the documents whose hash is below a threshold.
The threshold comes from histograms: words are summed by source and hash bucket,
the bucket in which the budget runs out is the only one looked at more closely,
and so on until it holds a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalty_lens.operators.ranking import global_row_number

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Hashes have 63 bits; each histogram looks at nine more of them.
HASH_BITS, LEVEL_BITS = 63, 9


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add each source's target to (source, source_size).

    All targets together are the size of all sources. A target stops at
    MOST_REPEATS times its source; what is cut off goes to the others by weight.
    The loop only moves three totals to the driver and ends when no further
    source reaches its limit.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "position").withColumn("weight", weight).drop("position")
    limit = MOST_REPEATS * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, full_before = 0.0, -1
    while True:
        full = limit <= share * F.col("weight")
        fixed, open_weight, n_full = ranked.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if not open_weight or n_full == full_before:
            break
        share, full_before = (total - fixed) / open_weight, n_full
    return ranked.withColumn("target", F.least(limit.cast("double"), F.lit(float(share)) * F.col("weight"))).drop("weight")


def _same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def join_by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join of many rows with at most one row per source, without dealing a large source to one task.

    A source is large if it holds more than one part in n of the rows, n being the number of
    shuffle partitions. So there are fewer than n large ones, and they are broadcast. The
    rows of all others are shuffled by source.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    large = counts.where(F.col("n_rows") * n > total).select("source", F.lit(True).alias("large"))
    marked = sources.alias("s").join(F.broadcast(large).alias("l"), _same_source("s", "l"), "left").select("s.*", "large").checkpoint()
    columns = [F.col(f"r.{c}") for c in rows.columns] + [F.col(f"s.{c}") for c in sources.columns if c != "source"]
    few = F.broadcast(marked.where("large"))
    of_large = rows.alias("r").join(few.alias("s"), _same_source("r", "s")).select(*columns)
    others = rows.alias("r").join(few.alias("s"), _same_source("r", "s"), "left_anti")
    return of_large.union(others.join(marked.where("large is null").alias("s"), _same_source("r", "s")).select(*columns))


def hash_thresholds(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which its documents fill the budget: columns source, threshold.

    ``documents`` has source, size and hash; ``budgets`` has source and budget.
    The single document at the edge is inside if at least half of it fits.
    """
    filled = rest = documents.where("size > 0")
    edges = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("prefix"))
    done = None
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        shift = HASH_BITS - LEVEL_BITS * level
        histogram = rest.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count_distinct("hash").alias("members")
        )
        running = histogram.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        found = running.alias("r").join(edges.alias("e"), _same_source("r", "e")).where("upto > budget and upto - r.size <= budget")
        found = found.select(
            "r.source", (F.col("budget") - F.col("upto") + F.col("r.size")).alias("budget"),
            F.col("bucket").alias("prefix"), "members", F.col("r.size").alias("size"),
        ).checkpoint()
        inside = (2 * F.col("budget") >= F.col("size")).cast("bigint")
        last = level * LEVEL_BITS == HASH_BITS
        ended = found.where(F.lit(last) | (F.col("members") == 1)).select(
            "source", F.shiftleft(F.col("prefix") + inside, shift).alias("threshold")
        )
        done = ended if done is None else done.union(ended)
        edges = found.where("members > 1").select("source", "budget", "prefix")
        if last or edges.isEmpty():
            return done
        rest = join_by_source(filled, edges.select("source", "prefix")).where(F.shiftright("hash", shift) == F.col("prefix")).drop("prefix")
    return done


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns doc_id, source, size (words of the whole text), source_size, target,
    copies (0 to MOST_REPEATS) and taken (copies times size). Documents without a
    source are a source of their own, last in order. Empty texts have size 0.
    The result depends on doc_id and ``seed`` only, so reruns agree; repeated rows
    are treated alike. A null doc_id is a key like any other.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sized = documents.select("doc_id", "source", words.alias("size"), hashed.alias("hash")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    thresholds = hash_thresholds(sized, targets.select("source", "budget"))
    plan = targets.alias("t").join(thresholds.alias("h"), _same_source("t", "h"), "left").select("t.*", "threshold")
    copies = F.col("whole") + F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False)).cast("bigint")
    return join_by_source(sized, plan).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
