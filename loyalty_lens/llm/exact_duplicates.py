"""Exact copies, found by looking more closely only where it is needed.

Documents are grouped by length, then by a hash of their beginning, and only those
that still have company are compared by a hash of the whole text. The first two steps
leave a table of bounded size that says which keys occur more than once. A unique text
can be taken for a possible copy there, never the other way round, and the last step
settles it. Texts never move between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the beginning that are hashed.
PREFIX = 64
#: Each table of repeated keys has at most 2^20 rows of 64 marks.
MARKS = 64 << 20


def normalise(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """Marks for the values of ``key`` that occur twice or more, in words of 64: at most MARKS / 64 rows."""
    repeated = keys.groupBy(F.pmod("key", F.lit(MARKS)).alias("mark")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.groupBy(F.shiftright("mark", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 AS int)))").alias("marks"))


def _with_mark(rows: DataFrame, repeated: DataFrame, name: str) -> DataFrame:
    """Add whether the row's ``key`` is marked."""
    marks = F.broadcast(repeated)
    rows = rows.withColumn("word", F.shiftright(F.pmod("key", F.lit(MARKS)), 6)).join(marks, "word", "left")
    marked = F.expr(f"shiftrightunsigned(marks, cast(pmod(key, {MARKS}L) & 63 AS int)) & 1") == 1
    return rows.withColumn(name, F.coalesce(marked, F.lit(False))).drop("word", "marks")


def _grouped(rows: DataFrame, spread: int) -> DataFrame:
    """Add keep_id and group_size of the rows with the same digest.

    Rows of one text are dealt over ``spread`` tasks, as it may hold a third of all rows.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(spread)))
    parts = dealt.groupBy("text_sha256", "part").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = parts.groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.collect_list("part").alias("parts")
    )
    return dealt.join(groups.withColumn("part", F.explode("parts")).drop("parts"), ["text_sha256", "part"]).drop("part")


def exact_duplicate_groups(documents: DataFrame, digests: bool = False) -> DataFrame:
    """Which documents have the same text, up to the amount of white space, and which one stays.

    Returns one row per row of ``documents``: doc_id, keep_id (the smallest id with that
    text), group_size (rows with it), kept (the row has that id) and text_sha256 of the
    normalised text in UTF-8. That hash is null for texts which length or beginning
    prove unique, unless ``digests`` asks for all. Null, empty and missing texts are
    equal; blank ones equal a single space. Rows repeated under one id stay together.
    A row without an id goes if an equal text has one; otherwise it stays and
    keep_id is null.
    """
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = normalise("text")
    beginning = F.xxhash64(F.length(text), F.substring(text, 1, PREFIX))
    keys = documents.select(F.length(text).cast("bigint").alias("key"), beginning.alias("beginning")).checkpoint()
    lengths = _repeated_keys(keys.select("key"))
    same_length = _with_mark(keys, lengths, "shared").where("shared").select(F.col("beginning").alias("key"))
    beginnings = _repeated_keys(same_length).checkpoint()

    read = _with_mark(documents.select("doc_id", text.alias("text"), beginning.alias("key")), beginnings, "shared")
    digest = F.sha2("text", 256)
    read = read.select("doc_id", "shared", (digest if digests else F.when(F.col("shared"), digest)).alias("text_sha256")).checkpoint()
    unique = read.where("not shared").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")})
    grouped = _grouped(read.where("shared"), spread)
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256"
    )
