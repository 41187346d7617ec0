"""Document fingerprints that can be added and subtracted.

A fingerprint is a sum of vectors, one per paragraph (line), so the order of
paragraphs does not matter and one can be put in or taken out without reading the
rest. Eight wide lanes sum hashes of whole paragraphs modulo 2^32: they tell equal
multisets from different ones. 128 narrow lanes sum, modulo 2^24, a sign for each
piece of up to 64 characters: their angle estimates how much text two documents
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = r"[^\n]{1,64}"
#: Rows between two cuts of the id range, and the most cuts; the cuts are a short list on the driver.
ROWS_PER_RANGE, MOST_RANGES = 2000, 10_000


def _wide(digests: str) -> str:
    """Eight 32-bit sums of paragraph hashes, as an array. Each lane sums its own part of the SHA-256 digests."""
    def lane(k: int) -> str:
        return f"aggregate({digests}, 0L, (a, d) -> (a + CAST(conv(substring(d, {8 * k + 1}, 8), 16, 10) AS BIGINT)) & 4294967295L)"

    return f"array({', '.join(map(lane, range(8)))})"


def _with_lanes(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct: wide sums, the number of pieces, and per hash bit the number of pieces that have it.

    Two 32-bit counters share a long: bits k and k + 32 of a hash are counted at once.
    """
    pieces = f"transform(regexp_extract_all({text}, '{PIECE}', 0), p -> struct(xxhash64(p, 11) AS a, xxhash64(p, 12) AS b))"
    frame = frame.withColumn("_pieces", F.expr(pieces)).withColumn("_digests", F.expr(f"transform(split({text}, '\\n'), p -> sha2(p, 256))"))
    frame = frame.withColumn("_halves", F.array(F.col("_pieces.a"), F.col("_pieces.b")))
    counts = (
        "flatten(transform(_halves, half -> transform(sequence(0, 31), k -> "
        "aggregate(half, 0L, (sum, h) -> sum + (shiftright(h, k) & 4294967297L)))))"
    )
    lanes = F.struct(
        F.expr(_wide("_digests")).alias("wide"), F.size("_pieces").cast("bigint").alias("pieces"), F.expr(counts).alias("counts")
    )
    return frame.withColumn(name, lanes).drop("_pieces", "_digests", "_halves")


def _signed(lanes: str) -> str:
    """The narrow lanes: pieces whose bit is set minus pieces whose bit is not."""
    return (
        f"flatten(transform({lanes}.counts, c -> array(2 * (c & 4294967295L) - {lanes}.pieces, "
        f"2 * shiftrightunsigned(c, 32) - {lanes}.pieces)))"
    )


def _text_form(lanes: str) -> Column:
    wide = f"array_join(transform({lanes}.wide, w -> lpad(hex(w), 8, '0')), '')"
    narrow = f"array_join(transform({_signed(lanes)}, s -> lpad(hex(s & 16777215L), 6, '0')), '')"
    return F.lower(F.expr(f"concat({wide}, {narrow})"))


def _likeness(lanes: str, others: str) -> Column:
    """Cosine of the narrow lanes, from 0 to 1; 1 for equal fingerprints, those of empty texts included."""
    a, b = _signed(lanes), _signed(others)

    def product(x: str, y: str) -> str:
        return f"aggregate(zip_with({x}, {y}, (p, q) -> double(p) * q), 0D, (sum, v) -> sum + v)"

    cosine = F.expr(f"try_divide({product(a, b)}, sqrt({product(a, a)}) * sqrt({product(b, b)}))")
    likeness = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(F.coalesce(cosine, F.lit(0.0)), 12)))
    return F.when(F.col(lanes) == F.col(others), 1.0).otherwise(likeness)


def _changed(frame: DataFrame, fingerprint: str, text: str, sign: str) -> DataFrame:
    """Add the lanes of ``text`` to a fingerprint, or take them off."""
    def lane(first: int, digits: int) -> str:
        return f"CAST(conv(substring({fingerprint}, {first} + {digits} * k, {digits}), 16, 10) AS BIGINT)"

    wide = f"array_join(transform(_change.wide, (w, k) -> lpad(hex(({lane(1, 8)} {sign} w) & 4294967295L), 8, '0')), '')"
    narrow = f"array_join(transform({_signed('_change')}, (s, k) -> lpad(hex(({lane(65, 6)} {sign} s) & 16777215L), 6, '0')), '')"
    changed = F.when(F.col(text).isNull(), F.col(fingerprint)).otherwise(F.lower(F.expr(f"concat({wide}, {narrow})")))
    return _with_lanes(frame, text, "_change").withColumn(fingerprint, changed).drop("_change")


def insert_paragraphs(frame: DataFrame, fingerprint: str = "fingerprint", paragraphs: str = "inserted") -> DataFrame:
    """Bring fingerprints up to date after paragraphs (lines of column ``paragraphs``) were put into their texts, wherever that was.

    The texts aren't read. A null changes nothing; an empty text is one empty paragraph.
    """
    return _changed(frame, fingerprint, paragraphs, "+")


def delete_paragraphs(frame: DataFrame, fingerprint: str = "fingerprint", paragraphs: str = "deleted") -> DataFrame:
    """Bring fingerprints up to date after paragraphs were taken out of their texts. The reverse of ``insert_paragraphs``."""
    return _changed(frame, fingerprint, paragraphs, "-")


def _id_range(cuts: list) -> Column:
    """Number of cuts below the id, by halving the sorted list of cuts."""
    steps = len(cuts).bit_length() + 1
    listed = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    below = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.struct(F.lit(0).alias("low"), F.lit(len(cuts)).alias("high")),
        lambda a, _: F.struct(
            F.when(F.get(listed, F.shiftright(a["low"] + a["high"], 1)) < F.col("doc_id"), F.shiftright(a["low"] + a["high"], 1) + 1)
            .otherwise(a["low"]).alias("low"),
            F.when(F.get(listed, F.shiftright(a["low"] + a["high"], 1)) < F.col("doc_id"), a["high"])
            .otherwise(F.shiftright(a["low"] + a["high"], 1)).alias("high"),
        ),
        lambda a: a["low"],
    )
    return F.coalesce(below, F.lit(0))


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next lower id; after the lowest comes the highest.

    Documents move once, to ranges of neighbouring ids. Each range also gets a
    copy of the first document of the range after it.
    """
    rows = documents.count()
    ranges = max(1, min(MOST_RANGES, rows // ROWS_PER_RANGE))
    cuts = documents.select(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    placed = documents.withColumn("_range", _id_range(sorted(set(cuts))))
    firsts = placed.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    # One row per range: short enough for one task and for every executor.
    order = Window.orderBy("_range")
    before = F.coalesce(F.lead("_range").over(order), F.min("_range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = F.broadcast(firsts.select(before.alias("_before"), F.col("doc_id").alias("_head")))
    copies = placed.join(heads, F.col("doc_id").eqNullSafe(F.col("_head"))).withColumn("_range", F.col("_before")).drop("_before", "_head")
    both = placed.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)))
    following = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"), "text")
    return both.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns]).where("not _copy").drop("_copy", "_range")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced by the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document, 0 to 1). Null texts count as empty; an empty text is unlike any but
    another empty one, and its edited text is empty. A single document is its own next one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lined = with_next_document(_with_lanes(texts, "text", "lanes"), ["text", "lanes"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    lined = lined.select("doc_id", "lanes", "next_lanes", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"))
    lined = _with_lanes(lined, "edited", "edited_lanes")
    own, other = _text_form("lanes"), _text_form("edited_lanes")
    return lined.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), own.alias("fingerprint"), other.alias("edited_fingerprint"),
        _likeness("lanes", "edited_lanes").alias("near_edited"), _likeness("lanes", "next_lanes").alias("near_next"),
    )
