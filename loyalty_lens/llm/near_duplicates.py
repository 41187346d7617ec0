"""Near-duplicate documents by similarity sketches, banding and an exact check.

A document is the set of its distinct word shingles. Documents with equal sets
are one node from the start, so a text copied a million times costs one row.
Each set gets a sketch: rounds throw all elements into bins and a bin keeps the
lowest value of the first round that reaches it; rounds beyond the sketch's
length fill one given bin each, so every coordinate is filled after at most
twice its length. Two sets agree in a coordinate with a probability equal to
their similarity. Sets that agree in a whole band share a bucket.

Buckets are not expanded into pairs. Every set is first compared with the best
connected member of its buckets, usually the text that the others were copied
from, and joined with it if they are similar. After that, only sets that are
still apart from the main component of a bucket are compared with its other
members, in blocks of bounded size, and only links leave a block. Two sets of a block
are compared in full if they share one of their rarest shingles, which pages that merely
have a template in common don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.components import connected_components
from loyalty_lens.llm.words import LOWER, Chunk, find_words, hash_words, join_hashes, mix, text_chunks

BANDS = 40
ROWS_PER_BAND = 6
#: Well connected members that each set is compared with before the rest.
HUBS = 2
#: Shingles on each side of a block of comparisons; a longer text is alone on its side.
BLOCK_SHINGLES = 1 << 21

_UNFILLED = np.uint64(2**64 - 1)


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a chunk: their hashes and the row of each, by row and hash.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    lowered = Chunk(chunk.first, LOWER[chunk.data], chunk.offsets)
    words = find_words(lowered)
    hashes = hash_words(lowered.data, words)
    counts = words.per_row(len(chunk))
    first_word = np.cumsum(counts) - counts
    starts = np.arange(max(0, len(hashes) - size + 1))
    starts = starts[words.row[starts] == words.row[starts + size - 1]]
    found, rows = [join_hashes(hashes, starts, size)], [words.row[starts]]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        found.append(join_hashes(hashes, first_word[short], few))
        rows.append(short)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.argsort(found)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], rows[new]


def similarity_sketches(elements: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set. ``owner`` is ascending; a set without elements stays unfilled."""
    sketches = np.full((sets, size), _UNFILLED, np.uint64)
    active = np.unique(owner)
    owner = np.searchsorted(active, owner)
    for turn in range(2 * size):
        if not len(active):
            break
        hashes = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (hashes >> np.uint64(40)) % np.uint64(size) if turn < size else np.full(len(hashes), turn - size)
        values = (np.uint64(turn) << np.uint64(53)) | (mix(hashes) >> np.uint64(11))
        part = sketches[active]
        np.minimum.at(part.reshape(-1), owner * size + bins.astype(np.int64), values)
        sketches[active] = part
        unfilled = (part == _UNFILLED).any(axis=1)
        keep = unfilled[owner]
        elements, owner = elements[keep], (np.cumsum(unfilled) - 1)[owner[keep]]
        active = active[unfilled]
    return sketches


def _totals(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    totals = np.zeros(n, np.uint64)
    np.add.at(totals, rows, values)
    return totals


def _sketch_batches(shingle: int):
    """Per document: size and key of its shingle set, and a key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                n = len(chunk)
                elements, rows = shingle_sets(chunk, shingle)
                sizes = np.bincount(rows, minlength=n)
                # Two independent sums over the set; together a 128-bit name of it.
                key = np.stack([_totals(elements, rows, n), _totals(mix(elements + np.uint64(1)), rows, n)], 1)
                bands = similarity_sketches(elements, rows, n, BANDS * ROWS_PER_BAND).reshape(n, BANDS, ROWS_PER_BAND)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for k in range(ROWS_PER_BAND):
                    keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(chunk.first, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([k.tobytes() for k in key], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, keys.reshape(-1).view(np.int64)),
                    ],
                    ["id", "n_shingles", "node", "bands"],
                )

    return run


def _set_batches(shingle: int):
    """The full shingle set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                elements, rows = shingle_sets(chunk, shingle)
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(chunk)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set").slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(ends, elements.view(np.int64))],
                    ["set", "shingles"],
                )

    return run


def _rarest(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set that a similar set can't lack altogether, and their owners.

    Shingles are ordered by the number of sets that have them. If two sets are
    similar, they also share one of the first few of each in that order. What pages of one template
    share is common and comes last, so they don't meet here.
    """
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.lexsort((which, counts[which], owner))
    starts = np.cumsum(sizes) - sizes
    # Similar sets share at least this share of the larger one.
    needed = -(-percent * sizes // 100)
    first = order[np.arange(len(order)) - np.repeat(starts, sizes) <= np.repeat(sizes - needed, sizes)]
    return values[first], owner[first]


def _similar_in_block(percent: int):
    """Links between the components of similar sets, one set from each side of a block."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        component = block["component"].combine_chunks()
        code = component.dictionary_encode().indices.to_numpy()
        left = block["left"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        values, owner = shingles.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        rare, rare_owner = _rarest(values, owner, sizes, percent)
        rare_ends = np.searchsorted(rare_owner, np.arange(len(sizes)), "right")

        # The right side by rare shingle: each one's sets stand next to each other.
        right = ~left[rare_owner]
        order = np.argsort(rare[right])
        holders = rare_owner[right][order]
        known, first, count = np.unique(rare[right][order], return_index=True, return_counts=True)
        links = [np.zeros((0, 2), np.int64)]
        for row in np.flatnonzero(left) if len(known) else []:
            wanted = rare[rare_ends[row - 1] if row else 0 : rare_ends[row]]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            at = at[known[at] == wanted]
            runs = count[at]
            met = np.unique(holders[np.repeat(first[at] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())])
            met = met[(code[met] != code[row]) & (100 * np.minimum(sizes[met], sizes[row]) >= percent * np.maximum(sizes[met], sizes[row]))]
            if not len(met):
                continue
            # The full sets decide.
            own, theirs = np.sort(values[ends[row] - sizes[row] : ends[row]]), sizes[met]
            compared = values[np.repeat(ends[met] - np.cumsum(theirs), theirs) + np.arange(theirs.sum())]
            held = own[np.minimum(np.searchsorted(own, compared), len(own) - 1)] == compared
            shared = np.bincount(np.repeat(np.arange(len(met)), theirs), held, len(met))
            others = met[100 * shared >= percent * (theirs + sizes[row] - shared)]
            others = others[np.unique(code[others], return_index=True)[1]]
            links.append(np.stack([np.full(len(others), row), others], 1))
        links = np.concatenate(links)
        return pa.table({"u": component.take(pa.array(links[:, 0])), "v": component.take(pa.array(links[:, 1]))})

    return run


def _links(sides: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between components, from comparing the left sets of each group with its right ones.

    ``sides`` has the columns group, set, n, component and left. A large
    group is cut into blocks by size; each left block meets each right one.
    """
    def blocks(side):
        return F.ceil(F.sum(F.when(side, F.col("n"))) / BLOCK_SHINGLES)

    cuts = sides.groupBy("group").agg(blocks(F.col("left")).alias("lefts"), blocks(~F.col("left")).alias("rights"))
    own, others = F.when(F.col("left"), F.col("lefts")).otherwise(F.col("rights")), F.when(F.col("left"), F.col("rights")).otherwise(F.col("lefts"))
    placed = sides.join(cuts.where("lefts > 0 and rights > 0"), "group").select(
        "group", "set", "component", "left", F.pmod(F.xxhash64("set"), own).alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)).alias("other")
    )
    placed = placed.select(
        "group", "set", "component", "left",
        F.when(F.col("left"), F.col("own")).otherwise(F.col("other")).alias("i"), F.when(F.col("left"), F.col("other")).otherwise(F.col("own")).alias("j"),
    )
    kind = sides.schema["component"].dataType.simpleString()
    return placed.join(sets, "set").groupBy("group", "i", "j").applyInArrow(_similar_in_block(percent), f"u {kind}, v {kind}")


def _beside_hubs(buckets: DataFrame, percent: int) -> DataFrame:
    """Each set on the right of the best connected sets of its buckets, those first that it shares most buckets with."""
    degrees = buckets.groupBy("set").agg(F.sum("members").alias("degree"))
    hubs = buckets.join(degrees, "set").groupBy("bucket").agg(F.max(F.struct("degree", F.col("set").alias("hub"), F.col("n").alias("hub_n"))).alias("h"))
    near = buckets.join(hubs, "bucket").select("set", "n", "h.hub", "h.hub_n").where(
        (F.col("set") != F.col("hub")) & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
    )
    near = near.groupBy("set", "n", "hub", "hub_n").agg(F.count(F.lit(1)).alias("shared"))
    # A set has at most one hub per band.
    best = F.slice(F.sort_array(F.collect_list(F.struct("shared", "hub", "hub_n")), asc=False), 1, HUBS)
    near = near.groupBy("set", "n").agg(best.alias("best")).select("set", "n", F.inline("best")).checkpoint()
    hub_side = near.select("hub", F.col("hub").alias("set"), F.col("hub_n").alias("n"), F.lit(True).alias("left")).distinct()
    sides = near.select("hub", "set", "n", F.lit(False).alias("left")).union(hub_side)
    return sides.select(F.col("hub").alias("group"), "set", "n", F.col("set").alias("component"), "left")


def _apart_from_main(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """For the main component of each bucket: on the left the sets outside it, on the right all sets of its buckets."""
    members = buckets.join(components.withColumnRenamed("node", "set"), "set", "left").select(
        "bucket", "set", "n", F.coalesce("component", "set").alias("component")
    )
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("m"), F.count(F.lit(1)).alias("parts"))
    mixed = members.join(main.where("parts > 1").select("bucket", F.col("m.component").alias("group")), "bucket")
    mixed = mixed.select("group", "set", "n", "component").distinct().checkpoint()
    return mixed.withColumn("left", F.lit(False)).union(mixed.where("component != group").withColumn("left", F.lit(True)))


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have ``percent`` of their union in common, directly or through others.

    Returns one row per row of ``documents``: the id, n_shingles, component_id
    (the lowest id of the group) and kept (the row has that id). Words are
    separated by ASCII white space and compared with A-Z lowered. A null or
    blank text has no shingles and is a group of its own; so is a row without
    an id, whose component_id is null and which is kept. Rows repeated with
    one id are one document. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), "text")
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(
        _sketch_batches(shingle), f"id {id_type}, n_shingles bigint, node binary, bands array<bigint>"
    ).checkpoint()

    # A set is named by the lowest id that has it. Equal sets have equal bands.
    named = found.where("n_shingles > 0 and id is not null").groupBy("node")
    spread = named.agg(F.min("id").alias("set"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    spread = spread.select("set", "n", F.explode("bands").alias("bucket")).repartition("bucket")
    crowded = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = spread.join(crowded, "bucket").checkpoint()

    wanted = buckets.select(F.col("set").alias("id")).distinct()
    texts = source.join(wanted, "id", "left_semi").groupBy(F.col("id").alias("set")).agg(F.min("text").alias("text"))
    sets = texts.mapInArrow(_set_batches(shingle), f"set {id_type}, shingles array<bigint>").checkpoint()

    components = connected_components(_links(_beside_hubs(buckets, percent), sets, percent))
    merged = connected_components(_links(_apart_from_main(buckets, components), sets, percent))
    merged = merged.select(F.col("node").alias("first"), F.col("component").alias("last"))

    sets_of = named.agg(F.min("id").alias("set")).join(components.withColumnRenamed("node", "set"), "set", "left")
    sets_of = sets_of.select("node", F.coalesce("component", "set").alias("first")).join(merged, "first", "left")
    labels = sets_of.select("node", F.coalesce("last", "first").alias("group_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("group_id")).otherwise(F.col("id"))
    return (
        found.select("id", "n_shingles", "node").join(labels, "node", "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", id_column)
    )
