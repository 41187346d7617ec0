"""Secrets in all versions of all files, scanning each distinct content once per rule version.

A ledger folder remembers which contents (by SHA-256) were scanned with which rule
versions, and what was found. A run scans only pairs that the ledger lacks and then
joins the findings back to every document that has the content. Changing a rule's
version scans everything again with that rule alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalty_lens.sources.folders import committed, subfolders

#: A private key from its first line to its last. Without a last line it ends with its lines of
#: base64, which may be indented, quoted, joined by written-out line breaks or by spaces.
#: The loops are possessive, as others would need a stack as deep as the key is long.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"""(?:Proc-Type|DEK-Info):\s*[^\s\\"']+|(?:Version|Comment):[^\r\n\\]*"""
_KEY_LINES = r"""[A-Za-z0-9+/]{16,}={0,2}|[A-Za-z0-9+/]+={1,2}|[A-Za-z0-9+/]+(?=[\x20\t]*(?:[\r\n\\"']|\z))"""
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:(?!-----(?:BEGIN|END)\x20)[\s\S])*+-----END {_KEY_LABEL}"
    rf"""|(?:(?:\\[nr]|[\s\\"'>#*|,+-])*+(?:{_KEY_HEADERS}|{_KEY_LINES}))*+)"""
)

#: Kind: version, pattern, and the group whose length must reach a minimum.
#: Patterns run as they stand; matches that are too short are dropped afterwards.
RULES = {
    "assign": (1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (1, r"[0-9a-f]{24,}", 0, 24),
    "private_key": (2, PRIVATE_KEY, 0, 0),
    "service_token": (1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,})", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret removed]"


def _content() -> Column:
    return F.coalesce("text", F.lit(""))


def _key() -> Column:
    return F.unhex(F.sha2(_content(), 256))


def find_secrets(blobs: DataFrame) -> DataFrame:
    """Findings (blob, kind, start, end) of blobs (blob, text, rules); rules names the kinds to look for.

    Positions are code points. A pattern cuts a text into pieces and matches;
    the running sum of their lengths gives each match its place.
    """
    def matches(kind: str, group: int) -> Column:
        return F.when(F.array_contains("rules", kind), F.regexp_extract_all("text", F.lit(RULES[kind][1]), F.lit(group)))

    found = blobs.select("*", *[matches(kind, 0).alias(kind) for kind in RULES])
    def lengths(values: Column) -> Column:
        return F.transform(values, lambda v: F.length(v))

    hits = [
        F.when(
            F.size(kind) > 0,
            F.arrays_zip(
                F.slice(lengths(F.split("text", pattern)), 1, F.size(kind)).alias("before"), lengths(F.col(kind)).alias("length"),
                lengths(matches(kind, group) if group else F.col(kind)).alias("tested"),
            ),
        ).alias(kind)
        for kind, (_, pattern, group, _) in RULES.items()
    ]
    by_kind = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(r[3]).alias("least"), F.col(k).alias("hits")) for k, r in RULES.items()])
    placed = (
        found.select("blob", *hits).select("blob", F.inline(F.filter(by_kind, lambda k: k["hits"].isNotNull())))
        .select("blob", "kind", "least", F.posexplode("hits").alias("at", "hit")).select("blob", "kind", "least", "at", "hit.*")
    )
    upto = F.sum(F.col("before") + F.col("length")).over(Window.partitionBy("blob", "kind").orderBy("at"))
    return placed.withColumn("end", upto).where("tested >= least").select("blob", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def _runs(spark: SparkSession, ledger: str, table: str) -> DataFrame | None:
    """The rows of all finished runs of a ledger table."""
    done = [f"{ledger}/{run}/{table}" for run in subfolders(spark, ledger) if committed(spark, f"{ledger}/{run}/scanned")]
    return spark.read.parquet(*done) if done else None


def scan_new_content(documents: DataFrame, ledger: str, run: str) -> DataFrame:
    """Scan what the ledger has not seen, add it under ``run``, and return all findings of current rules.

    The list of scanned contents is written last: a run that dies before is not
    in the ledger and is simply done again under another name.
    """
    spark = documents.sparkSession
    versions = {kind: f"{kind}.{rule[0]}" for kind, rule in RULES.items()}
    blobs = documents.select(_key().alias("blob"), _content().alias("text"))
    every = F.array(*map(F.lit, versions.values()))
    scanned = _runs(spark, ledger, "scanned")
    if scanned is None:
        new = blobs.withColumn("missing", every)
    else:
        seen = scanned.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        missing = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
        new = blobs.join(seen, "blob", "left").select("blob", "text", missing.alias("missing")).where(F.size("missing") > 0)
    new = new.dropDuplicates(["blob"])
    rules = F.transform("missing", lambda r: F.substring_index(r, ".", 1))
    find_secrets(new.select("blob", "text", rules.alias("rules"))).select(
        "blob", "kind", "start", "end", F.create_map(*[F.lit(x) for kv in versions.items() for x in kv])[F.col("kind")].alias("rule")
    ).write.parquet(f"{ledger}/{run}/findings")
    keys = documents.select(_key().alias("blob")).distinct()
    if scanned is not None:
        keys = keys.join(seen, "blob", "left").select("blob", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
    else:
        keys = keys.withColumn("rules", every)
    keys.where(F.size("rules") > 0).write.parquet(f"{ledger}/{run}/scanned")
    return _runs(spark, ledger, "findings").where(F.col("rule").isin(*versions.values())).drop("rule")


def secrets_by_document(documents: DataFrame, ledger: str, run: str) -> DataFrame:
    """Secrets of every document: counts per base kind, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the base spans as
    kind:start:end, by start and kind, comma-joined) and spans (all kinds, joined
    likewise). Null and empty texts have none. Repeated rows get equal results.
    """
    findings = scan_new_content(documents, ledger, run)
    order = F.array_position(F.array(*map(F.lit, RULES)), F.col("kind"))
    entry = F.struct("start", order.alias("order"), "end", "kind")
    per_blob = findings.groupBy("blob").agg(F.array_sort(F.collect_list(entry)).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = joined(F.filter("found", lambda s: s["order"] <= len(BASE_KINDS)))
    summary = per_blob.select("blob", *map(count, BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
    nothing = {f"n_{kind}": 0 for kind in BASE_KINDS} | {"spans": ""}
    return (
        documents.select("doc_id", _key().alias("blob")).join(summary, "blob", "left").drop("blob")
        .fillna(nothing).withColumn("base_sha256", F.coalesce("base_sha256", F.sha2(F.lit(""), 256)))
    )


def mask_secrets(documents: DataFrame, ledger: str, run: str) -> DataFrame:
    """The documents with every secret replaced by a note; texts without findings stay as they are.

    Private keys go first: another rule's note within a key would hide where it starts or ends.
    """
    found = scan_new_content(documents, ledger, run).select("blob").distinct().withColumn("has_secret", F.lit(True))
    masked = F.col("text")
    for _, pattern, group, least in sorted(RULES.values(), key=lambda rule: rule[1] != PRIVATE_KEY):
        long_enough = pattern[:-2] + f"{{{least},}})" if group else pattern
        masked = F.regexp_replace(masked, long_enough, MASK.replace("$", r"\$"))
    keyed = documents.withColumn("_blob", _key()).alias("d").join(found.alias("f"), F.col("d._blob") == F.col("f.blob"), "left")
    columns = [F.when(F.col("has_secret"), masked).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"d.{c}") for c in documents.columns]
    return keyed.select(*columns)
