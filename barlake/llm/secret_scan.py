"""Incrementally scan file versions for secrets, once per blob and rule, without Python UDFs."""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from barlake.functions.columns import named
from barlake.llm.documents import sanitized_text
from barlake.operators.relational import join_lookup, broadcast_if_small
from barlake.sources import files
from barlake.sources.scratch import create_empty_df, materialize

_LEDGER_SCHEMA = "blob binary, rules array<long>, findings array<struct<rule: long, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose capture ``group`` is a secret if at least ``min_length`` characters long.

    Matches are leftmost and non-overlapping. A match must be non-empty and end with the group, so
    use a lookahead for any required trailing context. A finding spans the group, or the entire
    match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that editing a rule triggers a rescan."""
        return int.from_bytes(hashlib.sha256(repr(astuple(self)).encode()).digest()[:7])


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer\x20+([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,256}:([^\s/@]{3,256})(?=@)", group=1),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


@dataclass(frozen=True)
class SecretLedger:
    """Tracks which blobs have been scanned with which rules, and the resulting findings.

    The ledger is an append-only Parquet table that stores offsets, never the secrets themselves.
    Each row holds a blob's SHA-256, the rule versions applied to it, and all their findings. Partial
    output from an interrupted scan is therefore valid, and the next scan resumes from it.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Read the current ledger rows, or an empty DataFrame if the ledger does not exist."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(
        self,
        file_versions: DataFrame,
        location: Sequence[str] = ("path", "version"),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Return the ``location`` columns, ``blob`` and ``findings`` for each input row.

        Each ``text`` is content-addressed by its SHA-256. Only (blob, rule version) pairs missing
        from the ledger are scanned and recorded, once each regardless of how many rows share the
        blob. ``findings`` lists the ``(kind, start, end)`` of each secret, sorted by start and then
        by rule order. Offsets are in code points, zero-based and end-exclusive.

        A null text is treated as an empty blob. Locations may be null or duplicated: each input row
        produces one output row. Empty input produces an empty result. Other columns are ignored.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        blob_hash = unhex(sha2(sanitized_text(), 256)).alias("blob")
        blob_locations = file_versions.select(
            struct(*map(named, location)).alias("location"), blob_hash
        )
        blob_locations = materialize(blob_locations, "blobs")
        unscanned = materialize(self._unseen(blob_locations, rules), "unseen")
        if count := unscanned.count():
            texts = file_versions.select(blob_hash, sanitized_text())
            pending = texts.join(
                broadcast_if_small(unscanned.select("blob"), count), "blob"
            )
            pending = pending.dropDuplicates(["blob"]).join(unscanned, "blob")
            _scan_blobs(pending, rules).write.mode("append").parquet(self.path)
        return join_lookup(
            blob_locations, self._findings(rules), ["blob"], "left"
        ).select(
            "location.*",
            lower(F.hex("blob")).alias("blob"),
            coalesce("findings", array()).alias("findings"),
        )

    def _unseen(self, blob_locations: DataFrame, rules: list[SecretRule]) -> DataFrame:
        """Return blobs not yet scanned with all ``rules``, with their missing rule versions."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        missing_rules = array_except(_rule_versions(rules), coalesce("done", array()))
        blobs = blob_locations.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", missing_rules.alias("rules")).filter(
            size("rules") > 0
        )

    def _findings(self, rules: list[SecretRule]) -> DataFrame:
        """Return findings per blob for the current rule versions, omitting blobs with none."""
        kinds = lit([rule.kind for rule in rules])
        sorted_spans = sort_array(collect_set(struct("start", "order", "end")))

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["order"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        return (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn(
                "order", array_position(_rule_versions(rules), col("rule")).cast("int")
            )
            .filter(col("order") > 0)
            .groupBy("blob")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )


def _rule_versions(rules: list[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<long>")


def _scan_blobs(pending: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Build ledger rows from ``(blob, text, rules)``. Offsets are running sums over the matches."""
    matches = pending.select(
        "blob", "rules", inline_outer(concat(*map(_match_offsets, rules)))
    )
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum("advance").over(match_window.rowsBetween(Window.unboundedPreceding, 0))
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        matches.withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("long_enough"), finding)).alias("findings"))
    )


def _match_offsets(rule: SecretRule) -> Column:
    """Return each match's span length and its end offset relative to the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    match_parts = arrays_zip(
        split(text, pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def compute_offsets(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).cast("long").alias("rule"),
            index.alias("number"),
            (length(part["before"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("long_enough"),
        )

    should_scan = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(should_scan, transform(match_parts, compute_offsets)).otherwise(array())
