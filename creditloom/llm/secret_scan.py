"""Incrementally scan all file versions for credentials, once per distinct content and rule.

Each version's text is a blob identified by its SHA-256. A ledger records which rule versions have
been run on each blob, along with their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger and joins the findings back to all paths. Duplicates, unchanged files
and content from earlier runs are not rescanned, and changing a rule reruns only that rule. The
ledger stores offsets, never secrets. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from creditloom.llm.bloom import BlockedBloom
from creditloom.llm.columns import content_hash, unique_column_name, text_or_empty
from creditloom.operators.lookup import salted_join
from creditloom.sources.files import Folder
from creditloom.sources.scratch import stored

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports leftmost, non-overlapping matches of ``pattern``.

    The secret is the whole match or the capture group ``secret_group``, which must end the match.
    Secrets shorter than ``shortest_secret`` are ignored.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    shortest_secret: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        shortest_secret=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        1,
        32,
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)", 1, 4),
)

_LEDGER_SCHEMA = """blob binary, scanned array<string>,
    findings array<struct<version: string, start: bigint, secret_start: bigint, end: bigint>>"""


class BlobLedger:
    """An append-only Parquet dataset with one row per blob and scan.

    Each row is self-contained, so an interrupted or repeated scan leaves the ledger valid. Do not
    run concurrent scans against the same directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).create()
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Read each ``blob``, the rule versions it was ``scanned`` with, and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        file_versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Return each row's ``path_cols``, its ``blob`` and the ``spans`` found in its ``text``.

        A span has ``kind``, ``start``, ``secret_start`` and ``end``. Offsets are zero-based code
        points, with the end exclusive. Spans are sorted by start, then in the order of ``rules``;
        spans from different rules may overlap. A null text is treated as empty and has no spans.
        Paths may be null or repeated, and other columns are ignored.
        """
        blob_paths = file_versions.select(
            struct(*path_cols).alias("path"), content_hash().alias("blob")
        )
        blob_paths = stored(blob_paths, "blob-paths")
        pending = stored(self._pending(blob_paths, rules), "pending-blobs")
        if not pending.isEmpty():
            texts = file_versions.select(
                content_hash().alias("blob"), text_or_empty().alias("text")
            )
            candidate_texts, _ = BlockedBloom.of(pending, "blob").split(texts, "blob")
            pending_texts = candidate_texts.dropDuplicates(["blob"]).join(
                pending, "blob"
            )
            _scan_blobs(pending_texts, rules).write.mode("append").parquet(self._folder)

        findings = self.entries().filter(size("findings") > 0).groupBy("blob")
        findings = findings.agg(flatten(collect_set("findings")).alias("findings"))
        joined = salted_join(blob_paths, findings, ["blob"], spread_by="path")
        spans = _get_current_spans(coalesce("findings", array()), rules)
        return joined.select("path.*", "blob", spans.alias("spans"))

    def _pending(self, blob_paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that need scanning, with the rule versions to run as ``missing``."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("scanned")).alias("seen"))
        )
        missing = array_except(_rule_versions(rules), coalesce("seen", array()))
        blobs = blob_paths.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", missing.alias("missing")).filter(
            size("missing") > 0
        )


def redact_secrets(
    docs: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all rows and columns of ``docs``.

    Overlapping secrets share one mask. Null texts and texts without secrets are unchanged; a Bloom
    filter on ``doc_id`` lets those rows bypass the join.
    """
    findings = ledger.scan(docs, ["doc_id"], rules).filter(size("spans") > 0)
    findings = stored(findings.dropDuplicates(["doc_id", "blob"]), "secret-spans")
    candidate_docs, clean_docs = BlockedBloom.of(findings, "doc_id").split(
        docs, "doc_id"
    )

    entry_col = unique_column_name(docs, "found")
    entry = col(entry_col)
    join_condition = col("doc_id").eqNullSafe(entry["doc_id"]) & (
        content_hash() == entry["blob"]
    )
    joined = candidate_docs.join(
        findings.select(struct("*").alias(entry_col)), join_condition, "left"
    )
    masked = when(entry.isNull(), col("text")).otherwise(
        _mask_spans(col("text"), entry["spans"])
    )
    return joined.withColumn("text", masked).drop(entry_col).union(clean_docs)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan ``blobs`` and return their ledger rows.

    The input is already partitioned by blob, so neither the window nor the aggregation shuffles.
    """
    matches = flatten(array_compact(array(*map(_matches, rules))))
    cumulative_window = Window.partitionBy("blob", "version").orderBy("number")
    end = col("end")
    finding = struct(
        "version",
        (end - col("length")).alias("start"),
        (end - col("secret_length")).alias("secret_start"),
        end,
    )
    return (
        blobs.select("blob", "missing", inline_outer(matches))
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob")
        .agg(
            first("missing").alias("scanned"),
            collect_list(when(col("counts"), finding)).alias("findings"),
        )
    )


def _matches(rule: SecretRule) -> Column:
    """Match the rule against ``text`` if pending. A running sum of ``advance`` gives end offsets."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            (length(part["before"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("length"),
            length(part["secret"]).alias("secret_length"),
            (length(part["secret"]) >= rule.shortest_secret).alias("counts"),
        )

    is_pending = array_contains("missing", rule.version)
    return when(is_pending & text.rlike(rule.pattern), transform(parts, build_match))


def _get_current_spans(findings: Column, rules: Sequence[SecretRule]) -> Column:
    """Return the sorted, deduplicated spans found by the current rule versions."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def build_sortable_span(finding: Column) -> Column:
        rule_index = (
            array_position(_rule_versions(rules), finding["version"]).cast("int") - 1
        )
        bounds = (
            finding[name].alias(name) for name in ("start", "secret_start", "end")
        )
        span = struct(get(kinds, rule_index).alias("kind"), *bounds)
        return struct(finding["start"], rule_index.alias("rule"), span.alias("span"))

    current_entries = F.filter(
        transform(findings, build_sortable_span), lambda entry: entry["rule"] >= 0
    )
    return _bind_once(
        sort_array(current_entries)["span"],
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1))
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the secret in each span with ``MASK``, merging overlaps.

    Starts and ends are sorted separately, and the text between an end and the next start is kept.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    gap_ends = array_append(
        sort_array(spans["secret_start"]), length(text).cast("bigint")
    )

    def extract_gaps(chars: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return when(
                start <= end, array_join(F.slice(chars, start + 1, end - start), "")
            )

        return zip_with(gap_starts, gap_ends, slice_gap)

    return array_join(_bind_once(split(text, ""), extract_gaps), MASK)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]
