"""Detect credentials, and distinguish likely live ones from examples by how widely they occur in the corpus.

A key from a tutorial appears under many owners, while a leaked key appears under only one or a few. Each candidate is
therefore hashed, and its distinct repositories and owners are counted across all documents. Only hashes and positions
are stored or shuffled, never the plaintext candidates.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterflow.llm.corpus import read_corpus, text_or_empty
from rosterflow.llm.tasks import map_batches, make_chunked_udf, split_batches
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.storage.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
REDACTED = "[REDACTED]"


class Detector(NamedTuple):
    """Detects the last capture group of `pattern` if it meets `min_length` and `min_entropy` (bits per character)."""

    kind: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0


KNOWN_FORMAT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)
DETECTORS = (
    *KNOWN_FORMAT_DETECTORS,
    Detector("random", r"([A-Za-z0-9+_]{28,})", min_entropy=4.3),
)

# Values with low entropy (bits per character) or common placeholder words are not plausible credentials.
_MIN_LIVE_ENTROPY = 2.0
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|changeme|placeholder|dummy|your[_-]|x{4}", re.IGNORECASE
)

_CANDIDATE_SCHEMA = pa.schema(
    {
        "text_hash": pa.string(),
        "repository": pa.string(),
        "owner": pa.string(),
        "start": pa.int32(),
        "detector": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
        "secret_hash": pa.binary(),
        "plausible": pa.bool_(),
    }
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the minimum count of each to classify a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _find_row_candidates(
    row: dict[str, str], detector_index: int
) -> Iterator[dict[str, object]]:
    detector = DETECTORS[detector_index]
    text = row["text"]
    base_record = row | {
        "text_hash": hashlib.sha256(text.encode()).hexdigest(),
        "detector": detector_index,
    }
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if (
            len(value) >= detector.min_length
            and (value_entropy := entropy(value)) >= detector.min_entropy
        ):
            is_plausible = (
                value_entropy >= _MIN_LIVE_ENTROPY
                and not _PLACEHOLDER_PATTERN.search(value)
            )
            secret_hash = hashlib.sha256(value.encode()).digest()
            span = {"start": start, "end": end, "match_start": match.start()}
            yield base_record | span | {
                "secret_hash": secret_hash,
                "plausible": is_plausible,
            }


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefilter texts with Arrow's linear-time regex engine, then extract positions from the few that match."""
    for chunk in split_batches(batches, "text"):
        candidates = []
        for detector_index, detector in enumerate(DETECTORS):
            for row in chunk.filter(
                pc.match_substring_regex(chunk["text"], detector.pattern)
            ).to_pylist():
                candidates += _find_row_candidates(row, detector_index)
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a `secrets` array of each text's candidates, sorted by start offset and then by `DETECTORS` order.

    Each has the `start` and `end` of its value (code points, end exclusive), its `detector` and `kind`, the value's
    counts of `repositories` and `owners`, and a `verdict`: `example` if it is widely copied, otherwise `live` if it is
    a plausible credential, otherwise `placeholder`. Null owners count as a single owner, and an owner's null
    repositories as a single repository. Duplicate rows affect neither count. `match_start` is the start of the full
    match, which for an assignment includes the name.
    """
    scan_input = docs.select(
        col(ownership.repository).cast("string").alias("repository"),
        col(ownership.owner).cast("string").alias("owner"),
        text_or_empty().alias("text"),
    )
    candidates = materialize(
        map_batches(scan_input, _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    per_owner = candidates.groupBy("secret_hash", "owner").agg(
        count_distinct(struct("repository")).alias("held")
    )
    per_secret = per_owner.groupBy("secret_hash").agg(
        F.sum("held").alias("repositories"), F.count("*").alias("owners")
    )

    is_example = (col("repositories") >= ownership.example_repositories) & (
        col("owners") >= ownership.example_owners
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("plausible"), LIVE)
        .otherwise(PLACEHOLDER)
        .alias("verdict")
    )
    kind = get(lit([detector.kind for detector in DETECTORS]), "detector").alias("kind")
    finding = struct(
        "start",
        "detector",
        "end",
        kind,
        "repositories",
        "owners",
        verdict,
        "match_start",
    )
    enriched = lookup_join(
        candidates.drop("repository", "owner").distinct(), per_secret, "secret_hash"
    )
    per_text = SideTable.of(
        enriched.groupBy("text_hash").agg(
            sort_array(collect_list(finding)).alias("secrets")
        )
    )

    rows = docs.select(
        struct("*").dropFields("secrets").alias("row"),
        sha2(text_or_empty(), 256).alias("text_hash"),
    )
    scanned = lookup_join(rows, per_text.for_join, "text_hash", "left")
    return scanned.select("row.*", coalesce("secrets", array()).alias("secrets"))


def _secrets_with_verdict(verdict: str) -> Column:
    return F.filter("secrets", lambda secret: secret["verdict"] == verdict)


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted: list[str | None] = [None] * len(texts)
    for index in np.flatnonzero(texts.is_valid()):
        text, parts, cursor = texts[index].as_py(), [], 0
        for span in spans[index].as_py():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], REDACTED]
            cursor = max(cursor, span["end"])
        redacted[index] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace likely live credentials in `text` with `REDACTED`, merging overlapping spans. Nulls are preserved."""
    rows = docs.select(
        struct("*").alias("row"), *{"text", ownership.repository, ownership.owner}
    )
    scanned = scan_secrets(rows, ownership).select(
        "row", _secrets_with_verdict(LIVE).alias("live")
    )
    redact_udf = make_chunked_udf(docs.sparkSession, _redact, "string")
    redacted_text = coalesce(
        redact_udf(when(size("live") > 0, col("row.text")), "live"), "row.text"
    )
    return scanned.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's known-format credentials. `spans` also includes one `live` span per live value.

    A known-format span covers the full match, including the name in an assignment; a `live` span covers only the
    value. Each document is treated as a repository, and its source as the owner.
    """

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def build_span(start: Column, end: Column, order: Column, kind: Column) -> Column:
        return struct(
            start.alias("start"),
            order.alias("order"),
            end.alias("end"),
            kind.alias("kind"),
        )

    def get_verdict_spans(verdict: str) -> Column:
        order = lit(len(DETECTORS))
        kind = lit(verdict)
        spans = transform(
            _secrets_with_verdict(verdict),
            lambda secret: build_span(secret.start, secret.end, order, kind),
        )
        return array_distinct(spans)

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_secrets = F.filter(
        "secrets", lambda secret: secret.detector < len(KNOWN_FORMAT_DETECTORS)
    )
    matches = transform(
        known_secrets,
        lambda secret: build_span(
            secret.match_start, secret.end, secret.detector, secret.kind
        ),
    )
    base_spans = sort_array(matches)
    return scan_secrets(read_corpus(spark, source)).select(
        "doc_id",
        *(count_secrets(detector.kind) for detector in KNOWN_FORMAT_DETECTORS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(sort_array(concat(base_spans, get_verdict_spans(LIVE)))).alias(
            "spans"
        ),
        *(
            size(get_verdict_spans(verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )
