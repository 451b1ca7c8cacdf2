"""Detect and redact PII using regex patterns and a conditional random field (CRF)."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from straintrace.errors import SizeLimitError
from straintrace.execution import collect_bounded
from straintrace.llm.columns import (
    Kernel,
    as_text,
    map_in_slices,
    quoted_col,
    pack,
    unpack,
)
from straintrace.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from straintrace.llm.span_tagger import Span, SpanTagger

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

Finding = tuple[str, int, int, bool]


def train_tagger(
    examples: DataFrame, max_examples: int = 50_000, max_chars: int = 5_000_000
) -> SpanTagger:
    """Fit the tagger on a small table of `text` and `spans` (`kind, start, end`).

    Training runs on the driver, so exceeding either limit raises a `SizeLimitError`. Null spans and
    spans with a null field are skipped. A tagger trained without any spans detects nothing.
    """
    training_df = examples.select(as_text(col("text")).alias("text"), "spans")
    if (training_df.agg(F.sum(F.length("text"))).first()[0] or 0) > max_chars:
        raise SizeLimitError(
            f"found more than {max_chars:,} characters of labelled text"
        )

    def get_valid_spans(spans: Sequence | None) -> list[Span]:
        span_tuples = (
            (span.kind, span.start, span.end) for span in spans or () if span
        )
        return sorted(span for span in span_tuples if None not in span)

    rows = collect_bounded(training_df, max_examples, "labelled examples")
    return SpanTagger.fit(
        sorted((text, get_valid_spans(spans)) for text, spans in rows)
    )


def find_pii(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Add a `pii` column with `kind, start, end, learned` per finding, ordered by start, then kind.

    Regex matches are always kept, even when different kinds overlap. Tagger predictions are flagged
    as `learned` and added unless a regex match contains them. Null and empty texts have no
    findings. No shuffle is involved, so duplicate rows and nulls in other columns are preserved; an
    existing `pii` column is overwritten.
    """
    pii_col = map_in_slices(
        as_text(quoted_col(text)), partial(_make_span_kernel, tagger), SPANS_TYPE
    )
    return docs.withColumn("pii", pii_col)


def redact_pii(
    docs: DataFrame, tagger: SpanTagger, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each finding with a placeholder for its kind, such as `[EMAIL]`, merging overlaps.

    Rows without findings, including null texts, are unchanged. In redacted rows, the column named
    by `length`, if given, is updated to the new character count.
    """
    packed_df = pack(
        docs,
        new=map_in_slices(
            as_text(quoted_col(text)), partial(_make_redaction_kernel, tagger), "string"
        ),
    )
    updated_cols = {text: coalesce("new", col("row")[text])}
    if length:
        updated_cols[length] = coalesce(F.length("new"), col("row")[length])
    return unpack(packed_df, updated_cols)


def _make_finder(tagger: SpanTagger) -> Callable[[pa.Array], list[list[Finding]]]:
    reader = tagger.reader()
    return lambda texts: list(
        map(
            _merge_findings,
            map(pattern_spans, texts.to_pylist()),
            tagger.tag(texts, reader),
        )
    )


def _make_span_kernel(tagger: SpanTagger) -> Kernel:
    find_spans = _make_finder(tagger)
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "learned": pa.bool_(),
    }
    return lambda texts: pa.array(find_spans(texts), pa.list_(pa.struct(fields)))


def _make_redaction_kernel(tagger: SpanTagger) -> Kernel:
    """Return a kernel that maps each text to its redacted form, or null if no PII is found."""
    find_spans = _make_finder(tagger)

    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, find_spans(texts), strict=True)
        return pa.array(
            [
                _redact_text(text.as_py(), findings) if findings else None
                for text, findings in pairs
            ],
            "string",
        )

    return redact


def _merge_findings(matched: list[Span], tagged: list[Span]) -> list[Finding]:
    matched.sort(key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))
    starts = [start for _, start, _ in matched]
    running_max_end = [0, *accumulate((end for _, _, end in matched), max)]
    uncovered = [
        span
        for span in tagged
        if running_max_end[bisect_right(starts, span[1])] < span[2]
    ]
    findings = [(*span, False) for span in matched] + [
        (*span, True) for span in uncovered
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
