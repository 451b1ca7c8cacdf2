"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as `<|im_start|>role<|im_sep|>content<|im_end|>` and a newline. Attachments
are rendered as placeholders such as `<|image|>`, and listed in a separate column with their URI
and the number of tokens that a model expands the placeholder to.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from straintrace.llm.columns import as_text
from straintrace.llm.pieces import BYTES_PER_CHUNK, TURNS_PER_CHUNK, chunk_conversations

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
ATTACHMENT_TYPES = ("image", "audio", "document")


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to a segment. Subclass it for models with different media encoders.

    Every attachment uses at least one token, and an unknown size counts as the minimum.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return the segment for `part`, treating a null or unknown type as text."""
        part_type = part["type"]
        return (
            when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return a text segment with special tokens escaped."""
        return make_segment("text", escape(as_text(part["text"])))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder with one token per square patch."""
        n_cols, n_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return make_placeholder("image", part["uri"], n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a fixed number of tokens per second."""
        return make_placeholder(
            "audio",
            part["uri"],
            _ceil_at_least_one(part["seconds"] * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a fixed number of tokens per page."""
        return make_placeholder(
            "document",
            part["uri"],
            _ceil_at_least_one(part["pages"]) * self.tokens_per_page,
        )


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` are null."""
    field_values = {"type": lit(part_type), **fields}
    return struct(
        *(
            field_values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def make_segment(
    segment_type: str,
    text: Column,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    """Build a segment of the formatted text: a `marker`, a `text` or an attachment placeholder."""
    return struct(
        lit(segment_type).alias("type"),
        text.alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(n_tokens).cast("long").alias("n_tokens"),
    )


def make_placeholder(attachment_type: str, uri: Column, n_tokens: Column) -> Column:
    """Build the placeholder segment for an attachment."""
    return make_segment(attachment_type, lit(f"<|{attachment_type}|>"), uri, n_tokens)


def escape(text: Column) -> Column:
    r"""Insert a backslash after each `<` that precedes `|`, `\` or the end of the text.

    This prevents special tokens from appearing in the text or forming when texts are concatenated.
    """
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_piece: int = TURNS_PER_CHUNK,
    bytes_per_piece: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Format rows of `conv_id, turn, role, parts` as training text; other columns are ignored.

    Each conversation produces one row, or several chunks if it exceeds `turns_per_piece` or
    `bytes_per_piece`, so that no task collects an unbounded group. Output columns are `conv_id`,
    `piece` (zero-based), `n_pieces`, `formatted`, `loss_spans` (`start, end` of each text segment
    from `trained_role`) and `attachments` (`type, uri, n_tokens, start`, in placeholder order).

    Turns are sorted by `turn` (nulls last), then role, then content; duplicate rows are preserved.
    A null role, text or parts array is treated as empty, and rows with a null `conv_id` form one
    conversation. Texts are never split or truncated.
    """
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            as_text(col("role")).alias("role"),
            coalesce(transform("parts", visitor.visit), array()).alias("content"),
        ).alias("turn"),
    )
    n_bytes = octet_length(array_join("turn.content.text", ""))
    unsplit_df, split_df = chunk_conversations(
        normalized_df, n_bytes, turns_per_piece, bytes_per_piece
    )
    segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, trained_role))
    )
    segments_df = (
        (unsplit_df if split_df is None else unsplit_df.union(split_df))
        .withColumn("segments", segments)
        .withColumn("segments", _with_positions(col("segments")))
    )
    return segments_df.select(
        "conversation.conv_id",
        "piece",
        "n_pieces",
        array_join("segments.text", "").alias("formatted"),
        _only(F.filter("segments", lambda seg: seg["loss"]), "start", "end").alias(
            "loss_spans"
        ),
        _only(
            F.filter("segments", lambda seg: seg["n_tokens"].isNotNull()),
            *("type", "uri", "n_tokens", "start"),
        ).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into unescaped `(role, text)` structs with placeholders removed."""
    marker_pattern = "|".join(rf"\Q{marker}\E" for marker in (TURN_START, ROLE_END))
    placeholder_pattern = rf"<\|(?:{'|'.join(ATTACHMENT_TYPES)})\|>"
    raw_turns = F.filter(split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != "")
    return transform(
        transform(raw_turns, lambda turn: split(turn, marker_pattern)),
        lambda fields: struct(
            unescape(fields[1]).alias("role"),
            unescape(regexp_replace(fields[2], placeholder_pattern, "")).alias("text"),
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by `loss_spans`."""
    span_texts = transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(span_texts, ""))


def _build_turn_segments(turn: Column, trained_role: str) -> Column:
    header = concat(lit(TURN_START), escape(turn["role"]), lit(ROLE_END))
    prefix, suffix = (
        array(make_segment("marker", text)) for text in (header, lit(TURN_END))
    )
    return transform(
        concat(prefix, turn["content"], suffix),
        lambda seg: seg.withField(
            "loss", (turn["role"] == trained_role) & (seg["type"] == "text")
        ),
    )


def _with_positions(segments: Column) -> Column:
    """Add `start` and `end` offsets to each segment, using a stride-doubling prefix sum."""

    def add_shifted_sums(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda n, i: n + zeroifnull(get(acc, i - stride)))

    steps = sequence(lit(0), log2(size(segments)).cast("int"))
    ends = aggregate(
        steps, transform(segments, lambda seg: length(seg["text"])), add_shifted_sums
    )
    return zip_with(
        segments,
        ends,
        lambda seg, end: seg.withField("start", end - length(seg["text"])).withField(
            "end", end
        ),
    )


def _only(structs: Column, *fields: str) -> Column:
    return transform(
        structs, lambda x: struct(*(x[name].alias(name) for name in fields))
    )


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value), lit(1))
