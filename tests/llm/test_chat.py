"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import array_repeat, col, lit, size

from straintrace.llm import chat, corpus, queries
from tests.llm.texts import with_clashing_columns
from tests.support import assert_same_rows

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())
TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def text(content):
    return {"type": "text", "text": content}


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, content in rows:
        conversations[conv_id].append((turn is None, turn, role or "", content or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{content}\n" for *_, role, content in sorted(turns)
        )
        loss_text = "".join(
            content for *_, role, content in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_parts_become_ordered_placeholders_with_references_and_token_counts(table):
    user_parts = [
        text("Sée "),
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        text("a<"),
        text("|image|>"),
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "image"},
        {"type": "hologram", "text": "!"},
        None,
    ]
    turns = table(
        [
            (1, 7, "assistant", assistant_parts),
            (1, 2, "user", user_parts),
            (1, 9, None, None),
        ],
        TURN_SCHEMA,
    )
    [row] = chat.format_conversations(turns).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>Sée <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>a<\\|image|><|document|><|image|>!<|im_end|>\n"
        "<|im_start|><|im_sep|><|im_end|>\n"
    )
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 768),
        ("image", None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a<\\",
        "|image|>",
        "!",
        "",
    ]


def test_custom_visitor_overrides_token_count(table):
    class FixedImageTokenVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.make_placeholder("image", part["uri"], lit(576))

    turns = table([(1, 0, "user", [{"type": "image", "uri": "a.png"}])], TURN_SCHEMA)
    assert (
        chat.format_conversations(turns, FixedImageTokenVisitor())
        .first()
        .attachments[0]
        .n_tokens
        == 576
    )


def test_adversarial_malformed_and_long_conversations_round_trip(table, any_size):
    rng = random.Random(10)
    fragments = [
        *"<|>\\\n😀$1",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
        "<|audio|>",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (i % 40, i, rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
        for i in range(200)
    ]
    rows += [
        (77, 10 * i, ("user", "assistant")[i % 2], make_fuzz_text()) for i in range(700)
    ]
    rows += [
        (88, 0, "user", "b"),
        (88, 0, "user", "a"),
        (88, None, "assistant", None),
    ] * 2
    rows += [(None, 0, None, "x"), (None, 1, "assistant", "é" * 300_000)]
    rng.shuffle(rows)
    digests = queries.chat_digests(with_clashing_columns(table(rows, TEXT_TURN_SCHEMA)))
    assert_same_rows(digests.drop("formatted_chars"), compute_expected_digests(rows))


def test_splits_conversations_by_turns_per_piece(table):
    turns = table(
        [(1, 0, "user", [text("again")])] * 25 + [(2, 0, "user", [])], TURN_SCHEMA
    )
    pieces = chat.format_conversations(turns, turns_per_piece=10).select(
        "conv_id", "piece", "n_pieces", size(chat.parse_turns(col("formatted")))
    )
    assert_same_rows(pieces, [(1, 0, 3, 10), (1, 1, 3, 10), (1, 2, 3, 5), (2, 0, 1, 1)])
    assert not chat.format_conversations(turns.limit(0)).collect()


def test_splits_conversations_by_bytes_per_piece(table):
    sizes = (400, 400, 5000, 10, 700)
    turns = table(
        [(1, i, "user", [text("x" * n)]) for i, n in enumerate(sizes)], TURN_SCHEMA
    )
    pieces = chat.format_conversations(turns, bytes_per_piece=1000).orderBy("piece")
    parsed_rows = pieces.select(
        "n_pieces", chat.parse_turns(col("formatted"))["text"]
    ).collect()
    assert [[len(content) for content in row[1]] for row in parsed_rows] == [
        [400, 400],
        [5000, 10],
        [700],
    ]
    assert {row.n_pieces for row in parsed_rows} == {3}


def test_loss_spans_for_turn_with_many_parts(table):
    parts = array_repeat(chat.make_content_part("text", text=lit("é")), 100_000)
    turn = table([(1, 0, "assistant", None)], TURN_SCHEMA).withColumn("parts", parts)
    [row] = chat.format_conversations(turn).collect()
    start = row.formatted.index("é")
    assert row.loss_spans == [
        (offset, offset + 1) for offset in range(start, start + 100_000)
    ]


def test_sample_conversations_round_trip_without_python_udfs(spark, small_dir):
    conversations = corpus.read_table(spark, small_dir, "conversations")
    digests = queries.chat_digests(conversations)
    assert_same_rows(
        digests.drop("formatted_chars"),
        compute_expected_digests(conversations.collect()),
    )
    assert "Python" not in digests._jdf.queryExecution().toString()
