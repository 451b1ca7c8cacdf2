"""Tests for PII patterns, CRF tagging and redaction. All names and numbers are synthetic."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from straintrace.errors import SizeLimitError
from straintrace.llm import corpus, pii, pii_examples, queries
from straintrace.llm.crf import WINDOW_OFFSETS, LinearChainCRF, PackedSequences
from straintrace.llm.pii_patterns import pattern_spans
from tests.llm.texts import generate_text, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (é0٣", "a@b.c", "1.2", "256", "0000", "4111 1111"])
    )
)
def test_linear_time_patterns_match_reference(fragments):
    assert pattern_spans("".join(fragments)) == list(
        find_reference_spans("".join(fragments))
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(
        rng.normal(size=(len(WINDOW_OFFSETS), 5, 3)), rng.normal(size=(3, 3))
    )
    attributes = rng.integers(5, size=(6, 2))
    lengths = np.array([3, 0, 6, 1, 4])
    token_types = rng.integers(1, 6, size=lengths.sum())
    sequences = PackedSequences(lengths)
    scores = model.scores(attributes, token_types, lengths)
    packed_marginals, transition_counts = model.expectations(
        scores[sequences.tokens], sequences
    )
    marginals = packed_marginals[np.argsort(sequences.tokens)]
    decoded = model.decode(attributes, token_types, lengths)
    for indices in filter(
        len, np.split(np.arange(len(token_types)), np.cumsum(lengths))
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(indices))))
        path_weights = np.exp(
            scores[indices, paths].sum(axis=1)
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert decoded[indices].tolist() == paths[path_weights.argmax()].tolist()
        assert np.allclose(
            marginals[indices],
            np.tensordot(path_weights / path_weights.sum(), np.eye(3)[paths], 1),
        )
    assert transition_counts.sum() == pytest.approx(2 + 5 + 3)


def test_tagger_accuracy_on_unseen_lines(tagger):
    rng = random.Random(99)
    texts, spans = zip(
        *(pii_examples.generate_labelled_line(rng) for _ in range(1000)), strict=True
    )
    predictions = tagger.tag(pa.array(texts), tagger.reader())
    assert (
        sum(
            actual == expected
            for actual, expected in zip(predictions, spans, strict=True)
        )
        >= 970
    )


def test_tagger_generalizes_beyond_training_templates(tagger):
    expected = {
        "The results were reviewed by Dr. Helen Okafor last spring.": ["Helen Okafor"],
        "Please forward the parcel to 48 Maple Avenue before Friday.": [
            "48 Maple Avenue"
        ],
        "Hello, my name is Tomas Reyes and I teach chemistry.": ["Tomas Reyes"],
        "If nobody answers, call 415-555-0132 after six.": ["415-555-0132"],
        "Mrs. Lindqvist opened the meeting.": ["Lindqvist"],
        "The form lists 078-05-1120 as the number.": ["078-05-1120"],
        "The patient was born on 14/03/1979 in a small town.": ["14/03/1979"],
        "Author: Alice Johnson": ["Alice Johnson"],
        "The train to Leeds leaves at 10:45 from platform 3.": [],
        "Revenue grew by 12 percent between 2019 and 2021.": [],
        "See Chapter 4 of the Installation Guide for details.": [],
        "Mix 250 g of flour with 2 eggs.": [],
        "The Pacific Ocean covers a third of the planet.": [],
        "Dear Customer, your order has shipped.": [],
    }
    tagged = zip(
        expected, tagger.tag(pa.array(list(expected)), tagger.reader()), strict=True
    )
    mismatches = {
        line
        for line, spans in tagged
        if [line[start:end] for _, start, end in spans] != expected[line]
    }
    # Name detection relies only on cue words: unknown cues miss names, known cues can give false positives.
    assert mismatches <= {
        "Author: Alice Johnson",
        "Dear Customer, your order has shipped.",
    }


def test_redacts_regex_learned_and_overlapping_spans(documents, tagger):
    expected = {
        "😀 write to a.b@mail.example.org or 10.0.0.256": "😀 write to [EMAIL] or 10.0.0.256",
        "ask Dr. Ada Quill about it\n\n  she lives at 12 Linden Street now": (
            "ask Dr. [NAME] about it\n\n  she lives at [ADDRESS] now"
        ),
        "pay with 4111 1111 1111 1111 or 4111111111111112 today": (
            "pay with [CARD] or [ACCOUNT] today"
        ),
        "ring +1 (020) 555-0199 or (020) 555-0198 today": "ring [PHONE] or [CONTACT] today",
        "mail root@10.1.2.3 now": "mail [EMAIL] now",
        "Released under the General Public License, version 3.": (
            "Released under the General Public License, version 3."
        ),
    }
    redacted = pii.redact_pii(documents(expected), tagger).collect()
    assert [row.text for row in redacted] == list(expected.values())


def test_finds_pii_at_end_of_long_texts(documents, tagger):
    prefixes = [
        generate_text(random.Random(4), 400_000),
        "a" * 500_000,
        "1 " * 20_000,
        "9" * 500_000,
    ]
    texts = [f"{prefix} and x@y.zz and 0.{'0' * 5000}1.2.3" for prefix in prefixes]
    for row in pii.find_pii(documents(texts), tagger).collect():
        matches = [
            row.text[span.start : span.end] for span in row.pii if not span.learned
        ]
        assert matches == row.text.split()[-3::2]


def test_handles_edge_case_rows_column_collisions_and_empty_input(
    odd_documents, tagger
):
    docs = with_clashing_columns(odd_documents).filter(
        "text is null or text not like '111%'"
    )
    assert pii.redact_pii(docs, tagger, length="n_chars").collect() == docs.collect()
    assert {tuple(row.pii) for row in pii.find_pii(docs, tagger).collect()} == {()}
    assert not pii.redact_pii(docs.filter("doc_id < 0"), tagger).collect()


def test_long_digit_run_is_not_matched_as_card_and_row_is_preserved(
    odd_documents, tagger
):
    docs = odd_documents.filter("text like '111%'")
    assert all(span.learned for span in pii.find_pii(docs, tagger).first().pii)
    [row] = pii.redact_pii(docs, tagger, length="n_chars").collect()
    assert row.text.endswith(" tail") and row.n_chars == len(row.text)


def test_tagger_learns_custom_entity_types(table, documents):
    rng = random.Random(5)
    rows = [
        (f"bed Q{rng.randint(100, 999)} is free", [("bed", 4, 8)]) for _ in range(30)
    ]
    rows += [
        ("room 12 is free", None),
        (None, []),
        ("nothing", [None, ("bed", None, 3)]),
    ]
    examples = table(rows, pii_examples.SCHEMA)
    docs = documents(["so bed K512 is free"])
    assert pii.find_pii(docs, pii.train_tagger(examples)).first().pii == [
        ("bed", 7, 11, True)
    ]
    assert pii.find_pii(docs, pii.train_tagger(examples.limit(0))).first().pii == []
    with pytest.raises(SizeLimitError):
        pii.train_tagger(examples, max_examples=10)


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    docs = corpus.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    rows = queries.personal_data(spark, medium_dir).join(docs, "doc_id").collect()
    for row in rows:
        spans = sorted(find_reference_spans(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_PATTERNS
        ] == serialized_spans
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        ]
    assert all("secret:" in row.spans for row in rows if 'token = "' in row.text)
    assert sum(bool(row.spans) for row in rows if not re.search(r"\d", row.text)) <= 2
