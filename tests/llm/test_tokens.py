"""Test token counts and byte-level BPE encoding against SentencePiece and tiktoken."""

import random
from hashlib import sha256

import numpy as np
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from straintrace.errors import InputError
from straintrace.llm import byte_bpe, corpus, queries, vocabularies
from straintrace.llm.rank_merging import BPEMerger, RankQueue
from straintrace.llm.token_counts import count_merges, count_tokens
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_clashing_columns


@pytest.fixture(scope="module")
def pieces():
    path = vocabularies.resolve_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def ranks():
    return corpus.byte_ranks()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = [
        *"aeinrst   \n\r\t'.,09éß\u2581\u00a0\u2003\x85\x1f中😀",
        "'s",
        "'ll",
        "the",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 100_000),
        generate_text(rng, 4000).replace(" ", ""),
    ]


def make_reference_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def reference_bpe_merge(symbols, ranks):
    while pairs := [
        (ranks[symbols[i] + symbols[i + 1]], i)
        for i in range(len(symbols) - 1)
        if symbols[i] + symbols[i + 1] in ranks
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def test_token_counts_match_sentencepiece(documents, pieces, texts):
    counts = (
        count_tokens(documents(texts), corpus.load_piece_vocabulary())
        .drop("text")
        .collect()
    )
    assert [n for _, n in sorted(counts)] == [
        len(pieces.encode(text or "")) for text in texts
    ]


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT_PATTERN, r"\S+\s?|\s+"])
def test_token_ids_match_tiktoken_and_round_trip(documents, ranks, texts, pattern):
    encoded = byte_bpe.encode(documents(texts), ranks, pattern=pattern)
    reference_encode = make_reference_encoder(ranks, pattern)
    for row in byte_bpe.decode(encoded, ranks).collect():
        assert row.token_ids == reference_encode(row.text)
        assert row.decoded == (row.text or "").encode()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), max_size=4),
)
def test_both_bpe_implementations_merge_in_rank_order_for_any_vocabulary(tokens, words):
    ranks = {token: 256 + 97 * i for i, token in enumerate(tokens)} | {"a": 97, "b": 98}
    byte_ranks = {bytes([b]): b for b in range(256)} | {
        t.encode(): r for t, r in ranks.items()
    }
    encoded = BPEMerger(byte_ranks).encode([word.encode() for word in words])
    for word, packed_ids in zip(words, encoded, strict=True):
        expected_tokens = reference_bpe_merge(list(word), ranks)
        assert len(word) - count_merges(word, ranks) == len(expected_tokens)
        expected_ids = [
            ranks[token] for token in ([word] if word in ranks else expected_tokens)
        ]
        assert np.frombuffer(packed_ids, np.int32).tolist() == expected_ids


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    expected = make_reference_encoder(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )(all_chars)
    actual = byte_bpe._pretokenize(regex.compile(pattern), all_chars)
    assert not set(actual) ^ set(bytes(expected).decode())


def test_contractions_after_recent_unicode_characters_match_tiktoken(documents, ranks):
    text = "a࢏'s \U000323b0'll 1\U00011de0't"
    ids = byte_bpe.encode(documents([text]), ranks).first().token_ids
    assert ids == make_reference_encoder(ranks)(text)


def test_rank_queue_pops_lowest_rank_with_sorted_positions():
    queue = RankQueue(70_000)
    queue.push(np.array([69_999, 256, -1, 255, 256]), np.array([0, 9, 2, 3, 4]))
    assert queue.pop()[0] == 255
    queue.push(np.array([0, 256]), np.array([5, 6]))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(3))
    ]
    assert popped == [(0, [5]), (256, [4, 6, 9]), (69_999, [0])] and not queue


def test_multi_megabyte_pretoken_round_trips(documents, ranks):
    encoded = byte_bpe.encode(documents(["ab" * 1_500_000 + "a" * 2_000_000]), ranks)
    matches_input = col("decoded") == col("text").cast("binary")
    assert byte_bpe.decode(encoded, ranks).select(matches_input).first()[0]


def test_null_and_unknown_ids_decode_to_replacement_characters(table, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -5, 10**9],)]
    decoded = byte_bpe.decode(table(rows, "token_ids array<int>"), ranks).collect()
    assert [row.decoded.decode() for row in decoded] == ["", "", "a\ufffd\ufffd\ufffd"]


def test_invalid_utf8_counts_as_a_replacement_character(table, pieces):
    malformed = table([(b"ab\xffcd",)], "raw binary").select(
        col("raw").cast("string").alias("text")
    )
    n_tokens = (
        count_tokens(malformed, corpus.load_piece_vocabulary())
        .select("n_tokens")
        .first()[0]
    )
    assert n_tokens == len(pieces.encode("ab\ufffdcd"))


def test_preserves_rows_and_other_columns_and_handles_empty_tables(
    odd_documents, ranks
):
    docs = with_clashing_columns(odd_documents).withColumn("n_tokens", lit("stale"))
    for input_df in (docs, docs.filter("doc_id < 0")):
        result = byte_bpe.encode(
            count_tokens(input_df, corpus.load_piece_vocabulary()), ranks
        )
        assert dict(result.dtypes)["n_tokens"] == "bigint"
        passthrough_values = [
            row[:-3] for row in byte_bpe.decode(result, ranks).collect()
        ]
        assert passthrough_values == [row[:-1] for row in input_df.collect()]


def test_rejects_invalid_vocabularies(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    (tmp_path / "blank.model").write_bytes(b"")
    with pytest.raises(InputError, match="lacks a token"):
        vocabularies.read_byte_ranks(tmp_path / "few.tiktoken")
    with pytest.raises(InputError, match="BPE merges"):
        vocabularies.read_sentencepiece_model(tmp_path / "blank.model")


def test_queries_match_reference_tokenizers_on_sample_corpus(
    spark, small_dir, pieces, ranks
):
    text_by_doc = dict(
        corpus.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected_counts = set()
    expected_round_trips = set()
    reference_encode = make_reference_encoder(ranks)
    for doc_id, text in text_by_doc.items():
        n_tokens, ids = len(pieces.encode(text)), reference_encode(text)
        expected_counts.add((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
        digests = (
            sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        expected_round_trips.add((doc_id, len(ids), *digests))
    assert set(queries.token_counts(spark, small_dir).collect()) == expected_counts
    assert (
        set(queries.token_round_trip(spark, small_dir).collect())
        == expected_round_trips
    )
