"""Predefined reports over a corpus directory. Large outputs are hashed so runs can be compared."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from straintrace.execution import checkpointed, local_table
from straintrace.llm import (
    byte_bpe,
    chat,
    corpus,
    decontamination,
    pii,
    quality,
    repair,
    resampling,
    sharding,
    simhash,
    toxicity,
    url_filter,
    vector_search,
)
from straintrace.llm.columns import as_text
from straintrace.llm.corpus import read_table
from straintrace.llm.pii_patterns import PATTERN_KINDS
from straintrace.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
N_SHARDS = 24
QUERY_STRIDE = 50
# URL filtering rules, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), corpus.load_piece_vocabulary()
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position and word edit distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(_read_texts(spark, data_dir), benchmark)
    return leaks.select("doc_id", inline("leaks"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return byte_bpe.encode_and_decode(
        _read_texts(spark, data_dir), corpus.byte_ranks()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("pii", lambda span: ~span["learned"])
    return pii.find_pii(
        _read_texts(spark, data_dir), corpus.train_pii_tagger(spark)
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(format_spans(pattern_spans), ",").alias("base_sha256"),
        array_join(format_spans(col("pii")), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), corpus.train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        corpus.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the URL rule applied to it, and the verdict."""
    rules = local_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.evaluate_url_rules(
        read_table(spark, data_dir, "pages"), rules
    ).drop("url")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts where they fit.

    `law` is the balancing metric (bytes). The layout depends on the whole corpus, so assignments
    for a larger shard count are not guaranteed and `grown_shard` is null.
    """
    text = as_text(col("text"))
    docs = checkpointed(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (_text_byte_length() + 8).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    links = sharding.build_group_links(docs, "digest")
    return sharding.assign_shards(
        docs.drop("digest"), links, N_SHARDS, size="size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then parse the output and return its counts and digests."""
    parts = array(chat.make_content_part("text", text=col("text")))
    formatted = col("formatted")
    chunks = (
        chat.format_conversations(conversations.withColumn("parts", parts))
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumn("loss", chat.extract_loss_text(formatted, col("loss_spans")))
    )
    lines = transform(
        "turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
    )

    def aggregate_digest(text: Column) -> Column:
        # Only multi-chunk conversations need to shuffle their text before hashing.
        is_single_chunk = col("n_pieces") == 1
        chunk_texts = collect_list(
            when(~is_single_chunk, struct("piece", text.alias("text")))
        )
        return coalesce(
            F.max(when(is_single_chunk, sha2(text, 256))),
            _sha256(sort_array(chunk_texts)["text"], ""),
        )

    return chunks.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest(col("loss")).alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, searching the full table."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.find_nearest_neighbours(
        vector_search.build_index(vectors), queries
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document importance weights against the benchmark, with ranks for the sampled 25%."""
    docs = _read_texts(spark, data_dir)
    log_ratios = resampling.compute_bucket_log_ratios(
        docs, read_table(spark, data_dir, "benchmark")
    )
    ranked = resampling.draw(
        resampling.add_importance_weights(docs, log_ratios).drop("text")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    model = corpus.train_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        corpus.is_held_out_for_toxicity(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def repair_digests(turns: DataFrame, expected: DataFrame, **options: int) -> DataFrame:
    """Return fault counts, edits and a repaired-text digest per `conv_id` in `turns` or `expected`.

    An expected conversation with no turns has zero faults and an empty repair. Long conversations
    are hashed incrementally, one chunk at a time. `options` are passed to `repair_conversations`.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    text = array_join(lines, "\n")
    is_single_chunk = col("n_pieces") == 1
    chunks = repair.repair_conversations(turns, **options).select(
        "conv_id",
        *repair.COUNT_COLUMNS,
        "audit",
        when(is_single_chunk, sha2(text, 256)).alias("repaired_sha256"),
        "piece",
        when(~is_single_chunk, text).alias("text"),
    )
    schema = chunks.drop("piece", "text").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged_rows = (
            _merge_repair_chunks(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for batch_rows in batched(merged_rows, 1024):
            yield pa.RecordBatch.from_pylist(list(batch_rows), arrow_schema)

    return (
        chunks.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(merge_partition, schema)
    )


def _merge_repair_chunks(conv_id: int | None, chunks: Iterator[dict]) -> dict:
    counts, audits = dict.fromkeys(repair.COUNT_COLUMNS, 0), []
    hasher = hashlib.sha256()
    precomputed_digest = None
    separator = ""
    for chunk in (chunk for chunk in chunks if chunk["piece"] is not None):
        counts = {name: total + chunk[name] for name, total in counts.items()}
        audits.append(chunk["audit"])
        precomputed_digest = chunk["repaired_sha256"]
        if chunk["text"]:
            hasher.update((separator + chunk["text"]).encode())
            separator = "\n"
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": precomputed_digest or hasher.hexdigest(),
    }


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _sha256(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
