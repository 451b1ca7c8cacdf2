"""Table readers, settings and models shared by the jobs that run on a corpus directory.

The tables are `documents (doc_id, text, lang, source, n_chars)`, `labels (doc_id, quality, toxic)`,
`benchmark (item_id, text)`, `pages (page_id, url)`, `conversations (conv_id, turn, role, text)`
and `embeddings (vec_id, embedding)`, each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from straintrace.llm import pii, quality, toxicity, vocabularies
from straintrace.llm.pii_examples import generate_starter_examples
from straintrace.llm.span_tagger import SpanTagger
from straintrace.sources import files
from straintrace.sources.tables import get_table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name`, including any extra columns."""
    return spark.read.parquet(files.require_path(spark, get_table_path(data_dir, name)))


def spread(docs: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, since even a small corpus is expensive to process.

    With few files, Spark creates one byte-range split per core, but each row group belongs to a
    single split. This can leave partitions empty, so one partition per core is only trusted when
    there are enough input files.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = docs.rdd.getNumPartitions()
    if n_partitions > n_cores or min(n_partitions, len(docs.inputFiles())) == n_cores:
        return docs
    return docs.repartition(n_cores)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the evaluation holdout set (a third of documents)."""
    return crc32(doc_id.cast("string")) % 3 == 1


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.CompressionClassifier:
    """Train the quality classifier, excluding held-out labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return quality.train_classifier(read_table(spark, data_dir, "documents"), labels_df)


def is_held_out_for_toxicity(doc_id: Column) -> Column:
    """Return whether a document is in the toxicity holdout set (a quarter of documents)."""
    return crc32(doc_id.cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.SubwordClassifier:
    """Train the toxicity classifier, excluding held-out labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out_for_toxicity(col("doc_id"))
    )
    return toxicity.train_classifier(
        read_table(spark, data_dir, "documents"), labels_df
    )


def train_pii_tagger(spark: SparkSession) -> SpanTagger:
    """Train the PII tagger on the starter examples."""
    return pii.train_tagger(generate_starter_examples(spark))


def load_piece_vocabulary(
    tokenizer_dir: str | None = None,
) -> vocabularies.PieceVocabulary:
    """Load the SentencePiece vocabulary used to count tokens."""
    return vocabularies.read_sentencepiece_model(
        vocabularies.resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )


def byte_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE ranks used to encode documents."""
    return vocabularies.read_byte_ranks(
        vocabularies.resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
