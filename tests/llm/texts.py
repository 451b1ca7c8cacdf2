"""Synthetic texts and column helpers for the corpus tests."""

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from straintrace.llm.corpus import read_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two Words",
    "it's  they'll   12345 ...\r\n\x0b\x0c\x1c\x85 end \u00a0 \u3000x  ",
    "<s> </s> <unk> <0x41> <|endoftext|> \u2581mark\u2581\u2581",
    "Größe ÉCOLE İstanbul ǅ ﬁn 東京タワー 😀👩‍👩‍👧 \x00 e\u0301",
    " " * 100,
    "a" * 20_001,
    "1" * 20_000 + " tail",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "count",
        "size",
        "new",
        "node",
        "cell",
        "place",
        "identity",
        "root",
    ),
    *("digest", "fingerprint", "score", "leaks", "pii", "_salt", "a.b"),
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` synthetic words from random syllables, so short words repeat often."""
    syllables = "an er in on re th st ou ly ed ka mi to su".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal "mine" for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def copy_with_flipped_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: Path,
    label_col: str,
    predicate: Callable[[Column], Column],
) -> str:
    """Copy the corpus to `output_dir`, flipping `label_col` where `doc_id` matches `predicate`."""
    flipped = when(predicate(col("doc_id")), 1 - col(label_col)).otherwise(
        col(label_col)
    )
    labels = read_table(spark, data_dir, "labels").withColumn(label_col, flipped)
    labels.write.parquet(f"{output_dir}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)
