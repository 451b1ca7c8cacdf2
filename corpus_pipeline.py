"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact, tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
labels and the benchmark. All stages but the last preserve their input columns, including extra
ones. Null text is treated as empty but stays null, text is never truncated, and empty input
produces empty output.

Usage: `spark-submit corpus_pipeline.py CORPUS OUTPUT [--resume]`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from straintrace.execution import local_table, new_scratch_path, temporary_dir
from straintrace.llm import byte_bpe, corpus, decontamination, pii, quality, simhash
from straintrace.llm.columns import as_text, pack, unpack
from straintrace.session import create_job_session
from straintrace.sources.store import VersionedFolder, save_table
from straintrace.sources.tables import get_table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Identical texts get the same result."""
    return quality.keep_good(docs, corpus.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical, near-identical and empty texts, keeping the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or slightly edited."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as `[EMAIL]` and update `n_chars` if present. Keeps all rows."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact_pii(docs, corpus.train_pii_tagger(spark), length=length_column)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `round_trip` (whether ids decode to the text)."""
    return unpack(
        byte_bpe.encode_and_decode(pack(docs, text=col("text")), corpus.byte_ranks()),
        {
            "token_ids": col("token_ids"),
            "n_tokens": size("token_ids").cast("long"),
            "round_trip": col("decoded") == as_text(col("row.text")).cast("binary"),
        },
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to Parquet in the shared directory. Only the last is retained.
    """
    docs = corpus.spread(corpus.read_table(spark, sf_dir, "documents"))
    *intermediate_stages, (last_name, last_stage) = STAGES
    with temporary_dir(spark, "stages") as staging_dir:
        for name, stage in intermediate_stages:
            docs = save_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return save_table(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        )


def publish(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Run all stages, publishing each output as a new version under `output_dir/<stage>`.

    Returns `stage, rows_in, rows_out, reused, folder`. With `resume`, a stage is skipped if its
    current version was built from the same source directory, so a failed job restarts after its
    last completed stage. Sources are compared by path: do not resume after changing the corpus.
    """
    report_rows, source_dir = [], sf_dir
    for name, stage in STAGES:
        input_df = corpus.read_table(spark, source_dir, "documents")
        output = VersionedFolder(spark, f"{output_dir}/{name}")
        latest = output.latest()
        reused = (
            resume and latest is not None and latest.notes.get("source") == source_dir
        )
        if not reused:
            with output.publish(source=source_dir) as version_dir:
                result_df = stage(spark, corpus.spread(input_df), sf_dir)
                result_df.write.parquet(get_table_path(version_dir, "documents"))
        source_dir = output.current_path()
        output_df = corpus.read_table(spark, source_dir, "documents")
        report_rows.append(
            (name, input_df.count(), output_df.count(), reused, source_dir)
        )
    schema = "stage string, rows_in long, rows_out long, reused boolean, folder string"
    return local_table(spark, report_rows, schema)


def main() -> None:
    """Publish the output of each stage and print its row counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder that gets a subfolder per stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )
    args = parser.parse_args()
    spark = create_job_session("straintrace corpus")
    publish(spark, args.corpus, args.output, args.resume).show(truncate=False)


if __name__ == "__main__":
    main()
