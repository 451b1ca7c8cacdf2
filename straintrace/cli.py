"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from straintrace import queries, rules
from straintrace.errors import InputError, SizeLimitError
from straintrace.execution import new_scratch_path
from straintrace.models.bundle import ModelBundle
from straintrace.operators.counts import filter_cohort
from straintrace.operators.importance import get_latest_selection
from straintrace.plans import (
    annotation,
    cleaning,
    loading,
    prediction,
    training,
    wrangling,
)
from straintrace.plans.features import Cohorts
from straintrace.plans.merging import CountStore, SampleStore
from straintrace.plans.named_targets import train_named_targets
from straintrace.plans.release import newest_winner, release_model
from straintrace.plans.workflow import run_workflow
from straintrace.session import create_job_session
from straintrace.sources import files
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.delivery import Delivery, LandingTableSource, TextFileSource
from straintrace.sources.fasta import read_subjects
from straintrace.sources.hits import read_hit_lines
from straintrace.sources.lines import read_lines
from straintrace.sources.metadata_csv import parse_metadata, read_metadata
from straintrace.sources.reports import write_csv
from straintrace.sources.store import VersionedFolder
from straintrace.sources.tables import read_table, stream_table
from straintrace.streaming import jobs

Arguments = argparse.Namespace

_FILE_OPTIONS = ("train_metadata", "test_metadata", "train_counts", "test_counts")
# Each live table with its job and the table it reads.
_STREAMING_JOBS = {
    "metadata": (jobs.metadata_intake, "sample_metadata"),
    "counts-by-year": (jobs.counts_by_year, "sample_metadata"),
    "coverage": (jobs.sample_coverage, "kmer_counts"),
    "model-scores": (jobs.model_scores, "logged_predictions"),
}


def workflow(spark: SparkSession, args: Arguments) -> None:
    """Clean, train and annotate a delivery, resuming after the last finished stage."""
    delivery = _resolve_delivery(spark, args)
    config = _load_training_config(spark, args)
    run_workflow(
        delivery, args.subjects, args.output_dir, config, args.targets, args.gapped
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean delivered metadata and cut it to the samples in the delivered matrices."""
    cleaning.clean_delivery(
        _resolve_delivery(spark, args), args.output_dir, args.keep_extra_columns
    )


def clean_tables(spark: SparkSession, args: Arguments) -> None:
    """Clean the loaded metadata and cut it to the samples in the loaded counts."""
    metadata = read_table(spark, args.data_dir, "sample_metadata")
    counts = read_table(spark, args.data_dir, "kmer_counts")
    cleaning.clean_tables(metadata, counts, args.output_dir)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train on the loaded tables, or on cleaned metadata files and their count matrices."""
    config = _load_training_config(spark, args)
    if args.data_dir:
        cohorts = _load_cohorts(spark, args.data_dir, args.targets)
    else:
        delivery = _resolve_delivery(spark, args)
        folder = new_scratch_path(spark, "counts")
        loading.write_counts(delivery.matrices, folder)
        labelled = delivery.metadata.in_delivery_order().fillna("", args.targets)
        cohorts = loading.read_cohorts(labelled, folder, args.targets)
    training.train_models(cohorts, args.output_dir, args.model_dir, config)


def train_columns(spark: SparkSession, args: Arguments) -> None:
    """Clean a delivery and learn any of its columns, such as Year, from the k-mers."""
    delivery = _resolve_delivery(spark, args)
    config = _load_training_config(spark, args)
    reports = f"{args.output_dir}/reports"
    summary = train_named_targets(
        delivery, args.columns, reports, args.model_dir, config
    )
    with VersionedFolder(spark, f"{args.output_dir}/summary").publish() as folder:
        write_csv(summary.coalesce(1), f"{folder}/targets")


def release(spark: SparkSession, args: Arguments) -> None:
    """Refit the newest logged search's winner on the newest selection; save it with its scores."""
    trials = read_table(spark, args.data_dir, "search_trials")
    winner = newest_winner(trials, _load_training_config(spark, args).forest)
    cohorts = _load_cohorts(spark, args.data_dir, [args.target])
    selection = get_latest_selection(read_table(spark, args.data_dir, "kmer_scores"))
    space = cohorts.space(selection, "top_rank")
    model_dir = f"{args.model_dir}/{args.target}"
    release_model(cohorts, space, args.target, winner, args.output_dir, model_dir)


def predict(spark: SparkSession, args: Arguments) -> None:
    """Predict the origin of the samples in count matrices or a count table with a saved model."""
    bundle = ModelBundle.load(spark, args.model_dir)
    if files.is_parquet(args.counts):
        counts = spark.read.parquet(files.require_path(spark, args.counts))
        prediction.predict_counts(bundle, counts, args.output_dir)
    else:
        matrices = MatrixFiles(read_lines(spark, args.counts, rules.TEST))
        metadata = args.metadata and parse_metadata(
            read_lines(spark, args.metadata, rules.TEST)
        )
        prediction.predict_matrices(
            bundle, matrices, args.output_dir, metadata, args.target
        )


def annotate(spark: SparkSession, args: Arguments) -> None:
    """Look top k-mers up, take in an aligner's answers, or with neither export them as FASTA."""
    top = annotation.read_top_kmers(spark, args.top_kmers, args.run_column)
    if args.subjects:
        subjects = read_subjects(spark, args.subjects)
        annotation.annotate(
            top, subjects, args.output_dir, args.run_column, args.gapped
        )
    elif args.hits:
        answers = read_hit_lines(spark, args.hits)
        annotation.annotate_from_hits(top, answers, args.output_dir, args.run_column)
    else:
        annotation.export_queries(top, args.output_dir)


def wrangle(spark: SparkSession, args: Arguments) -> None:
    """Correct known misspellings and write the typed extract with its count tables."""
    wrangling.wrangle(read_metadata(spark, args.metadata), args.output_dir)


def diversity(spark: SparkSession, args: Arguments) -> None:
    """Report the diversity, the value counts and the domestic share of raw metadata."""
    wrangling.report_diversity(read_metadata(spark, args.metadata), args.output_dir)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query on the views metadata, corrected, typed and subtypes; write CSV."""
    wrangling.register_views(read_metadata(spark, args.metadata))
    with VersionedFolder(spark, args.output_dir).publish() as folder:
        write_csv(spark.sql(args.statement), f"{folder}/result")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries on a data folder, and write its result as Parquet."""
    result = queries.get_query_registry()[args.name](spark, args.data_dir)
    with VersionedFolder(spark, args.output_dir).publish() as folder:
        result.write.parquet(f"{folder}/result")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery into the stored sample and count tables, which start from loaded ones."""
    delivery = _resolve_delivery(spark, args)
    samples = SampleStore(spark, f"{args.output_dir}/samples")
    samples.initialize(read_table(spark, args.loaded_dir, "sample_metadata"))
    samples.merge(delivery.metadata)
    counts = CountStore(spark, f"{args.output_dir}/counts")
    counts.initialize(read_table(spark, args.loaded_dir, "kmer_counts"))
    counts.merge(delivery.matrices.lines, read_table(spark, args.loaded_dir, "kmers"))
    if args.compact:
        counts.compact()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current while files arrive in the data folder."""
    if args.table in _STREAMING_JOBS:
        job, source = _STREAMING_JOBS[args.table]
        live = job(stream_table(spark, args.data_dir, source), args.output_dir)
    elif args.model_dir:
        arriving = filter_cohort(
            stream_table(spark, args.data_dir, "kmer_counts"), rules.TEST
        )
        bundle = ModelBundle.load(spark, args.model_dir)
        live = jobs.score_samples(arriving, bundle, args.output_dir)
    else:
        raise InputError("live predictions need --model-dir")
    if args.every:
        live.start(processingTime=args.every).awaitTermination()
    else:
        live.catch_up()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; `job` is the function that runs the chosen one."""
    root = argparse.ArgumentParser(prog="straintrace")
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        sub.add_argument("--output-dir", required=True, help="folder to publish to")
        sub.set_defaults(job=job)
        return sub

    delivered = argparse.ArgumentParser(add_help=False)
    delivered.add_argument(
        "--data-dir", help="folder of Parquet tables, instead of the four below"
    )
    for name in _FILE_OPTIONS:
        delivered.add_argument(
            f"--{name.replace('_', '-')}", help="text file, folder or glob"
        )

    loaded = argparse.ArgumentParser(add_help=False)
    loaded.add_argument("--data-dir", required=True, help="folder of Parquet tables")

    described = argparse.ArgumentParser(add_help=False)
    described.add_argument("--metadata", required=True, help="CSV, or a .parquet table")

    configured = argparse.ArgumentParser(add_help=False)
    configured.add_argument(
        "--config", help="JSON file that overrides fields of TrainingConfig"
    )

    modelled = argparse.ArgumentParser(add_help=False, parents=[configured])
    modelled.add_argument(
        "--targets",
        nargs="+",
        type=str.lower,
        choices=rules.TEXT_FIELDS,
        default=rules.TARGETS,
    )

    subjects_help = "sequence collection: FASTA, or a .parquet table"
    gapped_help = (
        "align locally, with identity, e-value and bit score, instead of exactly"
    )
    sub = command(workflow, delivered, modelled)
    sub.add_argument("--subjects", required=True, help=subjects_help)
    sub.add_argument("--gapped", action="store_true", help=gapped_help)

    command(clean, delivered).add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="also publish all further columns",
    )
    command(clean_tables, loaded)

    models_help = "folder for one model per target"
    command(train, delivered, modelled).add_argument(
        "--model-dir", required=True, help=models_help
    )
    sub = command(train_columns, delivered, configured)
    sub.add_argument(
        "--columns", nargs="+", required=True, help="header names, exactly as written"
    )
    sub.add_argument("--model-dir", required=True, help=models_help)

    sub = command(release, loaded, configured)
    sub.add_argument("--model-dir", required=True, help=models_help)
    sub.add_argument(
        "--target", type=str.lower, choices=rules.TEXT_FIELDS, default="region"
    )

    sub = command(predict)
    sub.add_argument("--model-dir", required=True, help="one target's model folder")
    sub.add_argument(
        "--counts", required=True, help="TSV matrices, or a .parquet count table"
    )
    sub.add_argument(
        "--metadata", help="CSV that describes the matrices' samples, for comparison"
    )
    sub.add_argument(
        "--target", type=str.lower, choices=rules.TEXT_FIELDS, default="region"
    )

    sub = command(annotate)
    sub.add_argument("--top-kmers", required=True, help="CSV with kmer and importance")
    sub.add_argument(
        "--run-column", default="target_name", help="column that names the model"
    )
    source = sub.add_mutually_exclusive_group()
    source.add_argument("--subjects", help=subjects_help)
    source.add_argument(
        "--hits", help="twelve-field tabular output of an outside aligner"
    )
    sub.add_argument("--gapped", action="store_true", help=gapped_help)

    command(wrangle, described)
    command(diversity, described)
    command(sql, described).add_argument("statement")
    command(query, loaded).add_argument(
        "name",
        choices=queries.get_query_registry(),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    sub = command(merge, delivered)
    sub.add_argument(
        "--loaded-dir",
        required=True,
        help="folder with sample_metadata, kmer_counts and kmers",
    )
    sub.add_argument(
        "--compact", action="store_true", help="then store the counts as one version"
    )

    sub = command(stream, loaded)
    sub.add_argument("table", choices=[*_STREAMING_JOBS, "predictions"])
    sub.add_argument("--model-dir", help="one target's model folder, for predictions")
    sub.add_argument("--every", help="run on at this interval, such as '5 minutes'")
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Unusable input ends it with a message and exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("straintrace").setLevel(logging.INFO)
    try:
        args.job(create_job_session(f"straintrace {args.job.__name__}"), args)
    except (InputError, SizeLimitError) as error:
        print(f"straintrace: {error}", file=sys.stderr)
        return 1
    return 0


def _resolve_delivery(spark: SparkSession, args: Arguments) -> Delivery:
    locations = [getattr(args, name) for name in _FILE_OPTIONS]
    if args.data_dir and not any(locations):
        return LandingTableSource(spark, args.data_dir)
    if all(locations) and not args.data_dir:
        return TextFileSource(spark, *locations)
    raise InputError(
        "give either --data-dir, or the metadata and the counts of both cohorts"
    )


def _load_cohorts(
    spark: SparkSession, data_dir: str, targets: Sequence[str]
) -> Cohorts:
    metadata, counts, catalogue = (
        read_table(spark, data_dir, name)
        for name in ("sample_metadata", "kmer_counts", "kmers")
    )
    return Cohorts(
        cleaning.Cleaning(metadata, counts).clean, counts, targets, catalogue=catalogue
    )


def _load_training_config(
    spark: SparkSession, args: Arguments
) -> training.TrainingConfig:
    if args.config is None:
        return training.DEFAULT_CONFIG
    overrides = files.read_text(spark, files.require_path(spark, args.config))
    return training.TrainingConfig.from_json(overrides)
