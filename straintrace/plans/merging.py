"""Merge incoming data into the stored sample and count tables.

Each merge is a single atomic commit that includes its ledger and reports. An interrupted merge
leaves the table unchanged and can safely be rerun.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from straintrace.execution import checkpointed, local_table, run_concurrently
from straintrace.operators.counts import explode_profiles, sample_profiles
from straintrace.operators.identity import SAMPLE_KEY
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import first_per_group
from straintrace.rules import DESCRIPTION_FIELDS
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.metadata_csv import MetadataFiles
from straintrace.sources.store import StoredTable, VersionedFolder, write_tables

logger = logging.getLogger(__name__)


class SampleStore:
    """Insert-only metadata table that keeps the first record per cohort and exact accession."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, ["cohort", "accession"])

    def initialize(self, metadata: DataFrame) -> None:
        """Create the table from loaded metadata if it does not exist."""
        if not self.table.exists():
            initial_rows = metadata.withColumn("source_file", lit(None).cast("string"))
            self.table.replace(self._first_descriptions(initial_rows, "row_no"))

    def merge(self, incoming: MetadataFiles) -> None:
        """Insert new samples, attaching `report` and `rejected_lines` to the commit."""
        rows = incoming.rows.withColumnRenamed("file_name", "source_file")
        deduplicated = self._first_descriptions(rows, "source_file", "line_no")
        existing = self.table.rows_for(rows.select(self.table.keys))
        new_rows = checkpointed(
            deduplicated.join(existing, self.table.keys, "left_anti")
        )
        n_incoming, n_inserted = run_concurrently(
            self.table.spark, rows.count, new_rows.count
        )
        merge_counts = (n_inserted, n_incoming - n_inserted)
        report = local_table(
            self.table.spark, [merge_counts], "n_inserted bigint, n_ignored bigint"
        )
        self.table.upsert(
            new_rows, {"report": report, "rejected_lines": incoming.rejected}
        )
        logger.info("inserted %d delivered rows and ignored %d", *merge_counts)

    def _first_descriptions(self, df: DataFrame, *order_cols: str) -> DataFrame:
        deduplicated = first_per_group(
            df.dropna(subset="accession"), self.table.keys, struct(*order_cols)
        )
        return deduplicated.select(*self.table.keys, *DESCRIPTION_FIELDS, "source_file")


class CountStore:
    """Table of positive counts `n` per sample and k-mer, with `delivered_n` from merged files.

    Counts are additive, so merges are append-only and never read the stored cells.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def initialize(self, counts: DataFrame) -> None:
        """Create the table from loaded counts if it does not exist."""
        if self.folder.latest() is None:
            cells = _cluster_cells_by_sample(counts.filter(col("n") > 0))
            self._commit(
                full=True,
                cells=cells.withColumn("delivered_n", lit(0).cast("long")),
                merged_files=local_table(self.spark, [], "file_name string"),
            )

    def merge(self, lines: DataFrame, catalogue: DataFrame) -> None:
        """Append counts from matrix files whose names are not in the `merged_files` ledger.

        Cells for k-mers missing from the catalogue are written to the `unknown_kmers` attachment,
        and malformed lines to `rejected_lines`.
        """
        merged_files = self.read_attachment("merged_files")
        incoming_files = lines.filter(col("line_no") == 1).select("file_name")
        new_files = checkpointed(
            incoming_files.join(merged_files, "file_name", "left_anti")
        )
        if new_files.isEmpty():
            logger.info("every offered file has been merged before")
            return

        matrices = MatrixFiles(
            lookup_join(lines, merged_files, ["file_name"], "left_anti")
        )
        cells = matrices.identified_cells(catalogue)
        is_unknown = col("kmer_id").isNull()
        self._commit(
            full=False,
            cells=_cluster_cells_by_sample(cells.filter(~is_unknown)).withColumn(
                "delivered_n", col("n")
            ),
            merged_files=merged_files.unionByName(new_files),
            unknown_kmers=cells.filter(is_unknown).drop("kmer_id"),
            rejected_lines=matrices.rejected(),
        )

    def compact(self) -> None:
        """Write the aggregated counts as a full snapshot, so earlier versions can be removed."""
        merged_files = self.read_attachment("merged_files")
        self._commit(full=True, cells=self.read(), merged_files=merged_files)

    def read(self) -> DataFrame:
        """Return the current counts per sample and k-mer, summed across versions."""
        return (
            self._stored_rows()
            .groupBy(*SAMPLE_KEY, "kmer_id")
            .agg(F.sum("n").alias("n"), F.sum("delivered_n").alias("delivered_n"))
        )

    def read_attachment(self, name: str) -> DataFrame:
        """Read a table that was committed with the current version."""
        return self.spark.read.parquet(f"{self.folder.current_path()}/{name}")

    def sample_totals(self) -> DataFrame:
        """Return the number of distinct k-mers, total count and delivered count per sample.

        Cells are unique within a version, so only samples spanning versions need re-aggregation.
        """
        rows = self._stored_rows()
        key_hash = xxhash64(*SAMPLE_KEY).alias("key")
        totals = checkpointed(
            rows.groupBy(*SAMPLE_KEY).agg(
                count("*").alias("n_kmers"),
                F.sum("n").alias("total_n"),
                F.sum("delivered_n").alias("delivered_n"),
                (F.min("version") < F.max("version")).alias("in_several"),
            )
        )
        multi_version_keys = totals.filter("in_several").select(key_hash)
        merged = sample_profiles(
            lookup_join(
                rows.select("*", key_hash), multi_version_keys, ["key"], "left_semi"
            )
        )
        return (
            totals.unionByName(
                merged.select(*SAMPLE_KEY, "n_kmers"), allowMissingColumns=True
            )
            .groupBy(*SAMPLE_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("n_kmers", "total_n", "delivered_n")
                )
            )
        )

    def _stored_rows(self) -> DataFrame:
        """Union the unaggregated cells of each `version` from the latest full snapshot onwards."""
        version_dfs = []
        for version in self.folder.history():
            cells = self.spark.read.parquet(f"{version.path}/cells")
            version_dfs.append(cells.withColumn("version", lit(version.number)))
            if version.notes["full"]:
                break
        return reduce(DataFrame.unionByName, version_dfs)

    def _commit(self, full: bool, **tables: DataFrame) -> None:
        with self.folder.publish(full=full) as path:
            write_tables(self.spark, tables, path)


def _cluster_cells_by_sample(counts: DataFrame) -> DataFrame:
    """Cluster positive cells by sample, so each sample id is encoded only once per file."""
    return explode_profiles(sample_profiles(counts), *SAMPLE_KEY).drop("abundance")
