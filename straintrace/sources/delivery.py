"""Input sources for laboratory data: metadata CSV files and count matrices for both cohorts."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from straintrace.rules import TEST, TRAIN
from straintrace.sources import files
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.lines import read_lines
from straintrace.sources.metadata_csv import MetadataFiles, parse_metadata
from straintrace.sources.tables import read_table, get_table_path

Kind = Literal["metadata", "matrix"]


class Delivery(ABC):
    """Base class for input sources. Nothing is read until `metadata` or `matrices` is accessed."""

    spark: SparkSession

    @cached_property
    def metadata(self) -> MetadataFiles:
        """The parsed metadata files."""
        return parse_metadata(self._lines("metadata"))

    @cached_property
    def matrices(self) -> MatrixFiles:
        """The count matrices."""
        return MatrixFiles(self._lines("matrix"))

    @abstractmethod
    def locations(self, kind: Kind) -> list[str]:
        """Return the input paths for the given kind of file."""

    @abstractmethod
    def _lines(self, kind: Kind) -> DataFrame:
        """Read the given kind of file as numbered lines tagged with their cohort."""


@dataclass
class TextFileSource(Delivery):
    """Input source backed by text files. Each path can be a file, a directory or a glob."""

    spark: SparkSession
    train_metadata: str
    test_metadata: str
    train_counts: str
    test_counts: str

    def __post_init__(self) -> None:
        for location in self.locations("metadata") + self.locations("matrix"):
            files.require_path(self.spark, location)

    def locations(self, kind: Kind) -> list[str]:
        if kind == "metadata":
            return [self.train_metadata, self.test_metadata]
        return [self.train_counts, self.test_counts]

    def _lines(self, kind: Kind) -> DataFrame:
        train_df, test_df = (
            read_lines(self.spark, location, cohort)
            for cohort, location in zip(
                (TRAIN, TEST), self.locations(kind), strict=True
            )
        )
        return train_df.unionByName(test_df)


@dataclass
class LandingTableSource(Delivery):
    """Input source backed by the two landing tables in `data_dir`, with one row per file line."""

    spark: SparkSession
    data_dir: str

    def locations(self, kind: Kind) -> list[str]:
        return [get_table_path(self.data_dir, f"{kind}_lines")]

    def _lines(self, kind: Kind) -> DataFrame:
        return read_table(self.spark, self.data_dir, f"{kind}_lines")
