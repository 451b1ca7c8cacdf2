"""Versioned outputs with atomic commits.

Jobs never overwrite data. Each writes the next numbered directory and adds a commit marker last,
and readers use the latest committed version. An interrupted job therefore leaves the previous
version current. Nothing is ever deleted: cleanup is left to the storage's retention policy.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from straintrace.errors import InputError
from straintrace.execution import checkpointed, map_concurrently
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import first_per_group
from straintrace.sources import files

logger = logging.getLogger(__name__)

N_PARTS = 4096

_PART = "_part"
_VERSION_NAME = re.compile(r"v(\d{6,})")
_NOTES = "_NOTES.json"
_FINISHED = "_FINISHED"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as Parquet to `<output_dir>/<name>`."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{output_dir}/{name}"), tables
    )


@dataclass(frozen=True)
class Version:
    """A committed output version, with its commit metadata in `notes`."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A single-writer output directory whose latest committed version is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._highest_seen = 0

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_no in range(self._highest(), 0, -1):
            path = self._path(version_no)
            if files.exists(self.spark, f"{path}/{_FINISHED}"):
                notes = json.loads(files.read_text(self.spark, f"{path}/{_NOTES}"))
                yield Version(version_no, path, notes)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.history(), None)

    def current_path(self) -> str:
        """Return the current version's path, or raise `InputError` if no version is committed."""
        version = self.latest()
        if version is None:
            raise InputError(f"no finished output in {self.root}")
        return version.path

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an exception."""
        path = self._path(self._highest() + 1)
        files.create_text(self.spark, f"{path}/{_NOTES}", json.dumps(notes))
        yield path
        files.create_text(self.spark, f"{path}/{_FINISHED}", "")
        logger.info("published %s", path)

    def _highest(self) -> int:
        """Return the highest version number, committed or not. Lists the root once, then probes forward."""
        if not (
            self._highest_seen
            and files.exists(self.spark, self._path(self._highest_seen))
        ):
            matches = map(
                _VERSION_NAME.fullmatch, files.list_child_names(self.spark, self.root)
            )
            self._highest_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        version_no = self._highest_seen
        while files.exists(self.spark, self._path(version_no + 1)):
            version_no += 1
        self._highest_seen = version_no
        return version_no

    def _path(self, version_no: int) -> str:
        return f"{self.root}/v{version_no:06d}"


class StoredTable:
    """A merge-on-read Parquet table with one row per non-null key, stored in a `VersionedFolder`.

    An upsert writes only the changed rows, as a delta layer. After `max_changes` delta layers, the
    next upsert compacts those of comparable size, so a large table is rewritten only once its
    deltas approach its own size. Files are sorted by a hash of the lookup keys `found_by`, so
    `rows_for` can use Parquet statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.keys = list(keys)
        self.found_by = list(lookup_keys or keys)
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._overlay([layer.drop(_PART) for layer in self._layers().values()])

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match any row of `lookup_df` on the `found_by` keys."""
        distinct_keys = checkpointed(lookup_df.select(self.found_by).distinct())
        buckets = distinct_keys.agg(collect_set(self._part())).first()[0]
        bucket_filter = f"{_PART} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        layers = [
            layer.filter(bucket_filter).drop(_PART) for layer in self._layers().values()
        ]
        matched = lookup_join(
            _union_with_layer_age(layers), distinct_keys, self.found_by, "left_semi"
        )
        if len(layers) > 1:
            matched = first_per_group(matched, self.keys, "_age")
        return matched.select(*layers[-1].columns)

    def read_attachment(self, name: str) -> DataFrame:
        """Read an auxiliary table committed with the current version."""
        return self.spark.read.parquet(f"{self.folder.current_path()}/{name}")

    def replace(
        self,
        rows: DataFrame,
        attachments: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Replace the table's contents with `rows`, including `attachments` and `notes` in the commit."""
        self._commit(rows, attachments or {}, [], **notes)

    def upsert(
        self,
        rows: DataFrame,
        attachments: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Insert `rows`, replacing existing rows with the same keys. Keys must be unique in `rows`."""
        layers = self._layers() if self.exists() else {}
        if len(layers) > self.max_changes:
            to_compact = [checkpointed(rows)]
            n_compacted_rows = to_compact[0].count()
            for name in list(layers):
                n_rows = layers[name].count()
                if len(layers) <= self.max_changes and n_rows > 2 * n_compacted_rows:
                    break
                to_compact.append(layers.pop(name).drop(_PART))
                n_compacted_rows += n_rows
            rows = self._overlay(to_compact)
        self._commit(rows, attachments or {}, list(layers), **notes)

    def _commit(
        self,
        rows: DataFrame,
        attachments: Mapping[str, DataFrame],
        under: list[str],
        **notes: Any,
    ) -> None:
        tables = {
            "rows": rows.withColumn(_PART, self._part()).sortWithinPartitions(_PART)
        }
        tables |= attachments
        notes |= {
            "schema": tables["rows"].schema.jsonValue(),
            "under": under,
            "full": not under,
        }
        with self.folder.publish(**notes) as path:
            write_tables(self.spark, tables, path)

    def _part(self) -> Column:
        return pmod(F.hash(*self.found_by or [lit(0)]), lit(N_PARTS))

    def _layers(self) -> dict[str, DataFrame]:
        """Return the layers of the current snapshot, keyed by version name, newest first."""
        latest = self.folder.latest()
        if latest is None:
            raise InputError(f"no stored table in {self.folder.root}")
        reader = self.spark.read.schema(StructType.fromJson(latest.notes["schema"]))
        version_names = [latest.path.rpartition("/")[2], *latest.notes["under"]]
        return {
            name: reader.parquet(f"{self.folder.root}/{name}/rows")
            for name in version_names
        }

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        *deltas, base = layers
        if not deltas:
            return base
        latest_changes = deltas[0]
        if len(deltas) > 1:
            latest_changes = checkpointed(
                first_per_group(_union_with_layer_age(deltas), self.keys, "_age")
            )
        unchanged = lookup_join(
            base, latest_changes.select(self.keys), self.keys, "left_anti"
        )
        return latest_changes.select(*base.columns).unionByName(unchanged)


def _union_with_layer_age(layers: Sequence[DataFrame]) -> DataFrame:
    layers_with_age = (
        layer.withColumn("_age", lit(age)) for age, layer in enumerate(layers)
    )
    return reduce(DataFrame.unionByName, layers_with_age)
