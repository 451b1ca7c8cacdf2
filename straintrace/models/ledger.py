"""A persistent cache of completed fits that avoids retraining, even after a job restart.

The cache key covers everything that determines the trees: a digest of the training rows and the
parameters passed to MLlib. Changed data or settings therefore never hit a stale entry, and one
folder can serve any number of non-concurrent runs. An entry is visible only once fully written.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from straintrace.execution import local_table
from straintrace.models.blocks import TreeBlock
from straintrace.models.mllib import ForestModel
from straintrace.models.sparse_forest import SparseForest
from straintrace.sources.store import VersionedFolder

_USAGE_SCHEMA = (
    "rows_digest string, first_tree int, n_trees int, max_depth int, max_features string, "
    "min_samples_leaf int, max_bins int, seed bigint, bootstrap boolean, fit_seconds double, "
    "reused boolean"
)


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its training time in `seconds`, and the `folder` it is saved in, if any."""

    model: ForestModel | SparseForest
    seconds: float
    folder: str | None = None


class FitLedger:
    """A cache of fitted models stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._uses: list[tuple] = []
        self._locks: dict[str, Lock] = {}

    def fit(
        self, rows_digest: str, block: TreeBlock, fit_fn: Callable[[], FitResult]
    ) -> FitResult:
        """Return the cached fit of `block` on these rows; on a miss, run `fit_fn` and cache it."""
        key = {"rows_digest": rows_digest, **asdict(block), "spark": self.spark.version}
        key_hash = hashlib.sha256(json.dumps(key, sort_keys=True).encode()).hexdigest()[
            :32
        ]
        entry = VersionedFolder(self.spark, f"{self.root}/{key_hash}")
        # Two splits of a tiny dataset may have identical rows and request the same key concurrently.
        with self._locks.setdefault(key_hash, Lock()):
            if cached := entry.latest():
                folder = f"{cached.path}/model"
                fit = FitResult(
                    ForestModel.load(folder), cached.notes["seconds"], folder
                )
            else:
                fit = fit_fn()
                with entry.publish(**key, seconds=fit.seconds) as path:
                    fit = replace(fit, folder=f"{path}/model")
                    fit.model.save(fit.folder)
        self._uses.append(
            (rows_digest, *astuple(block), fit.seconds, cached is not None)
        )
        return fit

    def uses(self) -> DataFrame:
        """Return each fit requested from this instance, with its fit time and `reused` flag."""
        return local_table(self.spark, sorted(self._uses), _USAGE_SCHEMA)
