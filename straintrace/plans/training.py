"""Training job: per target, select k-mers, balance classes, then tune, save and evaluate a forest.

Every fit is recorded in a ledger in the target's model folder. When the job is rerun, after an
interruption or with more candidates, it fits only the trees missing from the ledger.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from straintrace.errors import InputError
from straintrace.execution import checkpointed, map_concurrently, run_concurrently
from straintrace.models import tuning
from straintrace.models.bundle import ModelBundle
from straintrace.models.forest import ForestSettings
from straintrace.models.ledger import FitLedger
from straintrace.models.out_of_bag import fit_by_source, fit_with_oob, oob_accuracy
from straintrace.models.splits import SplitChoice, choose_split
from straintrace.operators import importance
from straintrace.operators.balancing import BalancedDataset, Balancer
from straintrace.operators.diversity import balance_metrics
from straintrace.operators.sampling import HOLDOUT_PCTS, N_FOLDS
from straintrace.operators.trials import setting_effects
from straintrace.plans.features import RANKING_FOREST, Cohorts, label_counts
from straintrace.plans.reporting import write_balance, write_evaluation
from straintrace.sources.reports import write_reports
from straintrace.sources.store import VersionedFolder, save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training run.

    `forest` is used to compare hold-out sizes. Hyperparameter candidates override `search_forest`,
    whose `max_rows` is low because the search runs fifty trials; the best candidate is refitted
    with `forest.max_rows`. Reported fold scores come from the best candidate's trials, unless
    `revalidate_winner` reruns cross-validation at the refit size. `share_depths` and `share_folds`
    configure the search's `Sharing`; disable them to fit separate trees for each depth and fold.

    By default folds and bootstraps are sampled after balancing, so leakage inflates their scores:
    a row may be scored by trees trained on its source samples or duplicates. `balance_within_folds`
    balances after splitting instead. If the best candidate has at most `max_trees_by_source` trees,
    each sample is bootstrapped together with its copies. This costs one fit per tree, but the trees
    of a small forest would otherwise be too similar; raise the limit to get a leakage-free
    out-of-bag score for a large forest too.

    Disabling `exact_neighbours` or `exact_correlations` switches to approximate searches, which
    miss a few matches but are not quadratic in the class size or vocabulary size.
    """

    ranking_forest: ForestSettings = RANKING_FOREST
    max_cumulative: float = importance.MAX_CUMULATIVE
    max_selected: int = importance.MAX_SELECTED
    forest: ForestSettings = ForestSettings()
    search_forest: ForestSettings = ForestSettings(max_rows=500)
    holdout_pcts: Sequence[int] = HOLDOUT_PCTS
    search_grid: Mapping[str, Sequence] = field(
        default_factory=lambda: tuning.SEARCH_GRID
    )
    n_candidates: int = tuning.N_CANDIDATES
    n_folds: int = N_FOLDS
    share_depths: bool = True
    share_folds: bool = True
    revalidate_winner: bool = False
    balance_within_folds: bool = False
    max_trees_by_source: int = 25
    exact_neighbours: bool = True
    exact_correlations: bool = True
    top_n: int = importance.TOP_N

    @classmethod
    def from_json(cls, text: str) -> "TrainingConfig":
        """Apply JSON overrides, such as `{"forest": {"seed": 7}}`, to the default config."""
        try:
            overrides = json.loads(text)
            for name in ("ranking_forest", "forest", "search_forest"):
                overrides[name] = replace(getattr(cls, name), **overrides.get(name, {}))
            return cls(**overrides)
        except (TypeError, ValueError) as error:
            raise InputError(f"unusable training configuration: {error}") from error

    def draws_by_source(self, best_settings: ForestSettings) -> bool:
        """Return whether the refit bootstraps real samples rather than balanced rows."""
        return best_settings.n_estimators <= self.max_trees_by_source


DEFAULT_CONFIG = TrainingConfig()


def select_kmers(
    cohorts: Cohorts,
    config: TrainingConfig,
    target: str,
    ledger: FitLedger | None = None,
) -> DataFrame:
    """Rank the non-constant, uncorrelated k-mers for `target` and add a `selected` flag."""
    ranking = cohorts.rank_kmers(
        cohorts.pruned_space, target, config.ranking_forest, ledger
    )
    is_selected = importance.is_selected(config.max_cumulative, config.max_selected)
    return checkpointed(ranking.withColumn("selected", is_selected))


def publish_selection(
    cohorts: Cohorts, output_dir: str, config: TrainingConfig
) -> DataFrame:
    """Publish the filter report and each target's k-mer ranking; return the combined rankings."""
    spark, cohorts = cohorts.counts.sparkSession, configure_cohorts(cohorts, config)
    filter_report = cohorts.filter_report()
    rankings = map_concurrently(
        spark, partial(select_kmers, cohorts, config), cohorts.targets
    )
    reports = {
        f"{target}/kmer_ranking": ranking.orderBy("top_rank")
        for target, ranking in zip(cohorts.targets, rankings, strict=True)
    }
    with VersionedFolder(spark, output_dir).publish() as folder:
        write_reports(spark, {"kmer_filters": filter_report, **reports}, folder)
    return reduce(DataFrame.unionByName, rankings)


def train_models(
    cohorts: Cohorts, output_dir: str, model_dir: str, config: TrainingConfig
) -> DataFrame:
    """Train all targets concurrently, writing to per-target subfolders; return test predictions."""
    spark, cohorts = cohorts.counts.sparkSession, configure_cohorts(cohorts, config)
    prepare_cohorts(cohorts)

    def train(target: str) -> DataFrame:
        with VersionedFolder(spark, f"{output_dir}/{target}").publish() as folder:
            return train_target(
                cohorts, target, folder, f"{model_dir}/{target}", config
            ).test

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, train, cohorts.targets)
    )


def configure_cohorts(cohorts: Cohorts, config: TrainingConfig) -> Cohorts:
    """Return a copy of `cohorts` with the correlation pruning mode from `config`."""
    return replace(cohorts, exact_correlations=config.exact_correlations)


def prepare_cohorts(cohorts: Cohorts) -> None:
    """Precompute the data shared by all targets, failing before any fit if a cohort is empty."""
    run_concurrently(
        cohorts.counts.sparkSession,
        lambda: cohorts.pruned_space,
        lambda: cohorts.test_profiles,
    )


def train_target(
    cohorts: Cohorts, target: str, folder: str, model_dir: str, config: TrainingConfig
) -> "Outcome":
    """Train one target, writing its reports to `folder` and its model bundle to `model_dir`."""
    spark = cohorts.counts.sparkSession
    ledger = FitLedger(spark, f"{model_dir}/fits")
    model = TunedModel.fit(cohorts, target, config, ledger)
    validation, test, *_ = run_concurrently(
        spark,
        lambda: model.evaluate(model.predict_validation(), f"{folder}/validation"),
        lambda: model.evaluate(
            cohorts.predict_test(model.bundle, target), f"{folder}/test"
        ),
        lambda: model.report_kmers(folder, config.top_n),
        lambda: model.report_tuning(folder, ledger),
        lambda: model.report_balance(folder),
        lambda: model.save(model_dir, config),
    )
    return Outcome(model.split, validation, test)


@dataclass(frozen=True)
class Outcome:
    """The chosen train/validation split and the final model's predictions."""

    split: SplitChoice
    validation: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class TunedModel:
    """The final model for one target, with the intermediate results of each training step."""

    cohorts: Cohorts
    target: str
    ranking: DataFrame
    split: SplitChoice
    search: tuning.Search
    bundle: ModelBundle
    oob_votes: DataFrame
    folds: DataFrame

    @classmethod
    def fit(
        cls, cohorts: Cohorts, target: str, config: TrainingConfig, ledger: FitLedger
    ) -> "TunedModel":
        """Select k-mers, choose a split, tune hyperparameters, and refit the best candidate."""
        name = cohorts.name_of(target)
        ranking = select_kmers(cohorts, config, target, ledger)
        space = cohorts.space(ranking.filter("selected"), "top_rank")
        if not len(space):
            raise InputError(
                f"no k-mer is selected for {name}: one holds nearly all importance"
            )
        logger.info("%s: selected %d k-mers", name, len(space))

        balancer = Balancer(
            seed=config.forest.seed, exact_neighbours=config.exact_neighbours
        )
        examples = cohorts.examples(space, target)
        split = choose_split(
            examples, config.forest, config.holdout_pcts, balancer, ledger
        )
        logger.info("%s: searching %d candidates", name, config.n_candidates)
        search, folds = _search_hyperparameters(
            split.training, config, balancer, ledger
        )

        best_settings = _restore_max_rows(search.best, config)
        logger.info("%s: refitting %s", name, best_settings)
        if config.draws_by_source(best_settings):
            forest, oob_votes = fit_by_source(
                checkpointed(split.balanced), best_settings, ledger
            )
        else:
            forest, oob_votes = fit_with_oob(
                split.training, best_settings, ledger, _is_real_sample()
            )
        bundle = ModelBundle(
            forest, space, cohorts.with_sequences(cohorts.matrix.scaler)
        )
        return cls(cohorts, target, ranking, split, search, bundle, oob_votes, folds)

    def predict_validation(self) -> DataFrame:
        """Return `sample_id, true_label, predicted_label` for the validation set."""
        predictions = self.bundle.forest.predict(self.split.validation)
        return predictions.withColumnRenamed("label", "true_label")

    def evaluate(self, predictions: DataFrame, folder: str) -> DataFrame:
        """Write evaluation reports and return `predictions` with a `target_name` column."""
        target_predictions = self._named(predictions)
        write_evaluation(target_predictions, folder)
        return target_predictions

    def report_kmers(self, folder: str, top_n: int) -> None:
        """Write the filter report, the full k-mer ranking, and the final model's top k-mers."""
        scores = self._named(self.bundle.importances().select("kmer_id", "importance"))
        top_kmers = self.cohorts.with_sequences(
            importance.top_kmers(scores, ["target_name"], top_n)
        )
        reports = {
            "kmer_filters": self.cohorts.filter_report(),
            "kmer_ranking": self.cohorts.with_sequences(self.ranking).orderBy(
                "top_rank"
            ),
            "top_kmers": save_table(top_kmers, f"{folder}/top_kmers_table").orderBy(
                "top_rank"
            ),
        }
        write_reports(self.ranking.sparkSession, reports, folder)

    def report_tuning(self, folder: str, ledger: FitLedger) -> None:
        """Write hold-out, balancing, hyperparameter and fold scores, plus a log of all fits."""
        reports = {
            "holdout_sizes": self.split.scores.coalesce(1),
            "balancing": self.split.strategies.coalesce(1),
            "setting_effects": setting_effects(self.search.candidates).drop("run_id"),
            "cross_validation": tuning.stability(self.folds),
            "fits": ledger.uses().coalesce(1),
        }
        write_reports(self.ranking.sparkSession, reports, folder)

    def report_balance(self, folder: str) -> None:
        """Write class balance metrics before filtering, after filtering, and after balancing."""
        balanced = self.split.training.recipes.withColumnRenamed("label", self.target)
        after = label_counts(balanced, [self.target]).withColumn("stage", lit("after"))
        before = self.cohorts.class_counts().filter(col("target_name") == self.target)
        metrics = balance_metrics(before.unionByName(after), ["stage"])
        write_balance(metrics, f"{folder}/balance", ["stage"])

    def save(self, model_dir: str, config: TrainingConfig) -> None:
        """Save the bundle with its scores, how each was computed, and the search results."""
        scores = {
            "oob_accuracy": oob_accuracy(self.oob_votes.filter(_is_real_sample())),
            **tuning.stability(self.folds).first().asDict(),
        }
        logger.info("%s: %s", self.cohorts.name_of(self.target), scores)
        summary = scores | _describe_scoring(config, self.bundle.forest.settings)
        self.bundle.save(model_dir, summary, {"search_results": self.search.results()})

    def _named(self, df: DataFrame) -> DataFrame:
        return checkpointed(df.select(self.cohorts.title(self.target), "*"))


def _search_hyperparameters(
    balanced: BalancedDataset,
    config: TrainingConfig,
    balancer: Balancer,
    ledger: FitLedger,
) -> tuple[tuning.Search, DataFrame]:
    """Run a random search and return it with the best candidate's fold scores for reporting."""
    dataset = balanced
    cv_kwargs = {"n_folds": config.n_folds, "ledger": ledger}
    if config.balance_within_folds:
        real_samples = balanced.built(balanced.recipes.filter(_is_real_sample()))
        dataset = checkpointed(real_samples)
        cv_kwargs = {**cv_kwargs, "balancer": balancer}
    candidates = tuning.draw_candidates(
        config.search_forest, config.search_grid, config.n_candidates
    )
    sharing = tuning.Sharing(config.share_depths, config.share_folds)
    search = tuning.random_search(dataset, candidates, sharing=sharing, **cv_kwargs)
    if config.revalidate_winner:
        return search, tuning.cross_validate(
            dataset, [_restore_max_rows(search.best, config)], **cv_kwargs
        )
    return search, search.trials.filter(col("candidate_no") == search.best_no)


def _restore_max_rows(
    settings: ForestSettings, config: TrainingConfig
) -> ForestSettings:
    return replace(settings, max_rows=config.forest.max_rows)


def _is_real_sample() -> Column:
    return col("sample_id") == col("source_id")


def _describe_scoring(
    config: TrainingConfig, best_settings: ForestSettings
) -> dict[str, str]:
    oob_note = (
        "or its copies"
        if config.draws_by_source(best_settings)
        else "(its copies flatter this)"
    )
    row_kind = "real" if config.balance_within_folds else "balanced"
    cv_settings = config.forest if config.revalidate_winner else config.search_forest
    return {
        "oob_accuracy scored": f"each real training sample, by trees that did not draw it {oob_note}",
        "mean_macro_f1 and std_macro_f1 scored": (
            f"{config.n_folds} folds of the {row_kind} training rows, "
            f"by trees fitted on at most {cv_settings.max_rows} rows"
        ),
    }
