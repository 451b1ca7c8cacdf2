"""Walk-forward validation: score each period with a forest trained only on earlier periods.

Shuffled folds leak data from the evaluated years into training, which cannot happen in production.
Walk-forward scores estimate performance on the next cohort and show whether more history helps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from straintrace.execution import collect_bounded, local_table, map_concurrently
from straintrace.models.fitting import TrainingSet, max_concurrent_fits, fit_forest
from straintrace.models.forest import ForestSettings
from straintrace.models.ledger import FitLedger
from straintrace.operators.evaluation import model_scores

# Each period needs its own forest, so reject high-cardinality columns such as daily dates.
MAX_PERIODS = 200

_TASKS_PER_PERIOD = 2
_SCORES_SCHEMA = (
    "n_earlier bigint, n_scored bigint, n_unseen bigint, accuracy double, macro_f1 double, "
    "weighted_f1 double"
)


def walk_forward_validate(
    examples: DataFrame,
    period_col: str,
    settings: ForestSettings,
    ledger: FitLedger | None = None,
) -> DataFrame:
    """Score each integer period in `period_col` except the first, which has no training data.

    `n_unseen` counts scored examples whose label appears in no earlier period; they count as
    misclassified. Examples with a null period are ignored. With a `ledger`, reruns refit only the
    periods whose training data has changed.
    """
    spark = examples.sparkSession
    period = col(period_col)
    period_rows = collect_bounded(
        examples.select(period).dropna().distinct(), MAX_PERIODS, "periods"
    )

    def score_period(test_period: int) -> tuple:
        training = TrainingSet.of(
            examples.filter(period < test_period).drop(period_col), settings
        )
        forest = fit_forest(training, settings, _TASKS_PER_PERIOD, ledger)
        test_df = examples.filter(period == test_period).withColumnRenamed(
            "label", "true_label"
        )
        n_unseen = test_df.filter(~col("true_label").isin(training.labels)).count()
        scores = model_scores(forest.predict(test_df), []).first()
        counts = training.n_examples, scores.n, n_unseen
        return (
            test_period,
            *counts,
            scores.accuracy,
            scores.macro_f1,
            scores.weighted_f1,
        )

    test_periods = sorted(row[0] for row in period_rows)[1:]
    scores = map_concurrently(
        spark, score_period, test_periods, max_concurrent_fits(spark)
    )
    return local_table(
        spark, scores, f"{examples.select(period).schema.toDDL()}, {_SCORES_SCHEMA}"
    )
