"""DuckDB reference SQL for the evaluation queries."""

_LABEL_CTES = """
answered AS (FROM logged_predictions WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL),
universe AS (
    SELECT DISTINCT run_id, target_name, unnest([true_label, predicted_label]) AS class_label
    FROM answered
),
tallies AS (
    SELECT run_id, target_name, class_label, count(*) FILTER (true_label = class_label) AS n_true,
           count(*) FILTER (predicted_label = class_label) AS n_predicted,
           count(*) FILTER (true_label = class_label AND predicted_label = class_label) AS n_correct
    FROM universe JOIN answered USING (run_id, target_name) GROUP BY 1, 2, 3
),
measures AS (
    SELECT *, if(n_correct = 0, 0, n_correct / n_predicted) AS p,
           if(n_correct = 0, 0, n_correct / n_true) AS r,
           if(n_correct = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM tallies
)"""

_CANDIDATE_CTES = """
summaries AS (
    SELECT run_id, candidate_no, count(*) AS n_folds,
           count(*) FILTER (isfinite(score)) = count(*) AS succeeded,
           if(succeeded, avg(score), NULL) AS mean_score,
           if(succeeded, stddev_pop(score) FILTER (isfinite(score)), NULL) AS std_score,
           avg(fit_seconds) FILTER (isfinite(fit_seconds)) AS mean_fit_seconds,
           stddev_pop(fit_seconds) FILTER (isfinite(fit_seconds)) AS std_fit_seconds,
           avg(score_seconds) FILTER (isfinite(score_seconds)) AS mean_score_seconds,
           stddev_pop(score_seconds) FILTER (isfinite(score_seconds)) AS std_score_seconds,
           min(fold_no) AS fold_no
    FROM (SELECT DISTINCT * FROM search_trials) GROUP BY 1, 2
),
candidates AS (
    SELECT *, (
        SELECT 1 + count(*) FROM summaries rival
        WHERE rival.run_id = own.run_id AND rival.succeeded
          AND (NOT own.succeeded OR rival.mean_score - own.mean_score > 1e-12)
    )::INT AS score_rank
    FROM summaries own
),
scored AS (
    FROM candidates JOIN (SELECT DISTINCT * FROM search_trials)
    USING (run_id, candidate_no, fold_no) WHERE succeeded
)"""

LABEL_UNIVERSE = f"WITH {_LABEL_CTES} SELECT * FROM tallies"

SCORES_AND_TOTALS = f"""
WITH {_LABEL_CTES}
SELECT run_id, target_name, sum(n_true)::BIGINT AS n, count(*) AS n_labels,
       sum(n_correct)::BIGINT AS n_correct, sum(n_correct) / n AS accuracy, avg(f1) AS macro_f1,
       sum(f1 * n_true) / n AS weighted_f1
FROM measures GROUP BY 1, 2
"""

MODEL_SCORES = f"SELECT * EXCLUDE (n_correct) FROM ({SCORES_AND_TOTALS})"

CLASSIFICATION_REPORT = f"""
WITH {_LABEL_CTES}
SELECT run_id, target_name, 'label' AS row_kind, class_label, p AS "precision", r AS recall, f1,
       n_true::DOUBLE AS support
FROM measures
UNION ALL
SELECT run_id, target_name, 'accuracy', NULL, accuracy, accuracy, accuracy, accuracy
FROM ({SCORES_AND_TOTALS})
UNION ALL
SELECT run_id, target_name, 'macro avg', NULL, avg(p), avg(r), avg(f1), sum(n_true)
FROM measures GROUP BY 1, 2
UNION ALL
SELECT run_id, target_name, 'weighted avg', NULL, weighted_avg(p, n_true), weighted_avg(r, n_true),
       weighted_avg(f1, n_true), sum(n_true)
FROM measures GROUP BY 1, 2
"""

CONFUSION_MATRIX = f"""
WITH {_LABEL_CTES},
grid AS (
    SELECT run_id, target_name, a.class_label AS true_label, b.class_label AS predicted_label
    FROM universe a JOIN universe b USING (run_id, target_name)
)
SELECT run_id, target_name, true_label, predicted_label, count(sample_id) AS n,
       round_even(n / nullif(sum(n) OVER true_row, 0) * 1000, 0) / 1000 AS share
FROM grid LEFT JOIN answered USING (run_id, target_name, true_label, predicted_label)
GROUP BY 1, 2, 3, 4 WINDOW true_row AS (PARTITION BY run_id, target_name, true_label)
"""

SEARCH_SUMMARY = (
    f"WITH {_CANDIDATE_CTES} SELECT * EXCLUDE (succeeded, fold_no) FROM candidates"
)

BEST_CANDIDATES = f"""
WITH {_CANDIDATE_CTES}
SELECT run_id, candidate_no, mean_score, count(*) OVER run AS n_tied,
       n_estimators, max_depth, max_features, min_samples_split, min_samples_leaf
FROM scored WHERE score_rank = 1 WINDOW run AS (PARTITION BY run_id)
QUALIFY candidate_no = min(candidate_no) OVER run
"""

HYPERPARAMETER_EFFECTS = f"""
WITH {_CANDIDATE_CTES},
settings AS (
    SELECT run_id, mean_score, unnest(['n_estimators', 'max_depth', 'max_features']) AS param_name,
           unnest([n_estimators::VARCHAR, max_depth::VARCHAR, max_features]) AS setting
    FROM scored
)
SELECT run_id, param_name, coalesce(setting, 'None') AS param_value, count(*) AS n_candidates,
       avg(mean_score) AS mean_score,
       max(max(mean_score)) OVER (PARTITION BY run_id) AS best_score
FROM settings GROUP BY 1, 2, 3
"""
