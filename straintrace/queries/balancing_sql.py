"""DuckDB reference SQL for the deterministic class balancing queries."""

from straintrace.queries.inputs_sql import (
    CLEAN_CTES,
    LABELLED_MATRIX_CTES,
    VECTOR_CTES,
    melt_sql,
)
from straintrace.rules import TARGETS

CLASS_PROPORTIONS = f"""
WITH {CLEAN_CTES}
SELECT cohort, field_name AS target_name, field_value AS class_label, count(*) AS n,
       n / sum(n) OVER (PARTITION BY cohort, field_name) AS share
FROM {melt_sql("clean", TARGETS)} GROUP BY 1, 2, 3
"""

BALANCE_METRICS = f"""
WITH {LABELLED_MATRIX_CTES},
samples AS (
    SELECT 'before' AS stage, region, country FROM clean WHERE cohort = 'train'
    UNION ALL SELECT 'selected', region, country FROM trained
),
counted AS (SELECT field_name, stage, count(*) AS n FROM {melt_sql("samples", TARGETS)}
            GROUP BY field_name, stage, field_value),
classes AS (
    SELECT *, n / sum(n) OVER (PARTITION BY field_name, stage) AS p
    FROM (
        FROM counted UNION ALL
        SELECT field_name, 'after', max(n) OVER (PARTITION BY field_name)
        FROM counted WHERE stage = 'selected'
    )
),
metrics AS (
    SELECT field_name AS target_name, stage, [
        1 - sum(p * p),
        -sum(p * ln(p + 1e-12)) / nullif(ln(count(*)), 0),
        if(count(*) = 1, 0, max(n) / min(n))
    ] AS numbers
    FROM classes GROUP BY 1, 2
)
SELECT target_name, stage, unnest(['Gini', 'Shannon Normalized', 'Imbalance Ratio']) AS metric,
       unnest(numbers) AS metric_value
FROM metrics
"""

CLASS_WEIGHTS = f"""
WITH {CLEAN_CTES}
SELECT field_name AS target_name, accession, field_value AS class_label,
       count(*) OVER (PARTITION BY field_name, field_value) AS class_size,
       class_size / count(*) OVER target AS class_share,
       count(*) OVER target / (count(DISTINCT field_value) OVER target * class_size) AS weight
FROM {melt_sql("clean", TARGETS)} WHERE cohort = 'train' WINDOW target AS (PARTITION BY field_name)
"""

CHOOSE_BALANCING = f"""
WITH sizes AS (
    SELECT target_name, n, max(n) OVER (PARTITION BY target_name) AS largest
    FROM ({CLASS_PROPORTIONS}) WHERE cohort = 'train'
),
targets AS (
    SELECT target_name, count(*) AS k, min(n) AS smallest, max(n) AS largest,
           bool_and(n >= 6 OR n = largest) AS growable
    FROM sizes GROUP BY 1
)
SELECT target_name, strategy, k > 1 AND (growable OR strategy <> 'smote') AS feasible,
       CASE WHEN feasible THEN k * if(strategy = 'undersample', smallest, largest) END AS n_rows,
       CASE WHEN feasible THEN 1 - 1 / k - ln(1 / k + 1e-12) / ln(k) END AS score,
       feasible AND strategy = if(growable, 'smote', 'oversample') AS chosen
FROM (SELECT *, unnest(['smote', 'oversample', 'undersample']) AS strategy FROM targets)
"""

CLASS_NEIGHBOURS = f"""
WITH {VECTOR_CTES},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS size FROM vectors WHERE cohort = 'train'
),
distances AS (
    SELECT a.sample_id, region, b.sample_id AS neighbour_id,
           list_distance(a.features, b.features) AS distance
    FROM sized a JOIN sized b USING (region)
    WHERE a.sample_id <> b.sample_id AND a.size < (SELECT max(size) FROM sized)
)
SELECT sample_id,
       (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id))::INT
           AS neighbour_rank,
       region, neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5
"""

ISOLATED_SAMPLES = f"""
WITH {VECTOR_CTES},
own AS (
    SELECT a.sample_id, region,
           list_avg(min(list_distance(a.features, b.features), 5)) AS mean_distance
    FROM vectors a JOIN vectors b USING (cohort, region)
    WHERE cohort = 'train' AND a.sample_id <> b.sample_id GROUP BY 1, 2
)
SELECT *, mean_distance / nullif(avg(mean_distance) OVER (PARTITION BY region), 0) AS isolation
FROM own
"""
