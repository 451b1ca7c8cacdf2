"""DuckDB reference SQL for the matrix queries, computed over the dense matrix."""

from straintrace.queries.inputs_sql import (
    CELL_CTES,
    LABELLED_MATRIX_CTES,
    UNLABELLED_MATRIX_CTES,
    VECTOR_CTES,
)

_PAIR_CTES = f"""{UNLABELLED_MATRIX_CTES},
scores AS (
    SELECT kmer_id, list((abundance - mean) / scale ORDER BY sample_id) AS z
    FROM dense JOIN scaler USING (kmer_id) WHERE varies GROUP BY 1
),
pairs AS MATERIALIZED (
    SELECT a.kmer_id AS kmer_a, b.kmer_id AS kmer_b,
           list_dot_product(a.z, b.z) / len(a.z) AS correlation
    FROM scores a JOIN scores b ON a.kmer_id < b.kmer_id WHERE abs(correlation) > 0.95
)"""

FILTER_SPARSE_SAMPLES = (
    f"WITH {CELL_CTES} SELECT *, n_kmers > cutoff AS kept FROM depths"
)

RELATIVE_ABUNDANCE = f"WITH {CELL_CTES} SELECT * FROM abundances"

VOCABULARY_DRIFT = f"""
WITH {CELL_CTES}
SELECT kmer_id, min(cohort) || '_only' AS status, count(*) FILTER (n > 0) AS n_samples,
       sum(n)::BIGINT AS total_n
FROM cells WHERE cohort IN ('train', 'test') GROUP BY 1 HAVING count(DISTINCT cohort) = 1
"""

FIT_SCALER = (
    f"WITH {UNLABELLED_MATRIX_CTES} SELECT kmer_id, n_present, mean, scale FROM scaler"
)

SCALE_TEST_COHORT = f"""
WITH {UNLABELLED_MATRIX_CTES},
samples AS (
    SELECT cohort, sample_id,
           count(*) FILTER (n > 0 AND kmer_id NOT IN (FROM vocabulary)) AS n_unknown
    FROM cells WHERE cohort = 'test' GROUP BY 1, 2
),
vectors AS (
    SELECT sample_id, list((coalesce(abundance, 0) - mean) / scale ORDER BY kmer_id) AS scores
    FROM (SELECT *, unnest((SELECT list(kmer_id) FROM scaler)) AS kmer_id FROM samples)
    JOIN scaler USING (kmer_id) LEFT JOIN abundances USING (cohort, sample_id, kmer_id) GROUP BY 1
)
SELECT sample_id, n_unknown, coalesce(scores, []) AS features
FROM samples LEFT JOIN vectors USING (sample_id)
"""

VARIANCE_FILTER = f"""
WITH {UNLABELLED_MATRIX_CTES} SELECT kmer_id, variance, variance > 0.0001 AS kept FROM scaler
"""

IDENTICAL_KMERS = f"""
WITH {UNLABELLED_MATRIX_CTES},
kmer_columns AS (
    SELECT kmer_id, list(abundance ORDER BY sample_id) AS shares
    FROM dense JOIN scaler USING (kmer_id) WHERE varies GROUP BY 1
)
SELECT kmer_id, min(kmer_id) OVER (PARTITION BY shares) AS same_as
FROM kmer_columns QUALIFY same_as < kmer_id
"""

CORRELATED_PAIRS = f"WITH {_PAIR_CTES} SELECT * FROM pairs"

PRUNE_CORRELATED = f"""
WITH {_PAIR_CTES}
SELECT kmer_id,
       CASE WHEN count(kmer_a) > 0 THEN 'correlated' WHEN bool_or(varies) THEN 'kept'
            ELSE 'constant' END AS status,
       min(kmer_a) AS correlated_with
FROM vocabulary LEFT JOIN scaler USING (kmer_id) LEFT JOIN pairs ON kmer_b = kmer_id GROUP BY 1
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_PAIR_CTES},
links AS (SELECT kmer_a, kmer_b FROM pairs UNION ALL SELECT kmer_b, kmer_a FROM pairs),
reached(kmer_id, other) AS (
    SELECT kmer_id, kmer_id FROM vocabulary
    UNION SELECT kmer_id, kmer_b FROM reached JOIN links ON kmer_a = other
)
SELECT kmer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""

PREPARE_MATRIX = f"""
WITH {LABELLED_MATRIX_CTES}
SELECT sample_id, kmer_id, region, country, (abundance - mean) / scale AS scaled
FROM dense JOIN trained USING (sample_id) JOIN scaler USING (kmer_id) WHERE abundance > 0
"""

ASSEMBLE_FEATURES = f"WITH {VECTOR_CTES} SELECT * FROM vectors"
