"""DuckDB reference SQL for the k-mer feature importance queries."""

from straintrace.queries.inputs_sql import LABELLED_MATRIX_CTES, RANKING_CTES

CUMULATIVE_IMPORTANCE = f"WITH {RANKING_CTES} SELECT * FROM ranking"

SELECT_BY_CUMULATIVE = (
    f"WITH {RANKING_CTES} SELECT * EXCLUDE (importance) FROM selection"
)

TOP_FEATURES = f"WITH {RANKING_CTES} SELECT * FROM top_ten"

TOP_KMERS_BY_REGION = f"""
WITH {LABELLED_MATRIX_CTES}, {RANKING_CTES}
SELECT kmer_id, region, n_runs, count(*) AS n_samples,
       count(*) FILTER (abundance > 0) AS n_carriers, avg(abundance) AS mean_abundance
FROM dense JOIN trained USING (sample_id)
JOIN (SELECT kmer_id, count(*) AS n_runs FROM top_ten GROUP BY 1) USING (kmer_id)
GROUP BY 1, 2, 3
"""
