"""DuckDB reference SQL for the streaming query results after all input is processed."""

from straintrace.queries.evaluation_sql import SCORES_AND_TOTALS
from straintrace.queries.inputs_sql import CLEAN_CTES, fold
from straintrace.queries.surveillance_sql import WRANGLE_METADATA

STREAM_METADATA_INTAKE = (
    f"WITH {CLEAN_CTES} SELECT * FROM described WHERE accession IS NOT NULL"
)

STREAM_COUNTS_BY_YEAR = f"""
SELECT region, sample_year, count(*) AS n FROM ({WRANGLE_METADATA}) GROUP BY 1, 2
"""

STREAM_SAMPLE_COVERAGE = f"""
SELECT cohort, {fold("sample_id")} AS sample_id, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT kmer_id) FILTER (n > 0) AS n_kmers, sum(if(n > 0, n, 0))::BIGINT AS total_n
FROM kmer_counts GROUP BY 1, 2
"""

STREAM_MODEL_SCORES = f"SELECT * EXCLUDE (n_labels) FROM ({SCORES_AND_TOTALS})"
