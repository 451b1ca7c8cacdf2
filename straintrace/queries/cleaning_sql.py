"""DuckDB reference SQL for the cleaning queries."""

from straintrace.queries.inputs_sql import (
    CLEAN_CTES,
    fold,
    melt_sql,
    normalize,
    recode,
    build_select_list,
    strip,
)
from straintrace.rules import DESCRIPTION_FIELDS, TARGETS

NORMALIZE_TEXT = f"SELECT {build_select_list(normalize)} FROM sample_metadata"

RECODE_VALUES = f"SELECT {build_select_list(recode, TARGETS)} FROM ({NORMALIZE_TEXT})"

DROP_SENTINELS = f"WITH {CLEAN_CTES} SELECT * FROM with_pt"

DEDUPE_KEEP_FIRST = """
SELECT *, count(*) OVER sample - 1 AS n_removed FROM sample_metadata
WINDOW sample AS (PARTITION BY cohort, accession)
QUALIFY row_no = min(row_no) OVER sample
"""

MERGE_RARE_CLASSES = f"""
SELECT row_no, cohort, country, region,
       if(n_country < 5 OR 100 * n_country < total, 'other_country', country) AS country_class,
       if(n_region < 5 OR 100 * n_region < total, 'other_region', region) AS region_class
FROM (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS total,
           count(*) OVER (PARTITION BY cohort, country) AS n_country,
           count(*) OVER (PARTITION BY cohort, region) AS n_region
    FROM ({RECODE_VALUES})
)
"""

CLEAN_METADATA = f"WITH {CLEAN_CTES} SELECT * FROM clean"

CLEANING_AUDIT = f"""
WITH {CLEAN_CTES},
left_after AS (
    SELECT 1 AS stage_no, * FROM standard UNION ALL SELECT 2, * FROM with_stx
    UNION ALL SELECT 3, * FROM with_pt UNION ALL SELECT 4, * FROM described
    UNION ALL SELECT 5, * FROM merged UNION ALL SELECT 6, * FROM clean
),
stages AS (
    SELECT cohort, unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
           unnest(['normalized', 'stx', 'pt', 'repeats', 'rare_classes', 'matrix']) AS stage
    FROM (SELECT DISTINCT cohort FROM sample_metadata)
)
SELECT cohort, stage_no, stage, count(row_no) AS n_rows,
       coalesce(lag(n_rows) OVER (PARTITION BY cohort ORDER BY stage_no) - n_rows, 0) AS n_dropped,
       count(DISTINCT country) AS n_countries, count(DISTINCT region) AS n_regions
FROM stages LEFT JOIN left_after USING (cohort, stage_no) GROUP BY 1, 2, 3
"""

COLUMN_PROFILE = f"""
WITH {CLEAN_CTES},
stages AS (SELECT 'raw' AS stage, * FROM sample_metadata UNION ALL SELECT 'clean', * FROM clean)
SELECT stage, cohort, field_name, count(*) AS n_rows, count(*) - count(field_value) AS n_null,
       count(*) FILTER ({strip("field_value")} = '') AS n_blank,
       count(DISTINCT field_value) AS n_distinct
FROM {melt_sql("stages", ["accession", *DESCRIPTION_FIELDS])} GROUP BY 1, 2, 3
"""

COUNTRY_REGION_CONFLICTS = f"""
WITH {CLEAN_CTES}
SELECT stage, country, count(DISTINCT region) AS n_regions,
       list_sort(list(DISTINCT region)) AS regions, count(*) AS n_rows
FROM (
    SELECT 'before_merge' AS stage, * FROM described UNION ALL SELECT 'after_merge', * FROM merged
)
WHERE cohort = 'train' GROUP BY 1, 2 HAVING n_regions > 1
"""

UNSEEN_CLASSES = f"""
WITH {CLEAN_CTES}, classes AS (FROM {melt_sql("merged", TARGETS)})
SELECT field_name, field_value AS class_label, count(*) AS n_test
FROM (FROM classes WHERE cohort = 'test')
ANTI JOIN (FROM classes WHERE cohort = 'train') USING (field_name, field_value)
GROUP BY 1, 2
"""

PREVIEW_IDS = f"""
WITH {CLEAN_CTES}
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY row_no))::INT AS place, accession
FROM clean QUALIFY place <= 5
"""

ID_OVERLAP = """
WITH described AS (
    SELECT DISTINCT cohort, accession AS id FROM sample_metadata WHERE accession IS NOT NULL
),
sequenced AS (SELECT DISTINCT cohort, sample_id AS id FROM kmer_counts),
ids AS (
    SELECT 'shared' AS status, * FROM (FROM described INTERSECT FROM sequenced)
    UNION ALL SELECT 'metadata_only', * FROM (FROM described EXCEPT FROM sequenced)
    UNION ALL SELECT 'matrix_only', * FROM (FROM sequenced EXCEPT FROM described)
),
statuses AS (
    SELECT cohort, unnest(['shared', 'metadata_only', 'matrix_only']) AS status
    FROM (SELECT cohort FROM sample_metadata UNION SELECT cohort FROM sequenced)
)
SELECT cohort, status, count(id) AS n_ids,
       coalesce((list(id ORDER BY id) FILTER (id IS NOT NULL))[:5], []) AS examples
FROM statuses LEFT JOIN ids USING (cohort, status) GROUP BY 1, 2
"""

ALIGN_SAMPLES = f"""
WITH described AS (
    SELECT cohort, {fold("accession")} AS sample_id, min(row_no) AS row_no,
           first(country ORDER BY row_no) AS country, first(region ORDER BY row_no) AS region,
           count(*) AS n_metadata_rows
    FROM sample_metadata GROUP BY 1, 2
),
sequenced AS (
    SELECT cohort, {fold("sample_id")} AS sample_id, count(*) AS n_count_rows
    FROM kmer_counts GROUP BY 1, 2
)
SELECT * FROM described JOIN sequenced USING (cohort, sample_id)
"""
