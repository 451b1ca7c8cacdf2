"""DuckDB reference SQL for the surveillance queries."""

from straintrace import rules
from straintrace.queries.inputs_sql import (
    WHITESPACE_PATTERN,
    melt_sql,
    to_sql_literals,
    build_select_list,
    strip,
    unless_missing,
)

_UPDATE_CTES = ", ".join(f"""step{index + 1} AS (
        SELECT * REPLACE (if({column} = '{old}', '{new}', {column}) AS {column},
                          n_updates + if({column} = '{old}', 1, 0) AS n_updates)
        FROM step{index}
    )""" for index, (column, old, new) in enumerate(rules.CORRECTIONS))

_CORRECTED_CTES = f"""
step0 AS (SELECT {build_select_list(strip)}, 0 AS n_updates FROM sample_metadata), {_UPDATE_CTES},
corrected AS (FROM step{len(rules.CORRECTIONS)}),
typed AS (
    SELECT * EXCLUDE (n_updates) FROM corrected
    WHERE stx NOT IN ({to_sql_literals(rules.UNTYPED["stx"])}) AND pt NOT IN ({to_sql_literals(rules.UNTYPED["pt"])})
)"""

_SPELLINGS = ", ".join(
    f"('{column}', '{old}'), ('{column}', '{new}')"
    for column, old, new in rules.CORRECTIONS
)

_STX_TOKENS_EXPR = f"list_filter(regexp_split_to_array(lower(stx), '{WHITESPACE_PATTERN}+'), lambda word: word <> '')"

FIND_SUSPECT_ROWS = f"""
SELECT row_no, accession, country, stx, pt,
       ({strip("country")} IN ({to_sql_literals(rules.MISSPELLINGS["country"])})) IS TRUE AS bad_country,
       ({strip("stx")} IN ({to_sql_literals(rules.MISSPELLINGS["stx"])})) IS TRUE AS bad_stx
FROM sample_metadata WHERE bad_country OR bad_stx
"""

APPLY_UPDATES = f"WITH {_CORRECTED_CTES} SELECT * FROM corrected"

UPDATE_RECOUNTS = f"""
WITH {_CORRECTED_CTES},
stages AS (SELECT 'before' AS stage, * FROM step0 UNION ALL SELECT 'after', * FROM corrected),
spellings(field_name, field_value) AS (SELECT DISTINCT * FROM (VALUES {_SPELLINGS}))
SELECT field_name, field_value, count(*) FILTER (stage = 'before') AS n_before,
       count(*) FILTER (stage = 'after') AS n_after
FROM spellings LEFT JOIN {melt_sql("stages", ["country", "stx"])} USING (field_name, field_value)
GROUP BY 1, 2
UNION ALL SELECT 'all', '', count(*), count(*) FROM sample_metadata
"""

WRANGLE_METADATA = f"WITH {_CORRECTED_CTES} SELECT * FROM typed"

VALUE_COUNTS = f"""
SELECT cohort, field_name, field_value, count(*) AS n,
       nullif(count(field_value), 0)
           / sum(count(field_value)) OVER (PARTITION BY cohort, field_name) AS share
FROM {melt_sql("sample_metadata", rules.DESCRIPTION_FIELDS)} GROUP BY 1, 2, 3
"""

TYPED_VALUE_COUNTS = f"""
WITH {_CORRECTED_CTES}
SELECT field_name, field_value, count(*) AS n,
       (rank() OVER (PARTITION BY field_name ORDER BY n DESC))::INT AS n_rank
FROM {melt_sql("typed", rules.TEXT_FIELDS)} GROUP BY 1, 2
"""

COUNTS_BY_YEAR = f"""
WITH {_CORRECTED_CTES}
SELECT field_name, sample_year, field_value, count(*) AS n,
       (rank() OVER (PARTITION BY field_name, sample_year ORDER BY n DESC))::INT AS n_rank
FROM {melt_sql("typed", rules.TARGETS)} GROUP BY 1, 2, 3
"""

STX_PT_COOCCURRENCE = f"""
WITH {_CORRECTED_CTES}
SELECT stx, pt, count(*) AS n, count(stx) AS stx_count, count(pt) AS pt_count
FROM corrected GROUP BY 1, 2
"""

DOMESTIC_AND_TRAVEL_PAIRS = f"""
WITH {_CORRECTED_CTES}
SELECT stx, pt, count(*) FILTER (region = 'UK') AS n_home, count(region) - n_home AS n_abroad
FROM typed GROUP BY 1, 2 HAVING count(region) > 0
"""

CANONICALIZE_STX = f"""
SELECT row_no, stx,
       CASE WHEN array_to_string(list_reverse(words), ' ') IN ({to_sql_literals(rules.PREFERRED_STX)})
            THEN array_to_string(list_reverse(words), ' ')
            WHEN stx IS NOT NULL THEN coalesce(array_to_string(words, ' '), '')
       END AS stx_canonical
FROM (SELECT *, list_sort({_STX_TOKENS_EXPR}) AS words FROM sample_metadata)
"""

STX_INDICATORS = f"""
SELECT row_no,
       {", ".join(f"list_contains(words, '{name}')::INT AS {name}" for name in rules.STX_SUBTYPES)},
       {strip("pt")} AS pt
FROM (SELECT *, {_STX_TOKENS_EXPR} AS words FROM sample_metadata)
"""

INDICATOR_PROFILE = f"""
SELECT * EXCLUDE (row_no), count(*) AS n, count(stx1a) AS stx_count, count(pt) AS pt_count
FROM ({STX_INDICATORS}) GROUP BY ALL
"""

DOMESTIC_SHARE = """
SELECT *, 100 * n / nullif(n_rows, 0) AS pct
FROM (
    SELECT 'region' AS field_name, 'UK' AS field_value, count(*) FILTER (region = 'UK') AS n,
           count(*) AS n_rows
    FROM sample_metadata
    UNION ALL SELECT 'country', 'N', count(*) FILTER (country = 'N'), count(*) FROM sample_metadata
)
"""

DIVERSITY_REPORT = f"""
WITH unmarked AS (SELECT {build_select_list(unless_missing)} FROM sample_metadata),
classes AS (
    SELECT field_name, field_value, count(*) AS n, n / sum(n) OVER (PARTITION BY field_name) AS p
    FROM {melt_sql("unmarked", rules.TEXT_FIELDS)} WHERE field_value IS NOT NULL GROUP BY 1, 2
)
SELECT field_name, ((SELECT count(*) FROM unmarked) - coalesce(sum(n), 0))::BIGINT AS n_missing,
       count(n) AS n_classes, 1 - sum(p * p) AS gini, -sum(p * log2(p)) AS entropy,
       CASE WHEN count(n) > 1 THEN -sum(p * log2(p)) / log2(count(n)) END AS normalized_entropy,
       max(n) / min(n) AS imbalance_ratio,
       first(field_value ORDER BY n, field_value) AS rarest_value, min(n) AS rarest_n,
       count(*) FILTER (n = 1) AS n_singletons
FROM (SELECT unnest([{to_sql_literals(rules.TEXT_FIELDS)}]) AS field_name)
LEFT JOIN classes USING (field_name) GROUP BY 1
"""
