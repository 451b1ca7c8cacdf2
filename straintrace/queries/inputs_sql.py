"""DuckDB SQL fragments shared by the reference queries.

Each `*_CTES` constant holds comma-separated common table expressions for a `WITH` clause.
"""

from collections.abc import Callable, Iterable

from straintrace import rules

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format `values` as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def strip(column: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `column`."""
    return f"regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def fold(column: str) -> str:
    """Return SQL that trims and lowercases `column`."""
    return f"lower({strip(column)})"


def normalize(column: str) -> str:
    """Return SQL that normalises nulls, case, whitespace and a trailing dot in `column`."""
    lowered = fold(f"coalesce({column}, '')")
    return rf"regexp_replace(regexp_replace({lowered}, '{WHITESPACE_PATTERN}+', ' ', 'g'), '\.$', '')"


def unless_missing(column: str) -> str:
    """Return SQL that replaces missing-value markers in `column` with null."""
    return f"CASE WHEN {column} NOT IN ({to_sql_literals(rules.MISSING_MARKERS)}) THEN {column} END"


def recode(column: str) -> str:
    """Return SQL that maps location aliases in `column` to canonical names."""
    cases = (
        f"WHEN '{old}' THEN '{new}'"
        for old, new in rules.LOCATION_ALIASES[column].items()
    )
    return f"CASE {column} {' '.join(cases)} ELSE {column} END"


def build_select_list(
    transform: Callable[[str], str], columns: Iterable[str] = rules.TEXT_FIELDS
) -> str:
    """Build a select list of all columns, with `transform` applied to `columns`."""
    return (
        f"* REPLACE ({', '.join(f'{transform(name)} AS {name}' for name in columns)})"
    )


def _merge_rare_class_sql(column: str) -> str:
    size = f"count(*) OVER (PARTITION BY cohort, {column})"
    is_frequent = f"{size} >= 5 AND 100 * {size} >= count(*) OVER (PARTITION BY cohort)"
    return f"CASE WHEN {is_frequent} THEN {column} ELSE 'other_{column}' END"


def build_cleaning_ctes(raw_table: str, samples_table: str) -> str:
    """Build the CTEs from `raw_table` to `clean`, keeping only sample IDs in `samples_table`."""
    sentinels = to_sql_literals(rules.SENTINELS)
    return f"""
unmarked AS (SELECT {build_select_list(unless_missing)} FROM {raw_table}),
normal AS (SELECT {build_select_list(normalize)} FROM unmarked),
standard AS (SELECT {build_select_list(recode, rules.TARGETS)} FROM normal),
restripped AS (SELECT {build_select_list(strip, rules.TYPING_FIELDS)} FROM standard),
with_stx AS (SELECT * FROM restripped WHERE stx NOT IN ({sentinels})),
with_pt AS (SELECT * FROM with_stx WHERE pt NOT IN ({sentinels})),
described AS (
    SELECT * FROM with_pt
    QUALIFY row_number() OVER (PARTITION BY cohort, accession ORDER BY row_no) = 1
),
merged AS (SELECT {build_select_list(_merge_rare_class_sql, rules.TARGETS)} FROM described),
clean AS (
    SELECT * FROM merged m
    WHERE EXISTS (FROM {samples_table} s WHERE s.cohort = m.cohort AND s.sample_id = m.accession)
)"""


CLEAN_CTES = build_cleaning_ctes("sample_metadata", "kmer_counts")

CELL_CTES = f"""
cells AS (
    SELECT cohort, {fold("sample_id")} AS sample_id, kmer_id,
           sum(CASE WHEN n > 0 THEN n ELSE 0 END)::BIGINT AS n
    FROM kmer_counts GROUP BY 1, 2, 3
),
abundances AS (
    SELECT *, 100 * n::DOUBLE / sum(n) OVER (PARTITION BY cohort, sample_id) AS abundance
    FROM cells WHERE n > 0
),
vocabulary AS (SELECT DISTINCT kmer_id FROM cells WHERE cohort = 'train'),
depths AS (
    SELECT sample_id, count(*) FILTER (n > 0) AS n_kmers, sum(n)::BIGINT AS total_n,
           (SELECT count(*) // 20 FROM vocabulary) AS cutoff
    FROM cells WHERE cohort = 'train' GROUP BY sample_id
)"""

# Zero-filled dense matrix and scaler statistics for the samples in `trained`.
_DENSE_CTES = """
dense AS (
    SELECT sample_id, kmer_id, coalesce(abundance, 0) AS abundance
    FROM (SELECT sample_id, unnest((SELECT list(kmer_id) FROM vocabulary)) AS kmer_id FROM trained)
    LEFT JOIN (FROM abundances WHERE cohort = 'train') USING (sample_id, kmer_id)
),
scaler AS (
    SELECT kmer_id, count(*) FILTER (abundance > 0) AS n_present, avg(abundance) AS mean,
           min(abundance) < max(abundance) AS varies,
           CASE WHEN varies THEN var_pop(abundance) ELSE 0 END AS variance,
           CASE WHEN varies THEN stddev_pop(abundance) ELSE 1 END AS scale
    FROM dense GROUP BY kmer_id
)"""

UNLABELLED_MATRIX_CTES = (
    f"{CELL_CTES}, trained AS (FROM depths WHERE n_kmers > cutoff), {_DENSE_CTES}"
)

LABELLED_MATRIX_CTES = f"""{CLEAN_CTES}, {CELL_CTES},
labelled AS (
    SELECT cohort, {fold("accession")} AS sample_id,
           arg_min(region, row_no) AS region, arg_min(country, row_no) AS country
    FROM clean GROUP BY 1, 2
),
trained AS (
    SELECT labelled.* FROM labelled JOIN depths USING (sample_id)
    WHERE cohort = 'train' AND n_kmers > cutoff
), {_DENSE_CTES}"""

RANKING_CTES = """
ranking AS (
    SELECT run_id, kmer_id, (row_number() OVER best_first)::INT AS top_rank, importance,
           sum(importance) OVER best_first AS cumulative
    FROM (SELECT DISTINCT * FROM kmer_scores WHERE isfinite(importance) AND importance >= 0)
    WINDOW best_first AS (PARTITION BY run_id ORDER BY importance DESC, kmer_id)
),
selection AS (FROM ranking WHERE cumulative <= 0.98 AND top_rank <= 2000),
top_ten AS (
    SELECT run_id, top_rank, kmer_id, importance, kmer
    FROM ranking LEFT JOIN kmers USING (kmer_id) WHERE top_rank <= 10
)"""

VECTOR_CTES = f"""{LABELLED_MATRIX_CTES}, {RANKING_CTES},
listed AS (
    FROM selection JOIN scaler USING (kmer_id) WHERE run_id = (SELECT max(run_id) FROM selection)
),
slots AS (
    SELECT *, unnest((SELECT list(kmer_id) FROM listed)) AS kmer_id
    FROM (FROM trained UNION ALL FROM labelled WHERE cohort = 'test')
),
vectors AS (
    SELECT cohort, sample_id, region, country,
           list((coalesce(abundance, 0) - mean) / scale ORDER BY top_rank) AS features
    FROM slots JOIN listed USING (kmer_id) LEFT JOIN abundances USING (cohort, sample_id, kmer_id)
    GROUP BY 1, 2, 3, 4
)"""


def melt_sql(table: str, columns: Iterable[str]) -> str:
    """Return a subquery that unpivots `columns` of `table` into `field_name, field_value` rows."""
    selects = (
        f"SELECT *, '{name}' AS field_name, {name}::VARCHAR AS field_value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"
