"""DuckDB reference SQL for the file ingestion queries."""

from straintrace.queries.inputs_sql import (
    build_cleaning_ctes,
    fold,
    normalize,
    to_sql_literals,
    build_select_list,
    unless_missing,
)
from straintrace.rules import TEXT_FIELDS
from straintrace.sources.metadata_csv import HEADER_NAMES

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_FIELDS_BY_HEADER = ", ".join(
    f"line.fields[list_position(header.fields, '{header}')] AS {name}"
    for name, header in HEADER_NAMES.items()
)

_METADATA_CTES = rf"""
csv_text AS (
    SELECT *, regexp_replace(
        if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', ''
    ) || ',' AS text
    FROM metadata_lines
),
csv AS (
    SELECT *, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text, '{_CSV_FIELD_PATTERN}', 1)
    ] AS fields
    FROM csv_text WHERE text <> ',' AND regexp_full_match(text, '({_CSV_FIELD_PATTERN})*')
),
accepted_rows AS (
    SELECT file_name, line.line_no, line.cohort, {_FIELDS_BY_HEADER}
    FROM csv line JOIN csv header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no <> 1 AND list_contains(header.fields, 'Accession')
      AND len(line.fields) <= len(header.fields)
),
delivered AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(sample_year, '^ *([0-9]{{1,9}}) *$', 1) AS INT) AS sample_year
    )
    FROM (SELECT {build_select_list(unless_missing, ["accession", *TEXT_FIELDS])} FROM accepted_rows)
)"""

_MATRIX_CTES = r"""
tsv AS (
    SELECT * EXCLUDE (line_text), split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields
    FROM matrix_lines
),
headers AS (SELECT file_name, cohort, fields AS titles FROM tsv WHERE line_no = 1),
body AS (
    SELECT file_name, line_no, fields, len(fields) = len(titles) AS accepted
    FROM tsv JOIN headers USING (file_name) WHERE line_no <> 1 AND fields <> ['']
),
layouts AS (
    SELECT file_name, cohort, bool_or(accepted AND fields[1] ILIKE 'srr%') IS TRUE AS in_rows
    FROM headers LEFT JOIN body USING (file_name) GROUP BY 1, 2
),
across AS (
    SELECT file_name, generate_subscripts(titles[2:], 1) AS place, unnest(titles[2:]) AS title
    FROM headers
),
written AS (
    SELECT file_name, fields[1] AS row_label, generate_subscripts(fields[2:], 1) AS place,
           unnest(fields[2:]) AS field
    FROM body WHERE accepted
),
matrix_cells AS (
    SELECT file_name, cohort, if(in_rows, row_label, title) AS sample_id,
           if(in_rows, title, row_label) AS kmer, sum(try_cast(field AS BIGINT))::BIGINT AS n
    FROM written JOIN across USING (file_name, place) JOIN layouts USING (file_name)
    WHERE regexp_full_match(field, '[0-9]{1,9}') GROUP BY 1, 2, 3, 4 HAVING n > 0
),
matrix_ids AS (
    SELECT file_name, place::INT AS sample_no, cohort, title AS sample_id
    FROM across JOIN layouts USING (file_name) WHERE NOT in_rows
    UNION ALL
    SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT, cohort,
           fields[1]
    FROM body JOIN layouts USING (file_name) WHERE in_rows AND accepted
)"""

READ_METADATA_FILES = f"WITH {_METADATA_CTES} SELECT * FROM delivered"

READ_COUNT_MATRIX = f"WITH {_MATRIX_CTES} SELECT * FROM matrix_cells"

READ_MATRIX_IDS = f"WITH {_MATRIX_CTES} SELECT * FROM matrix_ids"

CHECK_MATRIX_FILES = f"""
WITH {_MATRIX_CTES},
shapes AS (
    SELECT file_name, len(titles) - 1 AS n_columns, count(*) FILTER (accepted) AS n_rows,
           count(*) FILTER (NOT accepted) AS n_rejected_lines
    FROM headers LEFT JOIN body USING (file_name) GROUP BY 1, 2
),
bad AS (
    SELECT file_name, count(*) AS n FROM written
    WHERE NOT regexp_full_match(field, '[0-9]{{1,9}}') GROUP BY 1
)
SELECT file_name, cohort, in_rows AS samples_in_rows, if(in_rows, n_rows, n_columns) AS n_samples,
       if(in_rows, n_columns, n_rows) AS n_kmers, n_rejected_lines,
       coalesce(bad.n, 0) AS n_bad_counts
FROM layouts JOIN shapes USING (file_name) LEFT JOIN bad USING (file_name)
"""

CLEAN_METADATA_FILES = f"""
WITH {_METADATA_CTES}, {_MATRIX_CTES},
numbered AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, * EXCLUDE (file_name, line_no)
    FROM delivered
), {build_cleaning_ctes("numbered", "matrix_ids")}
SELECT * EXCLUDE (row_no) FROM clean
"""

CLEAN_EXTRA_COLUMNS = f"""
WITH {_METADATA_CTES}, {_MATRIX_CTES},
placed AS (SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, * FROM delivered),
numbered AS (SELECT * EXCLUDE (file_name, line_no) FROM placed),
{build_cleaning_ctes("numbered", "matrix_ids")},
titled AS (FROM csv WHERE line_no = 1 AND list_contains(fields, 'Accession')),
names AS (SELECT DISTINCT cohort, unnest(fields) AS field_name FROM titled),
written_values AS (
    SELECT clean.cohort, clean.accession, field_name,
           line.fields[list_position(titled.fields, field_name)] AS field_value
    FROM clean JOIN names USING (cohort) JOIN placed USING (row_no)
    JOIN csv line USING (file_name, line_no) JOIN titled USING (file_name)
    WHERE field_name NOT IN ('', {to_sql_literals(HEADER_NAMES.values())})
)
SELECT * REPLACE ({normalize(unless_missing("field_value"))} AS field_value) FROM written_values
"""

MERGE_METADATA_DELIVERIES = f"""
WITH {_METADATA_CTES}
SELECT cohort, accession, country, region, sample_year, stx, pt, file_name AS source_file
FROM (FROM sample_metadata UNION ALL BY NAME FROM delivered) WHERE accession IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cohort, accession ORDER BY row_no NULLS LAST, file_name, line_no
) = 1
"""

MERGE_COUNT_DELIVERIES = f"""
WITH {_MATRIX_CTES},
ids AS (SELECT kmer, min(kmer_id) AS kmer_id FROM kmers GROUP BY 1)
SELECT cohort, {fold("sample_id")} AS sample_id, count(DISTINCT kmer_id) AS n_kmers,
       sum(n)::BIGINT AS total_n, sum(if(file_name IS NULL, 0, n))::BIGINT AS delivered_n
FROM (FROM kmer_counts WHERE n > 0 UNION ALL BY NAME FROM matrix_cells JOIN ids USING (kmer))
GROUP BY 1, 2
"""
