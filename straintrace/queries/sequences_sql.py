"""DuckDB reference SQL for the sequence queries."""

from straintrace.queries.inputs_sql import RANKING_CTES
from straintrace.sources.hits import HIT_FIELDS

_BASES_EXPR = "regexp_replace(kmer, '[^ACGTNacgtn]', '', 'g')"
_NUMBER_PATTERN = r"\d+(\.\d+)?([eE][+-]?\d+)?"
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(HIT_FIELDS.items(), start=1)
)

_CATALOGUE_QUERY = (
    f"SELECT kmer_id, {_BASES_EXPR} AS kmer FROM kmers WHERE {_BASES_EXPR} <> ''"
)

_OCCURRENCE_CTES = f"""
patterns AS (
    SELECT kmer_id, unnest(['+', '-']) AS strand,
           unnest([upper(kmer), reverse(translate(upper(kmer), 'ACGT', 'TGCA'))]) AS pattern
    FROM ({_CATALOGUE_QUERY})
),
-- A match with at most one difference holds one of two pieces of the pattern unchanged.
pieces AS (
    SELECT *, unnest([0, width]) AS shift
    FROM (SELECT *, least(len(pattern) // 2, 6) AS width FROM patterns)
),
subjects AS (
    SELECT subject_id, upper(regexp_replace(bases, '[^ACGTNacgtn]', '?', 'g')) AS bases
    FROM subject_sequences
),
tails AS MATERIALIZED (
    SELECT subject_id, place,
           substr(bases, place, (SELECT max(len(pattern)) FROM patterns)) AS tail
    FROM (SELECT *, unnest(range(1, len(bases) + 1)) AS place FROM subjects)
),
probes AS (
    SELECT *, unnest((SELECT list(DISTINCT {{width: width, shift: shift}}) FROM pieces),
                     recursive := true)
    FROM tails
),
matches AS (
    SELECT DISTINCT kmer_id, subject_id, strand, place,
           if(strand = '+', place, place + len(pattern) - 1) AS hit_start,
           if(strand = '+', place + len(pattern) - 1, place) AS hit_end,
           hamming(pattern, rpad(tail, len(pattern)::INT, '?'))::INT AS mismatches
    FROM (SELECT *, substr(tail, shift + 1, width) AS piece FROM probes)
    JOIN (SELECT *, substr(pattern, shift + 1, width) AS piece FROM pieces)
    USING (width, shift, piece)
    WHERE len(tail) >= len(pattern) AND mismatches <= 1
),
occurrences AS (SELECT * EXCLUDE (mismatches) FROM matches WHERE mismatches = 0)"""

_QUERY_KMER_CTES = f"""{RANKING_CTES},
queries AS (SELECT * REPLACE ({_BASES_EXPR} AS kmer) FROM top_ten WHERE {_BASES_EXPR} <> '')"""

SANITIZE_SEQUENCES = f"""
WITH {RANKING_CTES} SELECT run_id, top_rank, kmer, nullif({_BASES_EXPR}, '') AS bases FROM top_ten
"""

WRITE_FASTA = f"""
SELECT DISTINCT kmer AS bases, '>kmer_' || kmer AS header FROM ({_CATALOGUE_QUERY})
"""

SEARCH_SEQUENCES = f"WITH {_OCCURRENCE_CTES} SELECT * EXCLUDE (place) FROM occurrences"

SEARCH_WITH_MISMATCHES = f"""
WITH {_OCCURRENCE_CTES}
SELECT kmer_id, count(*) OVER kmer AS n_matches, * EXCLUDE (kmer_id, place)
FROM matches WINDOW kmer AS (PARTITION BY kmer_id)
QUALIFY row_number() OVER (kmer ORDER BY mismatches, subject_id, place, strand = '-') = 1
"""

ANNOTATE_TOP_KMERS = f"""
WITH {_OCCURRENCE_CTES}, {_QUERY_KMER_CTES},
best AS (
    FROM occurrences
    QUALIFY row_number() OVER (PARTITION BY kmer_id ORDER BY subject_id, place, strand = '-') = 1
)
SELECT run_id, top_rank, kmer, importance, subject_id, hit_start, hit_end
FROM queries LEFT JOIN best USING (kmer_id)
"""

READ_HITS = rf"""
SELECT run_id, line_no, {_TYPED_FIELDS}
FROM (SELECT *, split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields FROM hit_lines)
WHERE len(fields) = 12 AND fields[1] <> '' AND fields[2] <> ''
  AND list_bool_and([regexp_full_match(field, '\d{{1,18}}') FOR field IN fields[4:10]])
  AND list_bool_and([regexp_full_match(fields[i], '{_NUMBER_PATTERN}') FOR i IN [3, 11, 12]])
"""

BEST_HIT = f"""
SELECT query_id, count(*) OVER question AS n_hits,
       count(DISTINCT subject_id) OVER question AS n_subjects,
       run_id, subject_id, pct_identity, hit_start, hit_end, evalue, bit_score
FROM ({READ_HITS}) WINDOW question AS (PARTITION BY query_id)
QUALIFY row_number() OVER (
    question ORDER BY bit_score DESC, subject_id, hit_start, run_id, line_no
) = 1
"""

ANNOTATE_FROM_HITS = f"""
WITH {_QUERY_KMER_CTES},
answers AS (
    FROM ({READ_HITS}) QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, query_id)
)
SELECT q.run_id, top_rank, kmer, importance, a.* EXCLUDE (run_id, line_no, query_id)
FROM queries q LEFT JOIN answers a ON a.run_id = q.run_id AND query_id = 'kmer_' || kmer
"""
