"""Column expressions for DNA sequences over the alphabet A, C, G, T and N."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_replace,
    reverse,
    translate,
    upper,
)

BASES = "ACGTN"
# Placeholder for non-base characters in a subject sequence. It never matches a query.
OTHER_LETTER = "X"

_NON_BASE_PATTERN = "[^ACGTNacgtn]"


def clean_bases(text: Column | str) -> Column:
    """Remove non-base characters from `text`, preserving case. Return null if no bases remain."""
    return nullif(regexp_replace(text, _NON_BASE_PATTERN, ""), lit(""))


def normalize_sequence(sequence: Column | str) -> Column:
    """Uppercase `sequence` and mask non-base characters, preserving positions."""
    return upper(regexp_replace(sequence, _NON_BASE_PATTERN, OTHER_LETTER))


def reverse_complement(bases: Column | str) -> Column:
    """Return the reverse complement of `bases`, which must be uppercase."""
    return reverse(translate(bases, "ACGT", "TGCA"))


def kmer_query_name(bases: Column | str) -> Column:
    """Return the query name that identifies a k-mer in aligner input and output."""
    return concat(lit("kmer_"), bases)
