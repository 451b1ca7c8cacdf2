"""K-mer search over both strands of a sequence collection, using an equi-join on short seeds.

Subjects are split into overlapping windows, which distributes a chromosome across tasks without
losing matches at window boundaries. Each position is looked up once per seed length, regardless of
the number of k-mers.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    upper,
    when,
    xxhash64,
)

from straintrace.execution import checkpointed, get_task_count
from straintrace.functions import dna
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import first_per_group

WINDOW_BASES = 4096

# (min, max): queries of at least min bases share one seed length, which is capped at max.
_SHARED_SEED_RANGE = (12, 20)
# To allow a mismatch, a seed is split into this many blocks and looked up with each masked in turn.
_SEED_BLOCKS = 4


@dataclass(frozen=True)
class Patterns:
    """Search patterns, one per distinct query and strand: `query, strand, pattern, seed_length`."""

    table: DataFrame
    seed_lengths: list[int]
    longest: int

    @classmethod
    def of(cls, kmers: DataFrame, seed_range: tuple[int, int]) -> "Patterns":
        """Build patterns from cleaned `kmer` values.

        A query shorter than the minimum of `seed_range` uses its full sequence as the seed.
        """
        min_seed_length, max_seed_length = seed_range
        queries = checkpointed(kmers.select(upper("kmer").alias("query")).distinct())
        length = F.length("query")
        longest, lengths = queries.agg(
            F.max(length), collect_set(least(length, lit(max_seed_length)))
        ).first()
        shared_length = min(
            (n for n in lengths if n >= min_seed_length), default=min_seed_length
        )
        strands = create_map(
            lit("+"), col("query"), lit("-"), dna.reverse_complement("query")
        )
        table = queries.select(
            "query",
            explode(strands).alias("strand", "pattern"),
            least(length, lit(shared_length)).alias("seed_length"),
        )
        return cls(
            table,
            sorted({min(n, shared_length) for n in lengths}) or [shared_length],
            longest or 1,
        )


def clean_kmers(kmers: DataFrame) -> DataFrame:
    """Remove non-base characters from `kmer` and drop rows with no bases."""
    return kmers.withColumn("kmer", dna.clean_bases("kmer")).dropna(subset="kmer")


def skipped_kmers(kmers: DataFrame) -> DataFrame:
    """Return the rows that `clean_kmers` drops, with a `reason` column."""
    reason = when(col("kmer").isNull(), "no sequence").otherwise(
        "no base in the sequence"
    )
    return kmers.filter(dna.clean_bases("kmer").isNull()).withColumn("reason", reason)


def seed_key(bases: Column) -> Column:
    """Hash a seed to a numeric join key for speed. Candidates are fully verified after the join."""
    return xxhash64(bases.cast("binary"))


def window_step(overlap: int) -> int:
    """Return a window stride large enough to keep the overhead from `overlap` small."""
    return max(WINDOW_BASES, 4 * overlap)


def subject_seeds(
    subjects: DataFrame, seed_lengths: list[int], overlap: int
) -> DataFrame:
    """Return each `seed` per `window`, with its `width`, 1-based position `at` and window `offset`.

    Windows are cast to binary because bytes allow random access, while characters require a scan.
    """
    step = window_step(overlap)
    window_regex = lit(f"(?=(.{{1,{step + overlap}}})).{{1,{step}}}")
    windows = subjects.select(
        "subject_id",
        posexplode(
            regexp_extract_all(dna.normalize_sequence("bases"), window_regex, 1)
        ).alias("no", "window"),
    ).repartition(get_task_count(subjects.sparkSession), "subject_id", "no")
    n_seeds = F.length("window") - col("width") + 1
    return (
        windows.select(
            "subject_id",
            (col("no").cast("long") * step).alias("offset"),
            coalesce("window", lit("")).cast("binary").alias("window"),
            explode(lit(seed_lengths)).alias("width"),
        )
        .filter(n_seeds > 0)
        .withColumn("at", explode(sequence(lit(1), n_seeds)))
        .withColumn("seed", seed_key(substring("window", col("at"), col("width"))))
    )


def find_matches(
    kmers: DataFrame, subjects: DataFrame, max_mismatches: int = 0
) -> DataFrame:
    """Return each row of cleaned `kmers` once per match, including overlapping matches.

    Adds `subject_id, strand, hit_start, hit_end, mismatches`. Coordinates are 1-based and
    inclusive, with start and end swapped on strand "-". Matching is case-insensitive, and N
    matches only N.
    """
    kmers = checkpointed(kmers.withColumn("query", upper("kmer")))
    return lookup_join(
        _find_matches(kmers, subjects, max_mismatches), kmers, ["query"]
    ).drop("query")


def best_matches(
    kmers: DataFrame, subjects: DataFrame, max_mismatches: int = 0
) -> DataFrame:
    """Add `n_matches` and the best match to each row of cleaned `kmers`, or nulls if unmatched.

    Matches rank by fewest mismatches, then lowest subject ID, lowest position and forward strand.
    """
    kmers = checkpointed(kmers.withColumn("query", upper("kmer")))
    order = struct("mismatches", "subject_id", least("hit_start", "hit_end"), "strand")
    best = first_per_group(
        _find_matches(kmers, subjects, max_mismatches), ["query"], order
    )
    best = checkpointed(best.withColumnRenamed("n_rows", "n_matches"))
    return lookup_join(kmers, best, ["query"], "left").drop("query")


def strand_coordinates(
    first: Column, last: Column, start_col: str, end_col: str
) -> list[Column]:
    """Return the start and end columns of an interval, swapped on the reverse strand."""
    is_forward = col("strand") == "+"
    return [
        when(is_forward, first).otherwise(last).alias(start_col),
        when(is_forward, last).otherwise(first).alias(end_col),
    ]


def _find_matches(
    kmers: DataFrame, subjects: DataFrame, max_mismatches: int
) -> DataFrame:
    if max_mismatches not in (0, 1):
        raise ValueError(
            "max_mismatches must be 0 or 1; use local alignment for looser matches"
        )
    patterns = Patterns.of(kmers, _SHARED_SEED_RANGE)
    overlap = patterns.longest - 1
    seed_index = patterns.table.select(
        "strand",
        "pattern",
        _seed_keys(col("pattern"), col("seed_length"), max_mismatches),
    )
    subject_positions = (
        subject_seeds(subjects, patterns.seed_lengths, overlap)
        .filter(col("at") <= window_step(overlap))
        .withColumn("ahead", substring("window", col("at"), patterns.longest))
        .select(
            "subject_id",
            (col("offset") + col("at")).alias("first"),
            "ahead",
            "width",
            _seed_keys(col("ahead"), col("width"), max_mismatches),
        )
    )
    length = F.length("pattern")
    candidate = substring("ahead", 1, length).cast("string")
    mismatches = when(candidate == col("pattern"), 0)
    if max_mismatches:
        # An exact seed match joins once per block, so deduplicate by keeping only block 0.
        keep_hit = (col("block") == 0) | (
            left(candidate, "width") != left("pattern", "width")
        )
        # For strings of equal length, an edit distance of 1 can only be a substitution.
        mismatches = when(keep_hit, levenshtein(candidate, "pattern", 1))
    forward_query = when(col("strand") == "+", col("pattern"))
    return (
        lookup_join(subject_positions, seed_index.drop("block"), ["seed"])
        .filter((F.length("ahead") >= length) & (mismatches >= 0))
        .select(
            forward_query.otherwise(dna.reverse_complement("pattern")).alias("query"),
            "subject_id",
            "strand",
            *strand_coordinates(
                col("first"), col("first") + length - 1, "hit_start", "hit_end"
            ),
            mismatches.alias("mismatches"),
        )
    )


def _seed_keys(bases: Column, width: Column, max_mismatches: int) -> Column:
    """Generate `block, seed` rows with the join keys for the first `width` bases.

    Seeds that differ at one position share a key when the block containing it is masked.
    """
    bases = bases.cast("binary")
    keys = [seed_key(substring(bases, 1, width))]
    if max_mismatches:
        bounds = [
            (width * i / _SEED_BLOCKS).cast("int") for i in range(_SEED_BLOCKS + 1)
        ]
        keys = [
            xxhash64(
                width * _SEED_BLOCKS + i,
                substring(bases, 1, start),
                substring(bases, end + 1, width - end),
            )
            for i, (start, end) in enumerate(pairwise(bounds))
        ]
    return posexplode(array(*keys)).alias("block", "seed")
