"""Test sequence search and alignment against brute-force references on synthetic DNA."""

import random
import re

import pytest

from straintrace.operators.alignment import GAP, MATCH, MISMATCH, best_alignments
from straintrace.operators.sequence_search import clean_kmers, find_matches
from straintrace.queries.sequences import align_with_gaps
from straintrace.queries.sequences_sql import ANNOTATE_TOP_KMERS
from straintrace.sources.tables import SCHEMAS, read_table
from tests.support import opposite, rows, run_sql


def generate_dna(rng, length, alphabet="ACGT"):
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture
def search(table):
    def run(operator, kmers, subjects, **options):
        return operator(
            clean_kmers(table(enumerate(kmers), SCHEMAS["kmers"])),
            table(subjects.items(), SCHEMAS["subject_sequences"]),
            **options,
        )

    return run


def brute_force_matches(kmers, subjects, max_mismatches):
    for kmer_id, kmer in enumerate(kmers):
        query = re.sub("[^ACGTN]", "", (kmer or "").upper())
        for strand, pattern in (
            {"+": query, "-": opposite(query)}.items() if query else ()
        ):
            for subject_id, bases in subjects.items():
                for start in range(len(bases or "") - len(pattern) + 1):
                    mismatches = sum(
                        base != bases[i].upper()
                        for i, base in enumerate(pattern, start)
                    )
                    hit_coords = (start + 1, start + len(pattern))[
                        :: 1 if strand == "+" else -1
                    ]
                    if mismatches <= max_mismatches:
                        yield (kmer_id, subject_id, strand, *hit_coords, mismatches)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("allowed", [0, 1])
def test_matches_equal_brute_force(search, allowed):
    rng = random.Random(5)
    long_seq = generate_dna(rng, 700, "AAACGTacgt")
    malformed_seq = "ßa😀" + generate_dna(rng, 150, "ATNn\nR")
    subjects = {"long": long_seq, "odd": malformed_seq, "short": "A", "null": None}
    kmers = [
        long_seq[start : start + rng.randrange(13, 30)] for start in range(0, 690, 23)
    ]
    kmers += [f"{kmer[:pos]}N{kmer[pos + 1 :]}" for pos, kmer in enumerate(kmers)]
    kmers += ["A", "AAAA", "AAAA", "ACGT", "n-a-n", "12", None]
    matches_df = search(find_matches, kmers, subjects, max_mismatches=allowed)
    columns = ["kmer_id", "subject_id", "strand", "hit_start", "hit_end", "mismatches"]
    assert rows(matches_df.select(columns)) == rows(
        brute_force_matches(kmers, subjects, allowed)
    )


def test_empty_catalogue_returns_no_hits(search):
    assert search(find_matches, ["7"], {"s": "ACGT"}).isEmpty()
    assert search(best_alignments, [], {"s": "ACGT"}).isEmpty()


def best_local_alignment_score(pattern, bases):
    prev_row, best_score = [0] * (len(bases) + 1), 0
    for query_base in pattern:
        row = [0]
        for pos, base in enumerate(bases):
            diagonal_score = prev_row[pos] + (MATCH if query_base == base else MISMATCH)
            row.append(max(0, diagonal_score, prev_row[pos + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@pytest.mark.usefixtures("any_size")
def test_alignment_scores_match_smith_waterman(search):
    rng = random.Random(9)
    bases = generate_dna(rng, 900)
    kmers = []
    for start in [*range(0, 850, 37), 855]:
        left = bases[start : start + 20]
        right = bases[start + rng.randrange(20, 23) : start + 45]
        kmer = left + generate_dna(rng, rng.randrange(3)) + right
        kmers.append(rng.choice([kmer, opposite(kmer)]))
    for hit in search(best_alignments, kmers, {"s": bases}).collect():
        first, last = sorted([hit.hit_start, hit.hit_end])
        orient = str if hit.hit_start < hit.hit_end else opposite
        matches = round(hit.pct_identity * hit.align_length / 100)
        gaps = hit.align_length - matches - hit.mismatches
        score = MATCH * matches + MISMATCH * hit.mismatches + GAP * gaps
        aligned_query = orient(hit.kmer[hit.query_start - 1 : hit.query_end])
        assert score == best_local_alignment_score(orient(hit.kmer), bases)
        assert score == best_local_alignment_score(
            aligned_query, bases[first - 1 : last]
        )


def test_long_insertions_align_with_single_gap(search):
    rng, sizes = random.Random(4), (8, 9, 12, 19)
    kmers = [generate_dna(rng, 100) for _ in sizes]
    subjects = {
        f"s{size}": generate_dna(rng, 80)
        + kmer[:50]
        + "N" * size
        + kmer[50:]
        + generate_dna(rng, 80)
        for size, kmer in zip(sizes, kmers, strict=True)
    }
    hits = search(best_alignments, kmers, subjects).orderBy("kmer_id").collect()
    for size, hit in zip(sizes, hits, strict=True):
        assert (hit.align_length, hit.mismatches, hit.gap_opens) == (100 + size, 0, 1)
        assert 100 * MATCH + size * GAP == best_local_alignment_score(
            hit.kmer, subjects[hit.subject_id]
        )


def test_alignment_fields(search):
    left = "ACCGTTAGGCTAACGT"
    right = "GGATCCTTAGCAATCA"
    subjects = {"gap": f"TT{left}CC{right}TT", "other": "A" * 40}
    kmers = [left + right, "CCCC" + opposite(left).lower(), "CGCGCGCGCGCGCG"]
    hits = search(best_alignments, kmers, subjects).orderBy("kmer_id").collect()
    assert hits[0][2:11] == ("gap", 94.118, 34, 0, 1, 1, 32, 3, 36)
    assert hits[1][2:11] == ("gap", 100.0, 16, 0, 0, 5, 20, 18, 3)
    assert hits[1].bit_score == pytest.approx(30.67, abs=0.01)
    assert hits[1].evalue == pytest.approx(20 * 78 * 2 ** -hits[1].bit_score)
    assert set(hits[2][2:]) == {None}


def test_exact_hits_are_full_length_alignments(spark, medium_dir):
    alignments = (
        align_with_gaps(spark, medium_dir).orderBy("run_id", "top_rank").collect()
    )
    exact_hits = rows(run_sql(ANNOTATE_TOP_KMERS, medium_dir))
    assert [row[:4] for row in alignments] == [row[:4] for row in exact_hits]
    for hit, (*_, subject_id, start, end) in zip(alignments, exact_hits, strict=True):
        if subject_id:
            assert (hit.pct_identity, hit.align_length) == (100.0, len(hit.kmer))
            assert (hit.subject_id, hit.hit_start, hit.hit_end) == (
                subject_id,
                start,
                end,
            )


def test_aligns_catalogue_kmers_with_mismatches_or_gaps(spark, medium_dir):
    subjects_df = read_table(spark, medium_dir, "subject_sequences")
    kmers_df = clean_kmers(read_table(spark, medium_dir, "kmers"))
    alignments = best_alignments(kmers_df, subjects_df).collect()
    assert any(hit.gap_opens for hit in alignments) and any(
        hit.mismatches for hit in alignments
    )
