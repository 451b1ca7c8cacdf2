"""Generate a small data directory of edge-case values, with one hot key in every table.

All data is synthetic, including the malformed lines and misspellings.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straintrace.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

COUNTRIES = ["N"] * 8 + [
    "Wales",
    " Wales\t",
    "Portgual",
    "U.S.A.",
    "u.s.a..",
    "ÖLAND",
    "A .",
    "NA",
]
REGIONS = ["UK"] * 6 + [
    "C.\xa0 Europe",
    "c. europe.",
    "uk",
    "\u2003",
    "#N/A",
    "Ünter",
    "𝔄sia",
]
STX = [
    "stx2a",
    " stx1a stx2a",
    "stx1a stx2c",
    "STX2C\tstx1a",
    "stx2a stx2c stx1a",
    "stx2d stx2d",
]
STX += ["stx2a.", "none .", "-", "NA", "nan", " NaN", ""]
PT = ["PT8", "PT8", " PT 8", "PT21\n", "pt8", "untypable", "Unknown", "#N/A", ""]
KMERS = [
    "AAAAAA",
    "ACGCGT",
    "acgcgt",
    '"GATTACA"',
    "GATTACA",
    "GATTACA",
    "NNAC",
    "123",
    "",
    None,
]
KMERS += ["TTGACCGATAGGCTAGCATG\r", "CCGTA-GGCTTAACGGAT"]


def write(data_dir: Path) -> str:
    """Write all tables to `data_dir`, each shuffled and split across three files."""
    for name in SCHEMAS:
        luck = random.Random(name)
        records = list(_BUILDERS[name](luck))
        luck.shuffle(records)
        for part in range(3):
            write_part(data_dir, name, part, records[part::3])
    return str(data_dir)


def write_part(data_dir: Path, name: str, part: int, records: list[tuple]) -> None:
    """Write one Parquet part file for table `name` in `data_dir`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def _choice_or_none(luck, values):
    return luck.choice([*values, None])


def _random_accession(luck, sample_no):
    return luck.choice(
        [f"SRR{sample_no}"] * 8 + [f"srr{sample_no}", f"\u00a0SRR{sample_no} "]
    )


def _assign_cohort(sample_no):
    return "test" if sample_no % 4 == 0 else "train"


def _build_sample_metadata(luck):
    for row_no in range(600):
        sample_no = 1 if row_no % 3 == 0 else luck.randrange(160)
        accession = None if row_no % 50 == 7 else _random_accession(luck, sample_no)
        location = (_choice_or_none(luck, COUNTRIES), _choice_or_none(luck, REGIONS))
        subtypes = (_choice_or_none(luck, STX), _choice_or_none(luck, PT))
        year = _choice_or_none(luck, [2014, 2019])
        yield (
            row_no * 3 - 50,
            _assign_cohort(sample_no),
            accession,
            *location,
            year,
            *subtypes,
        )


def _build_kmer_counts(luck):
    for sample_no in range(1, 140):
        cohort = _assign_cohort(sample_no)
        has_correlated_pair = luck.random() < 0.5
        counts = {
            kmer_id: luck.randrange(1, 60) for kmer_id in luck.sample(range(10, 60), 8)
        }
        # Two co-occurring k-mers, one mutually exclusive with them, and one specific to each cohort.
        counts |= {1: 900, 2: 1800} if has_correlated_pair else {3: 2700}
        counts[70 if cohort == "train" else 71] = luck.choice([5, 0])
        if sample_no % 20 in (3, 4):
            counts = dict.fromkeys(luck.sample(sorted(counts), 2), luck.choice([0, 4]))
        for kmer_id, n in counts.items():
            for batch in range(80 if sample_no == 1 else 1):
                yield (
                    _random_accession(luck, sample_no),
                    cohort,
                    batch * 5000 - 9000,
                    kmer_id,
                    n,
                )
        yield (
            f"SRR{sample_no}",
            cohort,
            3,
            luck.choice([4, 10]),
            luck.choice([None, 0, -7]),
        )


def _build_kmers(luck):
    return enumerate(KMERS, start=1)


def _number_lines(lines_by_file):
    for name, lines in lines_by_file.items():
        first_line_no = 2 if "headless" in name else 1
        for line_no, text in enumerate(lines, start=first_line_no):
            yield (name, "test" if "test" in name else "train", line_no, text)


def _build_metadata_lines(luck):
    header = "Accession,Country,Region,Year,Stx,PT"
    data_lines = [
        f"{_random_accession(luck, sample_no)},{luck.choice(COUNTRIES)},UK,2015,{luck.choice(STX)},PT8"
        for sample_no in range(140, 200)
    ]
    return _number_lines(
        {
            "a.csv": [
                header,
                *data_lines,
                "",
                "\r",
                "SRR7,N",
                "SRR8,N,UK,20x5,stx2a,PT8,extra",
            ],
            "B.csv": [
                f"\ufeff{header}\r",
                'SRR150,"Isle, ""The""",UK, 2016 ,NA,"NA"\r',
                ",,,,,\r",
            ],
            "c_test.csv": [
                'PT,"Accession",PT,Year',
                "P1,SRR9,P2,1234567890",
                'P"1,SRR10,,-5',
            ],
            "d.csv": [
                header,
                'SRR11,"N,UK,2015,stx2a,PT8',
                'SRR12,"N"",UK',
                "SRR13, NA,null,٢٠",
            ],
            "e.csv": ["Run,Country", "SRR14,N"],
            "headless.csv": ["SRR15,N,UK,2015,stx2a,PT8"],
        }
    )


def _build_matrix_lines(luck):
    sample_ids = [f"SRR{sample_no}" for sample_no in range(135, 190)]
    wide_lines = [
        "\t".join(
            [
                kmer,
                *(
                    luck.choice(["0", "0", "3", "007", "", "NA", "?"])
                    for _ in sample_ids
                ),
            ]
        )
        for kmer in ["AAAAAA", "GATTACA", "TTTT", "acgcgt"] * 10
    ]
    return _number_lines(
        {
            "wide.tsv": ["\t".join(["kmer", *sample_ids]), *wide_lines, "SRR1\t5", ""],
            "twice_test.tsv": [
                "\tSRR9\tSRR9\t srr4\r",
                "ACGCGT\t1\t2\t1234567890\r",
                "\t4\t0\t-1",
            ],
            "turned.tsv": [
                "id\tAAAAAA\tCC",
                " SRR3\t2\t0",
                "sRr7\t0\t0",
                "SRR7",
                "SRR13\t1.5\t9",
            ],
            "header_only.tsv": ["kmer\tSRR1\tSRR2"],
            "no_columns.tsv": ["", "AAAAAA", "AAAAAA\t1"],
            "headless.tsv": ["AAAAAA\t1"],
        }
    )


def _build_subject_sequences(luck):
    padding = "".join(luck.choices("ACGT", k=4090))
    return {
        "long": f"{padding}TTGACCGATAGGCTAGCATG{padding}CATGCTAGCCTATCGGTCAA",
        "Z": "aaaaaaaaACGCGTnnacgtnnTGTAATC",
        "a": "é😀GATTACA\nGATRACACCGTAGGCTTTACGGAT",
        "cut": "GATTAC",
        "empty": "",
        "null": None,
    }.items()


def _build_kmer_scores(luck):
    importances = [0.0, 1 / 64, 1 / 64, 1 / 32, 1 / 16, 1 / 8] * 3 + [NAN, INF, -1.0]
    for run_id, size in {1: 72, 2: 14, 3: 4, 7: 30}.items():
        for kmer_id in luck.sample(range(1, max(size + 1, 16) + run_id * 8), size):
            importance = luck.choice(importances)
            yield from [
                (run_id, kmer_id, _choice_or_none(luck, [importance] * 9))
            ] * luck.choice([1, 1, 3])
    yield from [(5, kmer_id, 1 / 16) for kmer_id in range(1, 13)]
    yield from [(8, 11, 0.99), (8, 12, 0.01), (9, 1, None)]


def _build_hit_lines(luck):
    for run_id, size in {5: 90, 8: 20}.items():
        for line_no in range(1, size):
            query_id = luck.choice(
                ["kmer_GATTACA", "kmer_GATTACA", "kmer_acgcgt", "kmer_CCC"]
            )
            fields = [query_id, luck.choice("abB"), "96.5", "7", "0", "0", "1", "7"]
            fields += [
                luck.choice(["9", "30"]),
                "15",
                "2e-05",
                luck.choice(["62", "62.0", "14.4"]),
            ]
            if luck.random() < 0.3:
                fields[luck.randrange(12)] = luck.choice(
                    ["", "-1", "NaN", " 7", "9" * 19, "1\t2"]
                )
            text = "\t".join(fields)
            yield (
                run_id,
                line_no,
                luck.choice([text] * 5 + [f"{text}\r", "# no hits", ""]),
            )


def _build_logged_predictions(luck):
    labels = ["uk", "uk", "uk", "UK", "uk ", "", "a.b`c", "true_label"]
    for run_id, size in {1: 200, 2: 16, 3: 1}.items():
        for target in ("region", "country"):
            for _ in range(size):
                yield (
                    run_id,
                    target,
                    "SRR1",
                    _choice_or_none(luck, labels),
                    _choice_or_none(luck, [*labels, "never"]),
                )
    yield (4, "region", "SRR1", None, "uk")


def _build_search_trials(luck):
    scores_by_run = {
        1: [0.5, 0.75] * 8 + [NAN, INF, None],
        2: [0.5, 0.5 + 1e-13],
        3: [NAN],
    }
    for run_id, scores in scores_by_run.items():
        for candidate_no in range(10):
            for fold_no in luck.sample(range(5), luck.choice([1, 2, 5])):
                params = (
                    _choice_or_none(luck, [100, 200]),
                    _choice_or_none(luck, [10]),
                    _choice_or_none(luck, ["sqrt"]),
                    2,
                    1,
                )
                durations = (
                    _choice_or_none(luck, [1.5, 2.5, INF]),
                    _choice_or_none(luck, [0.25, NAN]),
                )
                trial = (
                    run_id,
                    candidate_no,
                    fold_no,
                    *params,
                    luck.choice(scores),
                    *durations,
                )
                yield from [trial] * luck.choice([1, 2])


_BUILDERS = {
    "sample_metadata": _build_sample_metadata,
    "kmer_counts": _build_kmer_counts,
    "kmers": _build_kmers,
    "metadata_lines": _build_metadata_lines,
    "matrix_lines": _build_matrix_lines,
    "subject_sequences": _build_subject_sequences,
    "kmer_scores": _build_kmer_scores,
    "hit_lines": _build_hit_lines,
    "logged_predictions": _build_logged_predictions,
    "search_trials": _build_search_trials,
}
