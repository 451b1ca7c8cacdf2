"""Synthetic input text files in which each location has a unique marker k-mer."""

import json
import random
from dataclasses import dataclass
from pathlib import Path

# Normalized region -> (raw country, raw region, marker k-mer, number of training samples).
LOCATIONS = {
    "uk": ("N", "UK", "ACCGTTAGGCTAACG", 30),
    "central europe": ("Holland", "C. Europe", "GGATCCTTAGCAATC", 16),
    "south america": ("Peru", "S. America.", "TTGCAGGACTCAGTA", 12),
}
MARKERS = {marker for _, _, marker, _ in LOCATIONS.values()}

# Small models and a small search grid keep a training run to a few seconds.
FAST_TRAINING_CONFIG = {
    "ranking_forest": {"n_estimators": 20, "max_depth": 4},
    "forest": {"n_estimators": 10, "max_depth": 4},
    "holdout_pcts": [30, 20],
    "search_grid": {"n_estimators": [8], "max_depth": [3, 4], "max_features": ["0.9"]},
    "n_folds": 2,
}


@dataclass(frozen=True)
class SyntheticDataset:
    """Paths to the generated files."""

    train_metadata: str
    test_metadata: str
    train_counts: str
    test_counts: str
    subjects: str
    config: str

    def locations(self) -> list[str]:
        """Return the paths of the train and test metadata and count files."""
        return [
            self.train_metadata,
            self.test_metadata,
            self.train_counts,
            self.test_counts,
        ]

    def options(self) -> list[str]:
        """Return the four input paths as command-line options."""
        names = ("train-metadata", "test-metadata", "train-counts", "test-counts")
        return [
            f"--{name}={path}"
            for name, path in zip(names, self.locations(), strict=True)
        ]


def write(output_dir: Path) -> SyntheticDataset:
    """Write the dataset. The test matrix is transposed, and one marker is in no subject sequence."""
    rng = random.Random(1)
    noise_kmers = ["".join(rng.choices("ACGT", k=15)) for _ in range(16)]
    kmers = [*noise_kmers, *sorted(MARKERS), "CCCCCCCCCCCCC"]
    file_contents = {}
    for cohort, first_accession in (("train", 100), ("test", 900)):
        origins = [
            location
            for location in LOCATIONS.values()
            for _ in range(location[3] if cohort == "train" else 5)
        ]
        metadata = ["Accession,Country,Region,Year,Stx,PT"]
        matrix = [["", *kmers]]
        for accession, (country, region, marker, _) in enumerate(
            origins, start=first_accession
        ):
            kmer_counts = {
                kmer: rng.randrange(10, 40)
                for kmer in [marker, *rng.sample(noise_kmers, 8)]
            }
            metadata.append(f"SRR{accession},{country},{region},2018, stx2a, PT8")
            matrix.append(
                [f"SRR{accession}", *(str(kmer_counts.get(kmer, 0)) for kmer in kmers)]
            )
        lines = zip(*matrix, strict=True) if cohort == "train" else matrix
        file_contents[f"{cohort}_metadata"] = "\r\n".join(metadata)
        file_contents[f"{cohort}_counts"] = (
            "\n".join("\t".join(line) for line in lines) + "\n"
        )
    file_contents["subjects"] = (
        ">phage one\nTTACCGTTAG\nGCTAACGTT\n>plasmid\nGATTGCTAAGGATCC\n"
    )
    file_contents["config"] = json.dumps(FAST_TRAINING_CONFIG)
    for name, text in file_contents.items():
        (output_dir / name).write_bytes(text.encode())
    return SyntheticDataset(**{name: str(output_dir / name) for name in file_contents})
