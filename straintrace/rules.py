"""Domain constants for the surveillance scheme: field names, misspellings and null markers.

Operators use these as default arguments, so other schemes can override them.
"""

from typing import NamedTuple

SEED = 42

TRAIN = "train"
TEST = "test"

TARGETS = ("region", "country")
TYPING_FIELDS = ("stx", "pt")
TEXT_FIELDS = ("country", "region", "stx", "pt")
DESCRIPTION_FIELDS = ("country", "region", "sample_year", "stx", "pt")

# Missing-value placeholders written by spreadsheets and DataFrame libraries; matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps normalised location aliases and misspellings to their canonical names.
LOCATION_ALIASES = {
    "country": {
        "n": "uk",
        "wales": "uk",
        "scotland": "uk",
        "england": "uk",
        "northen ireland": "uk",
        "portgual": "portugal",
        "saudia arabia": "saudi arabia",
        "holland": "netherlands",
        "usa": "united states",
        "u.s.a.": "united states",
        "united states of america": "united states",
        "republic of ireland": "ireland",
        "philipines": "philippines",
    },
    "region": {
        "s. america": "south america",
        "n. america": "north america",
        "c. europe": "central europe",
    },
}

# Normalised typing results that exclude a sample from model training.
SENTINELS = ("none", "unknown", "nan")

# Raw typing results that exclude a sample from the surveillance tables.
UNTYPED = {"stx": ("-", "NA"), "pt": ("untypable", "#N/A", "NA")}


class Update(NamedTuple):
    """Set `column` to `new` wherever it equals `old`."""

    column: str
    old: str
    new: str


# Analyst-defined corrections. Order matters: Wales becomes N, which then becomes UK.
CORRECTIONS = (
    Update("country", "Portgual", "Portugal"),
    Update("country", "Wales", "N"),
    Update("country", "N", "UK"),
    Update("stx", "stx2a stx2c stx1a", "stx1a stx2a stx2c"),
    Update("stx", "stx1a stx2c", "stx2c stx1a"),
    Update("stx", "stx1a stx2a", "stx2a stx1a"),
)

# Known data entry errors. N is also corrected, but it is the standard code for a domestic sample.
MISSPELLINGS = {
    "country": ("Portgual", "Wales"),
    "stx": ("stx2a stx2c stx1a", "stx1a stx2c", "stx1a stx2a"),
}

# Shiga toxin subtypes, and the two profiles that are not conventionally written in sorted order.
STX_SUBTYPES = ("stx1a", "stx1c", "stx2a", "stx2c", "stx2d")
PREFERRED_STX = ("stx2c stx1a", "stx2a stx1a")

# Raw metadata values that identify a domestic sample.
DOMESTIC_VALUES = {"region": "UK", "country": "N"}

# Prefix of sample accessions; matched case-insensitively.
ACCESSION_PREFIX = "srr"
