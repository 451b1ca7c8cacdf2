"""Synthetic training data for bootstrapping the PII tagger.

All names, numbers and filler words are generated from random letters and digits. The data teaches
the tagger corpus-independent token shapes and cue words, and can be extended with labelled lines
from the real corpus.
"""

import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from straintrace.execution import local_table
from straintrace.llm.span_tagger import Span
from straintrace.rules import SEED

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # is a digit, ^ an uppercase letter, <w> a word, <W> a capitalised word,
# <n> a small number, <hex> a digest, and <key> or <KEY> an alphanumeric string. {} marks a value.
_VALUE_TEMPLATES = {
    "name": ("<W> <W>", "<W> <W>", "<W> ^. <W>", "<W> <W>-<W>", "<W>"),
    "address": (
        *(
            f"<n> <W> {suffix}"
            for suffix in ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
        ),
        "<n> <W> <W> Street",
        "<n> rue <W>",
        "Calle <W> <n>",
    ),
    "contact": (
        "(###) ###-####",
        "+# (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0### ### ####",
        "<w> [at] <w> [dot] com",
    ),
    "account": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "###-##-####",
        "^^## #### #### #### #### ##",
    ),
    "secret": ("<hex>", "<key>", "<KEY>"),
    "birth_date": ("##/##/19##", "19##-##-##", "##.##.19##"),
}
_CONTEXT_TEMPLATES = {
    "name": (
        *(f"{title} {{}}" for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Mr", "Prof.")),
        *(
            f"{title} {{}}"
            for title in ("Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
        ),
        "my name is {}",
        "Name: {}",
        "Dear {},",
        "Regards, {}",
        "signed by {}",
    ),
    "address": ("{}", "{}", "lives at {}", "Address: {}"),
    "contact": ("{}", "{}", "call {}", "Phone: {}", "Tel. {}"),
    "account": ("{}", "{}", "{}", "account {}", "card number {}", "SSN: {}", "IBAN {}"),
    "secret": (
        "{}",
        "{}",
        'token = "{}"',
        'TOKEN = "{}"',
        "token: {}",
        "api_key={}",
        'secret = "{}"',
        "password: {}",
        "password={}",
        "password is {}",
        "Bearer {}",
    ),
    "birth_date": ("born on {}", "born {}", "DOB: {}", "date of birth: {}"),
}
_NON_PII_TEMPLATES = (
    "version #.#.#",
    "version #.",
    "^^ ^^-^^ #.#.",
    "in 19##",
    "(20##)",
    "19##-20##",
    "on 20##-##-##",
    "##/##/20##",
    "at ##:##",
    "$#,###.##",
    "<n>",
    "<n>%",
    "######",
    "pages <n>-<n>",
    "<n> <W> <w>",
    "<n> <W> <W>",
    "<n> <n> <n> <n>",
    "<n>.<n>.<n>.<n>",
    "<w>.##@<w>#.<w>.com",
    "https://<w>.org/<w>/####",
    "commit <hex>",
    '<w> = "<w>"',
    "<W>: <W> <w>",
    "<W> <W> <W>",
    "the <W> <W>",
    "the ^^^ <W>",
    "is <W> <w>",
    "by <W> <W>",
    "at <W>",
    "on <W>",
    "^. <W> <w>",
    "the name of",
    "a token is",
    "the password",
    "the road",
    "my account",
    "a number of",
)
_SPAM_TEMPLATES = (
    "<W>",
    "<W>",
    "<W>.",
    "<W>,",
    "^",
    "^.",
    "The",
    "Of",
    "At",
    "On",
    "Is",
    "In",
    "By",
)
_NOISE_TOKENS = ("!!", "...", "###", "***", "%%%", "&&&", "$$$", " |", " -", ";", ")")


def generate_starter_examples(
    spark: SparkSession, n_lines: int = 2000, seed: int = SEED
) -> DataFrame:
    """Generate synthetic `text, spans` rows; about half are hard negatives that resemble PII."""
    rng = random.Random(seed)
    return local_table(
        spark, (generate_labelled_line(rng) for _ in range(n_lines)), SCHEMA
    )


def generate_labelled_line(rng: random.Random) -> tuple[str, list[Span]]:
    """Return a line and its spans: PII or non-PII phrases in filler of random case and noise."""
    case_fn = rng.choices((str.lower, str.capitalize, str.upper), (8, 1, 1))[0]
    noise = rng.choice(_NOISE_TOKENS) if rng.random() < 0.2 else ""
    line = _generate_prose(rng, case_fn, noise, rng.randint(0, 5), fresh=True)
    spans = []
    draw = rng.random()
    if draw < 0.03:
        line += f" {_fill_template(rng.choice(_SPAM_TEMPLATES), rng)}" * rng.randint(
            40, 100
        )
    elif draw < 0.45:
        line += f" {_fill_template(rng.choice(_NON_PII_TEMPLATES), rng)}"
    else:
        for kind in rng.choices(("name", *_VALUE_TEMPLATES), k=1 if draw < 0.9 else 2):
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
            line = f"{line} {prefix}".lstrip()
            value = _fill_template(rng.choice(_VALUE_TEMPLATES[kind]), rng)
            spans.append((kind, len(line), len(line) + len(value)))
            line += value + suffix
        case_fn = str.lower if case_fn is str.capitalize else case_fn
    punctuation = rng.choice(("", "", "", ",", "."))
    trailing_text = _generate_prose(
        rng, case_fn, noise, rng.randint(0, 4), fresh=punctuation == "."
    )
    return f"{line}{punctuation}{noise} {trailing_text}".strip(), spans


def _generate_prose(
    rng: random.Random, case_fn: Callable, noise: str, n_words: int, fresh: bool
) -> str:
    words = []
    for _ in range(n_words):
        word = case_fn(_random_word(rng, 1))
        punctuation = rng.choices(("", ",", "."), (7, 1, 2))[0]
        words.append(
            (word[0].upper() + word[1:] if fresh else word) + punctuation + noise
        )
        fresh = punctuation == "."
    return " ".join(words)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "<w>": lambda: _random_word(rng, 3),
        "<W>": lambda: _random_word(rng, 3).capitalize(),
        "<n>": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "<hex>": lambda: rng.randbytes(rng.choice((16, 20, 32))).hex(),
        "<key>": lambda: _random_key(rng, string.ascii_letters),
        "<KEY>": lambda: _random_key(rng, string.ascii_uppercase),
    }
    return re.sub(r"[#^]|<\w+>", lambda match: generators[match[0]](), template)


def _random_key(rng: random.Random, letters: str) -> str:
    return "".join(rng.choices(letters + string.digits, k=rng.randint(12, 32)))


def _random_word(rng: random.Random, min_length: int) -> str:
    """Return a random word, avoiding two-letter ones, which would recur and be learned as cues."""
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.choice((min_length, *range(3, 11))))
    )
