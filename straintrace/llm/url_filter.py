"""URL allowlist and blocklist filtering by host and path rules, joined on short hash prefixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed, collect_bounded
from straintrace.llm.columns import as_text, quoted_col, pack, unpack
from straintrace.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")
MAX_RULE_SHAPES = 100_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return one row per distinct key and URL, with its `host`, `path`, `rule` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. A rule
    `(verdict, host, path)` matches its host and all subdomains if its path is a prefix of the URL's.
    Precedence goes to the longest rule, then the longer host, then `block`. If no rule matches,
    `rule` is null and the verdict is `default`. This includes null and empty URLs and those without
    `://`, whose host and path are empty. Null keys are treated as regular keys, and other columns
    are ignored. A null rule path is treated as empty; rules without a host or verdict are skipped.

    URLs are exploded only to the host depths and path lengths present in the rules, so very long
    URLs produce no extra rows. The rule table may be of any size.
    """
    if default not in VERDICTS:
        raise InputError(f"the default verdict must be one of {VERDICTS}")
    hashed_rules = checkpointed(_hash_rules(rules, prefix_bytes))
    shapes = collect_bounded(
        hashed_rules.select("depth", "path_length", "verdict").distinct(),
        MAX_RULE_SHAPES,
        "rule shapes",
    )
    if unknown_verdicts := {shape.verdict for shape in shapes} - set(VERDICTS):
        raise InputError(
            f"rules have verdicts other than {VERDICTS}: {sorted(unknown_verdicts)}"
        )

    host, path = (
        regexp_extract(as_text(quoted_col(url)), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        quoted_col(key).alias("key"),
        quoted_col(url).alias("url"),
        _lowercase_ascii(host).alias("host"),
        path.alias("path"),
    )
    expressions = _build_lookup_expressions(
        sorted({shape.depth for shape in shapes}),
        sorted({shape.path_length for shape in shapes}),
    )
    exploded = parsed.withColumn(
        "digest", explode_outer(transform(expressions, _sha256_digest))
    )
    candidates = lookup_join(
        exploded.withColumn("prefix", _hash_prefix(col("digest"), prefix_bytes)),
        hashed_rules.select("prefix", "rule_digest", "precedence"),
        ["prefix"],
        "left",
    )
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    return (
        candidates.groupBy(*parsed.columns)
        .agg(F.max(match_precedence).alias("winner"))
        .select(
            col("key").alias(key),
            col("url").alias(url),
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Return the rows whose URL is allowed by `evaluate_url_rules`, unchanged."""
    urls = pages.select(lit(0).alias("page_id"), as_text(quoted_col(url)).alias("url"))
    blocked = evaluate_url_rules(urls, rules, default=default).filter(
        col("verdict") == "block"
    )
    packed = pack(pages, url=as_text(quoted_col(url)))
    allowed = lookup_join(
        packed, checkpointed(blocked.select("url")), ["url"], "left_anti"
    )
    return unpack(allowed, {})


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lowercase_ascii(col("host"))
    path = as_text(col("path"))
    rule = concat(host, path)
    # A path without a leading slash matches no URL and would be mistaken for part of the host.
    is_valid = (
        (host != "")
        & col("verdict").isNotNull()
        & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid)
        .select(
            _hash_prefix(_sha256_digest(rule), prefix_bytes).alias("prefix"),
            _sha256_digest(rule).alias("rule_digest"),
            struct(F.length(rule), F.length(host), rule.alias("rule"), "verdict").alias(
                "precedence"
            ),
            size(split(host, r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
            "verdict",
        )
        .distinct()
    )


def _build_lookup_expressions(
    depths: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Concatenate each host suffix (`depths` labels) with each path prefix (`path_lengths` chars)."""
    suffixes = transform(
        lit(depths).cast("array<int>"),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left(col("path"), length)
    )
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(
                array_distinct(prefixes), lambda prefix: concat(suffix, prefix)
            ),
        )
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _sha256_digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return substring(digest, 1, n_bytes)
