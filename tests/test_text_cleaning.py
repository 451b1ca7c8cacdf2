"""Test text rules and cleaning steps against hand-computed results. Misspellings are synthetic."""

import pytest

from straintrace.functions.text import canonicalize_tokens, normalize
from straintrace.operators import cleaning, corrections
from straintrace.rules import PREFERRED_STX, Update
from tests.support import rows


def values(table, *texts):
    return table(enumerate(texts), "no int, value string")


def column(df):
    return [row[1] for row in rows(df)]


def test_text_normalization(table):
    cases = {
        "  S.   Europe. ": "s. europe",
        "a..": "a.",
        "A .": "a ",
        "\xa0É\t\u3000b.\u2028": "é b",
        "#N/A": "#n/a",
        None: "",
    }
    assert column(values(table, *cases).select("no", normalize("value"))) == list(
        cases.values()
    )


def test_lowercasing_is_locale_independent(spark, table):
    locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert column(values(table, "ÉIRE").select("no", normalize("value"))) == [
            "éire"
        ]
    finally:
        locale.setDefault(original_locale)


def test_canonicalize_tokens_is_idempotent(table):
    cases = {
        "STX1A  stx2c": "stx2c stx1a",
        "stx2c stx2a stx1a": "stx1a stx2a stx2c",
        "stx2a stx2a": "stx2a stx2a",
        " ": "",
        None: None,
    }
    canonical_expr = canonicalize_tokens("value", PREFERRED_STX)
    for expr in (canonical_expr, canonicalize_tokens(canonical_expr, PREFERRED_STX)):
        assert column(values(table, *cases).select("no", expr)) == list(cases.values())


def test_recoding_does_not_chain_but_updates_do(table):
    df = values(table, "x", "y", None)
    assert column(cleaning.recode_values(df, {"value": {"x": "y", "y": "z"}})) == [
        "y",
        "z",
        None,
    ]
    updates = [Update("value", "x", "y"), Update("value", "y", "z")]
    assert rows(corrections.apply_updates(df, updates)) == [
        (0, "z", 2),
        (1, "z", 1),
        (2, None, 0),
    ]


def test_replaced_values_exclude_values_reintroduced_by_later_update():
    updates = [Update("c", "x", "y"), Update("c", "w", "x")]
    assert corrections.get_replaced_values(updates) == {("c", "w")}


def test_trailing_dot_is_stripped_from_alias_before_recoding(table):
    df = table(
        [("U.S.A.", "N. America"), ("USA", None)], "country string, region string"
    )
    recoded_df = cleaning.recode_values(cleaning.normalize_text(df, df.columns))
    assert rows(recoded_df) == [("u.s.a", "north america"), ("united states", "")]


def test_empty_and_untypable_results_are_not_sentinels(table):
    df = cleaning.normalize_text(
        values(table, " none", "Unknown", "untypable", None), ["value"]
    )
    assert column(cleaning.drop_sentinels(df, ["value"])) == ["untypable", ""]


@pytest.mark.usefixtures("any_size")
def test_merge_rare_classes_at_count_and_frequency_thresholds(table):
    sizes = {
        "test": {"four": 4, "five": 5, "rest": 91},
        "train": {"nine": 9, "ten": 10, "rest": 981},
    }
    samples = [
        (cohort, name)
        for cohort in sizes
        for name, n in sizes[cohort].items()
        for _ in range(n)
    ]
    df = table(samples, "cohort string, region string")

    def get_class_counts(**options):
        merged_df = cleaning.merge_rare_classes(df, ["region"], **options)
        return [row[1:] for row in rows(merged_df.groupBy("cohort", "region").count())]

    train_counts = [("other_region", 9), ("rest", 981), ("ten", 10)]
    assert get_class_counts() == [
        ("five", 5),
        ("other_region", 4),
        ("rest", 91),
        *train_counts,
    ]
    assert get_class_counts(fit_on="train") == [
        ("other_region", 9),
        ("rest", 91),
        *train_counts,
    ]
