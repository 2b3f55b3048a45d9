import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from wardlens.functions import clinical, numbers, text, times
from wardlens.session import create_small_dataframe


def evaluate(spark, column_fn, data_type, cases):
    """Apply a column function to each case (a single argument or a tuple of arguments)."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [f"a{index}" for index in range(len(rows[0]))]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} {data_type}" for name in columns)
    )
    results = df.select(column_fn(*map(col, columns))).collect()
    return {case: row[0] for case, row in zip(cases, results, strict=True)}


def test_parse_number_accepts_plain_decimals(spark):
    cases = {
        "7.5": 7.5,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "07": 7,
        "1E+2": 100,
        " \t-3\v\r\n": -3,
    }
    assert evaluate(spark, numbers.parse_number, "string", cases) == cases


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "98.6F",
        "1d",
        "7,5",
        "1_000",
        "0x1F",
        "NaN",
        "inf",
        "1e999",
        ".",
        "",
        "1 2",
        ">150",
    ]
    invalid_inputs += [
        "\N{NO-BREAK SPACE}5",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "5\0",
        "9" * 200_000 + "x",
        None,
    ]
    assert set(
        evaluate(spark, numbers.parse_number, "string", invalid_inputs).values()
    ) == {None}


def test_ratios_are_finite_or_null(spark):
    cases = {
        (90.0, 0.5): 180,
        (1.0, 0.0): None,
        (1e308, 1e-308): None,
        (None, 1.0): None,
    }
    assert evaluate(spark, clinical.oxygenation_ratio, "double", cases) == cases
    cases = {(70.0, 70.0): pytest.approx(22.1429, abs=1e-4), (70.0, 0.0): None}
    assert evaluate(spark, clinical.body_mass_index, "double", cases) == cases
    cases = {(500.0, 25.0, 5.0): 25, (500.0, 5.0, 5.0): None, (500.0, 5.0, 10.0): -100}
    assert evaluate(spark, clinical.respiratory_compliance, "double", cases) == cases


def test_finite_returns_null_for_nan_and_infinities(spark):
    results = evaluate(
        spark, numbers.finite, "double", [math.nan, math.inf, -math.inf, -2.0]
    )
    assert list(results.values()) == [None, None, None, -2.0]


def test_last_bin_includes_maximum_and_zero_range_uses_one_bin(spark):
    cases = {
        (0.0, 0.0, 8.0): 0,
        (2.0, 0.0, 8.0): 1,
        (8.0, 0.0, 8.0): 3,
        (5.0, 5.0, 5.0): 0,
    }
    assert (
        evaluate(
            spark, lambda *cols: numbers.equal_width_bin(*cols, 4), "double", cases
        )
        == cases
    )


def test_score_at_threshold_predicts_survival(spark):
    cases = {0.5: 0, 0.51: 1, None: None}
    assert evaluate(spark, numbers.predicted_class, "double", cases) == cases


def test_categorical_encodings_use_exact_string_match(spark):
    cases = {"0": 0, "Never used": 0, "never used": 1, "0 ": 1, "Former user": 1}
    assert evaluate(spark, clinical.tobacco_use, "string", cases) == cases
    cases = {"M": 1, "m": 0, "M ": 0, None: 0}
    assert (
        evaluate(spark, lambda sex: text.indicator(sex, "M"), "string", cases) == cases
    )


def test_elapsed_days_rounds_down_and_ignores_dst(spark):
    cases = {
        (datetime(2201, 1, 1, 22), datetime(2201, 1, 3, 8)): 1,
        (datetime(2201, 1, 1, 22), datetime(2201, 1, 1, 21)): -1,
        (datetime(2201, 1, 2), datetime(2201, 1, 1)): -1,
        (datetime(2201, 1, 1, 0, 0, 0, 1), datetime(2201, 1, 2)): 0,
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)): 1,
        (datetime(2201, 1, 1), None): None,
    }
    assert evaluate(spark, times.elapsed_days, "timestamp_ntz", cases) == cases


def test_age_ignores_birthdays_and_is_capped(spark):
    admit_time = datetime(2130, 1, 1)
    age_by_dob = {
        datetime(2100, 12, 31): 30,
        datetime(1830, 1, 1): 89,
        datetime(2131, 1, 1): -1,
        None: None,
    }
    cases = {(dob, admit_time): age for dob, age in age_by_dob.items()}
    assert evaluate(spark, clinical.capped_age, "timestamp_ntz", cases) == cases


def test_days_between_texts_requires_valid_iso_dates(spark):
    invalid_dates = [
        "2201-02-29",
        "2201-1-05",
        " 2201-01-05",
        "2201-01-05\n",
        "2201-01",
        "0000-01-01",
    ]
    cases = {("2201-01-01", end): None for end in invalid_dates}
    cases |= {("2204-03-01", "2204-02-28"): -2, ("1582-10-04", "1582-10-15"): 11}
    assert evaluate(spark, times.days_between_texts, "string", cases) == cases
