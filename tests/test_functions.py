import time
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir import functions
from tallyweir.functions.parsing import MAX_EPOCH, MIN_EPOCH
from tests.support import new_session


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def parse_int_or_none(text):
    try:
        return int(text)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("0019_+- \t\v.ex", max_size=6), min_size=150, max_size=200))
def test_parse_integer_matches_python_int(spark, texts):
    assert apply(spark, functions.parse_integer, texts) == [
        parse_int_or_none(t) for t in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsers_return_null_for_non_ascii_or_overflow(spark, ansi):
    session = new_session(spark, {"spark.sql.ansi.enabled": ansi})
    long_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "0" * 100 + "7": 7,
        "\t\n\v\f\r 1_0 \r\n": 10,
        "1\u2028": None,
        "1\u00a0": None,
        "\x1f1": None,
        "\uff11": None,
        None: None,
    }
    assert apply(session, functions.parse_integer, long_cases) == list(
        long_cases.values()
    )
    amount_cases = {
        "9" * 38: 10**38 - 1,
        " -" + "9" * 38: 1 - 10**38,
        "1" + "0" * 38: None,
        "0_" * 50_000 + "1": 1,
        "1.5": None,
        "1e3": None,
    }
    assert apply(session, functions.parse_amount, amount_cases) == list(
        amount_cases.values()
    )


def test_parse_epoch_accepts_only_years_1900_to_9999(spark):
    texts = [str(n) for n in (MIN_EPOCH - 1, MIN_EPOCH, MAX_EPOCH, MAX_EPOCH + 1)]
    assert apply(spark, functions.parse_epoch, texts) == [
        None,
        MIN_EPOCH,
        MAX_EPOCH,
        None,
    ]
    assert time.gmtime(MIN_EPOCH)[:6] == (1900, 1, 1, 0, 0, 0)
    assert time.gmtime(MAX_EPOCH)[:6] == (9999, 12, 31, 23, 59, 59)


def test_parse_flag_is_case_insensitive_for_ascii_only(spark):
    cases = {
        "True": True,
        "fALSE": False,
        " true": None,
        "1": None,
        "": None,
        "fal\u017fe": None,
    }
    assert apply(spark, functions.parse_flag, cases) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion", "Pacific/Kiritimati"])
def test_month_labels_use_utc_regardless_of_session_time_zone(spark, zone):
    session = new_session(spark, {"spark.sql.session.timeZone": zone})
    timestamps = [
        MIN_EPOCH,
        -1,
        0,
        788918400,
        1506816000,
        1514764799,
        1514764800,
        MAX_EPOCH,
    ]
    for label_fn, fmt in (
        (functions.month_label, "%m %Y"),
        (functions.month_label_short, "%m %y"),
    ):
        expected = [
            time.strftime(fmt, time.gmtime(timestamp)) for timestamp in timestamps
        ]
        assert apply(session, label_fn, timestamps, "bigint") == expected


def test_fields_split_at_every_comma(spark):
    lines = ['a,"b,c",,', "", "a", None]
    expected = [["a", '"b', 'c"', "", ""], [""], ["a"], None]
    assert apply(spark, functions.split_fields, lines) == expected
    assert apply(spark, lambda x: functions.split_field(x, 1), lines) == [
        '"b',
        None,
        None,
        None,
    ]


def test_hex_length_always_subtracts_two_code_points(spark):
    assert apply(spark, functions.hex_length, ["0xab", "ab", "", "\U0001f381"]) == [
        2,
        0,
        -2,
        -1,
    ]


def test_plain_address_only_trims_spaces_and_lowercases_ascii(spark):
    assert apply(spark, functions.plain_address, [" 0XaB ", "\tÉ A"]) == [
        "0xab",
        "\tÉ a",
    ]


def test_true_divide_is_not_limited_by_decimal_scale(spark):
    totals = [1, 10**37 + 1, -(2**64)]
    rows = [(Decimal(total), 3) for total in totals] + [(Decimal(1), 0)]
    df = spark.createDataFrame(rows, f"total {functions.AMOUNT}, n bigint")
    quotients_df = df.select(functions.true_divide("total", "n"))
    *quotients, divided_by_zero = (row[0] for row in quotients_df.collect())
    assert quotients == pytest.approx([total / 3 for total in totals], rel=1e-15)
    assert divided_by_zero is None
