"""Table-driven tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopmill.functions import dates, labels, money, network, text
from tests.support import at, create_df, to_tuples


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, input_type: str = "string"):
        input_df = create_df(
            spark, f"value {input_type}", [(value,) for value in expected]
        )
        assert (
            dict(to_tuples(input_df.withColumn("result", column_fn(F.col("value")))))
            == expected
        )

    return assert_outputs


def test_parses_prices_from_text(check):
    parseable = {
        "$45.00": 45.0,
        "$1,234.56": 1234.56,
        "$.50": 0.5,
        "$45": 45.0,
        "$5": 5.0,
        "US$12.5": 12.5,
        "was $9.99, now $5.00": 9.99,
        "$45 each": 45.0,
        "$-3.00": -3.0,
    }
    truncated = {"$12,345.67": 12345.0, "$12345678": 1234567.0, "$1.999": 1.99}
    unparseable = dict.fromkeys(["$45-", "$45d", "$1e5", "$", "45.00", "N/A", "", None])
    check(money.parse_price, parseable | truncated | unparseable)


def test_list_prices_in_cents_are_corrected(spark):
    cases = [
        (4500.0, 40.0, 45.0),
        (100.0, 10.0, 100.0),
        (100.0, 9.99, 1.0),
        (100.0, -1.0, 1.0),
        (0.0, 0.0, 0.0),
        (100.0, None, 100.0),
        (None, 1.0, None),
    ]
    prices_df = create_df(spark, "original double, special double", cases)
    corrected = money.corrected_list_price(F.col("original"), F.col("special"))
    assert to_tuples(prices_df.withColumn("corrected", corrected)) == cases


def test_cents_rounds_decimal_value_half_away_from_zero(check):
    expected = {
        1.005: 101,
        2.675: 268,
        -1.005: -101,
        19.99: 1999,
        2e16: 2 * 10**18,
        1e300: None,
    }
    check(money.cents, expected | {9.5e16: None, None: None}, "double")


def test_gender_label_uses_first_character(check):
    expected = {
        "female": "F",
        "F": "F",
        "m": "M",
        "woman": "M",
        " f": "M",
        "": None,
        None: None,
    }
    check(labels.gender_label, expected)


def test_only_exact_country_spellings_are_mapped(check):
    mapped = {"china": "China", "vn": "Vietnam", "Arabia": "Saudi", "America": "U.S.A"}
    check(
        labels.country_label,
        mapped | {value: value for value in ["CHINA", " vn", "", None]},
    )


def test_age_band_is_null_for_out_of_range_ages(check):
    check(
        labels.age_band, {0: None, 1: 0, 29: 20, 30: 30, 119: 110, 120: None}, "bigint"
    )


def test_ip_range_bounds_are_inclusive(check):
    internal_ips = [
        "127.0.0.1",
        "10.0.0.0",
        "10.255.255.255",
        "172.31.255.255",
        "010.001.02.3",
    ]
    external_ips = ["127.0.0.2", "9.255.255.255", "11.0.0.0", "172.32.0.0", "191.0.1.0"]
    invalid_ips = [
        "10.0.0.0/8",
        "10.0.0.256",
        "10.0.0",
        " 10.0.0.1",
        "10.0.0.1\n",
        "::1",
        "",
        None,
    ]
    check(
        lambda ip: network.in_networks(ip, network.INTERNAL_NETWORKS),
        dict.fromkeys(internal_ips, True)
        | dict.fromkeys(external_ips + invalid_ips, False),
    )


def test_crawler_rules_match_substrings_in_opposite_directions(check):
    user_agents = ["a GoogleBot/2", "BOT", "ads", "", "Browser", None]
    check(
        network.names_crawler,
        dict(zip(user_agents, [True, True, False, False, False, False])),
    )
    check(
        network.inside_crawler_token,
        dict(zip(user_agents, [False, True, True, True, False, False])),
    )


def test_string_parsing_is_strict(check):
    too_large = str(2**63)
    check(
        text.to_integer,
        {"7": 7, "-07": -7, **dict.fromkeys(["2.0", " 2", "2\n", too_large])},
    )
    check(
        text.to_number,
        {"1.": 1.0, "-.5": -0.5, **dict.fromkeys(["NaN", "inf", "12d", " 1"])},
    )
    check(
        text.to_boolean,
        {"TRUE": True, "fAlse": False, **dict.fromkeys(["t", "1", "true "])},
    )


def test_parses_only_valid_iso_dates(check):
    malformed = [
        "2024/03/05",
        "20240305",
        "2024-02-30",
        "2024-3-5",
        "2024-03-5 ",
        "2024-03-05T",
    ]
    check(
        dates.calendar_day,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(malformed)},
    )


def test_utc_date_ignores_session_time_zone(check):
    end_of_day = at("04-30 23:59:59.999999")
    expected = {
        at("05-01 00:00"): date(2024, 5, 1),
        end_of_day: date(2024, 4, 30),
        end_of_day.replace(year=1960): date(1960, 4, 30),
    }
    check(dates.utc_date, expected, "timestamp")
