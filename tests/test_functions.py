from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import lit

from rosterflow.functions import labels, text, times
from rosterflow.plans.email.campaigns import normalize_message_ids
from tests.building import at


def assert_column_results(spark, column_fn, schema, cases):
    """Check a column function against `cases`, which maps an argument or argument tuple to the expected value."""
    input_df = spark.createDataFrame(
        [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = [
        row[0] for row in input_df.select(column_fn(*input_df.columns)).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_null_string_is_blank_only_when_uppercase(spark):
    cases = {None: "-", "": "-", "NULL": "-", "null": "null", " ": " "}
    assert_column_results(
        spark, lambda value: text.default_if_blank(value, "-"), "a string", cases
    )


def test_emails_are_lowercased_but_not_trimmed(spark):
    assert_column_results(
        spark,
        text.normalize_email,
        "a string",
        {" ZOË@X ": " zoë@x ", "NULL": "null", None: ""},
    )


def test_comparable_email_trims_only_spaces_and_requires_at_sign(spark):
    assert_column_results(
        spark,
        text.comparable_email,
        "a string",
        {" A@B ": "a@b", "\tA@B": "\ta@b", "ab": None, None: None},
    )


def test_mail_domain_extracts_text_after_last_at_sign(spark):
    assert_column_results(
        spark,
        text.mail_domain,
        "a string",
        {"a@b@c.example ": "c.example", "plain": "", "a@": ""},
    )


def test_full_name_skips_missing_parts(spark):
    cases = {
        ("Ann", "Lee"): "Ann Lee",
        (None, " Lee"): "Lee",
        ("Ann ", "Lee"): "Ann  Lee",
        (None, None): "",
    }
    assert_column_results(spark, text.full_name, "a string, b string", cases)


def test_first_nonblank_skips_null_and_empty(spark):
    assert_column_results(
        spark,
        text.first_nonblank,
        "a string, b string",
        {("", "b"): "b", (" ", "b"): " ", (None, ""): None},
    )


def test_names_overlap_in_either_direction_unless_empty(spark):
    cases = {
        ("N 1", "N 10"): True,
        ("N 10", "N 1"): True,
        ("n 1", "N 1"): False,
        ("", "N"): False,
        ("N", None): False,
    }
    assert_column_results(spark, text.names_overlap, "a string, b string", cases)


def test_parse_id_accepts_only_ascii_digits_within_int64_range(spark):
    valid_cases = {" 007 ": 7, "0": 0, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        "12abc",
        "guest",
        "",
        " ",
        "-1",
        "+1",
        "1.0",
        "1\n",
        "\t1",
        "١٢",
        str(2**63),
        None,
    ]
    assert_column_results(
        spark, text.parse_id, "a string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_amount_accepts_only_plain_decimal_format(spark):
    valid_cases = {
        "19": Decimal("19.00"),
        "-19.5": Decimal("-19.50"),
        "9" * 12: Decimal("9" * 12),
    }
    assert_column_results(
        spark,
        text.parse_amount,
        "a string",
        valid_cases | dict.fromkeys(["19,00", " 19", ".5", "1e3", "9" * 13, ""]),
    )


def test_labels_pass_through_unknown_codes(spark):
    statuses = {
        "wc-pending-cancel": "Pending Cancel",
        "wc-expired": "wc-expired",
        "NULL": "",
        None: "",
    }
    assert_column_results(spark, labels.subscription_status_label, "a string", statuses)
    assert_column_results(
        spark,
        labels.payment_plan_label,
        "a string",
        {"month": "Monthly", "year": "Yearly", "Month": "Month"},
    )
    assert_column_results(
        spark,
        labels.points_status_label,
        "a string",
        {"deducted": "Unlocked", "expired": "expired"},
    )
    assert_column_results(
        spark,
        labels.login_result_label,
        "a int",
        {1: "Success", 0: "Failed", 2: "Failed", None: "Failed"},
    )


def test_failed_login_uses_entered_username_even_for_known_account(spark):
    cases = {
        (1, "A@x", "a"): "A@x",
        (0, "A@x", "a"): "a",
        (1, None, "a"): "",
        (None, None, "NULL"): "",
    }
    assert_column_results(
        spark, labels.login_identity, "result int, email string, typed string", cases
    )


def test_epoch_day_uses_given_time_zone(spark):
    utc_cases = {
        1704153599: date(2024, 1, 1),
        1704153600: date(2024, 1, 2),
        -1: date(1969, 12, 31),
        2**62: None,
        None: None,
    }
    assert_column_results(spark, times.epoch_day, "a bigint", utc_cases)
    assert_column_results(
        spark,
        lambda value: times.epoch_day(value, "Asia/Tokyo"),
        "a bigint",
        {1704153599: date(2024, 1, 2)},
    )


def test_days_and_months_are_formatted_as_iso_strings(spark):
    assert_column_results(
        spark,
        times.format_day,
        "a timestamp_ntz",
        {at("2025-03-09 23:59:59"): "2025-03-09", None: None},
    )
    assert_column_results(
        spark,
        times.format_month,
        "a timestamp_ntz",
        {at("2025-03-09 02:30"): "2025-03"},
    )


def test_attribution_anchor_drops_offset_and_falls_back_when_missing_or_invalid(spark):
    missing_fallback = at("2025-06-01")
    invalid_fallback = at("2025-05-02")
    cases = {
        "2025-01-10T09:00:00-05:00": at("2025-01-10 09:00"),
        "2025-01-10T09:00:01.999Z": at("2025-01-10 09:00:01"),
        "2025-01-10 09:30": at("2025-01-10 09:30"),
        "2025-01-10": at("2025-01-10"),
        **dict.fromkeys(["", None], missing_fallback),
        **dict.fromkeys(
            [
                "2025",
                "next week",
                "2025-02-30",
                "2025-01-10T09",
                " 2025-01-10",
                "0000-01-01",
            ],
            invalid_fallback,
        ),
    }
    assert_column_results(
        spark,
        lambda value: times.attribution_anchor(value, at("2025-07-01")),
        "a string",
        cases,
    )


def test_event_time_is_converted_to_utc(spark):
    valid_cases = {
        "2025-06-02T23:45:48.5-04:00": at("2025-06-03 03:45:48.5"),
        "2025-03-09T02:30:00Z": at("2025-03-09 02:30"),
    }
    invalid_inputs = [
        "2025-06-02T23:45:48",
        "2025-06-02T23:45Z",
        "2025-06-31T00:00:00Z",
        "2025-06-02T00:00:00+24:00",
        "Z",
        None,
    ]
    assert_column_results(
        spark, times.event_time, "a string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_seconds_between_is_floored_and_ignores_daylight_saving(spark):
    start = at("2025-03-09 01:00")
    cases = {
        (start, at("2025-03-09 04:00:00.9")): 10800,
        (start, at("2025-03-09 00:59:59.9")): -1,
    }
    assert_column_results(
        spark, times.seconds_between, "a timestamp_ntz, b timestamp_ntz", cases
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_dt = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_literal(aware_dt)).first()[0] == at(
        "2025-01-01"
    )


def test_missing_message_ids_fall_back_to_campaign_id(spark):
    df = spark.createDataFrame(
        [(["b", "a", "b"],), ([],), (None,)], "ids array<string>"
    )
    assert [
        row[0] for row in df.select(normalize_message_ids("ids", lit("C"))).collect()
    ] == [["a", "b"], ["C"], ["C"]]
