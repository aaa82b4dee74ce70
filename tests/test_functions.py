import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import dates, numbers, text
from tidewater.functions.privacy import (EMAIL_PATTERN, PERSONAL_CODE_PATTERN, PHONE_PATTERN,
                                         count_matches, mask_email, mask_phone)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()[0]


def test_title_case_starts_words_after_any_separator(spark):
    assert one(spark, text.title_case("v"), "jean-luc o'neil") == "Jean-Luc O'Neil"
    assert one(spark, text.title_case("v"), "ÕUN-MAA šokk") == "Õun-Maa Šokk"
    assert one(spark, text.title_case("v"), None) is None


def test_squish_and_name_parts(spark):
    assert one(spark, text.squish("v"), "  Mari \t  Maasikas\n Tamm ") == "Mari Maasikas Tamm"
    assert one(spark, text.first_word(text.squish("v")), " Cher ") == "Cher"
    assert one(spark, text.rest_words(text.squish("v")), " Cher ") == ""
    assert one(spark, text.rest_words(text.squish("v")), "Mari  Maasikas Tamm") == "Maasikas Tamm"


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", None), ("A", "B")], "a string, b string")
    assert [r[0] for r in df.select(text.full_name("a", "b")).collect()] == [None, "A B"]


def test_mask_email(spark):
    # Made-up addresses for the test.
    assert one(spark, mask_email("v"), "john.doe@example.com") == "j***@example.com"
    assert one(spark, mask_email("v"), "no-at-sign") == "***"
    assert one(spark, mask_email("v"), "a@b@c.test") == "a***@c.test"
    assert one(spark, mask_email("v"), "j***@example.com") == "j***@example.com"
    assert one(spark, mask_email("v"), None) is None


def test_mask_phone_keeps_last_four_digits(spark):
    # Made-up phone numbers for the test.
    assert one(spark, mask_phone("v"), "+372 5407 1810") == "+*** **** 1810"
    assert one(spark, mask_phone("v"), "12") == "12"


def test_pii_counts_match_python_regex(spark):
    # Made-up texts with invented contact data and identity codes.
    texts = ["kiri mari@kala.ee ja jaan@x.y.ee.", "helista +372 5407 1810 või +3725551234",
             "isikukood 38001010000, mitte 138001010000 ega 7800101000", "ümber@ämber.ee ok@ok",
             "a@b.c. @x.y +12 34 56 7", "", "x@y@z.com 49912319999x"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(count_matches("v", EMAIL_PATTERN), count_matches("v", PHONE_PATTERN),
                    count_matches("v", PERSONAL_CODE_PATTERN)).collect()
    py = [re.compile(p.replace("(?U)", "")) for p in (EMAIL_PATTERN, PHONE_PATTERN, PERSONAL_CODE_PATTERN)]
    for row, t in zip(got, texts):
        assert tuple(row) == tuple(len(p.findall(t)) for p in py), t


def test_part_of_day_bands(spark):
    df = spark.range(24).select(dates.part_of_day(F.col("id")).alias("p"))
    labels = [r.p for r in df.collect()]
    assert labels[0:6] == ["night"] * 6 and labels[6:12] == ["morning"] * 6
    assert labels[12:14] == ["midday"] * 2 and labels[14:18] == ["afternoon"] * 4
    assert labels[18:23] == ["evening"] * 5 and labels[23] == "night"


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    r = df.select(dates.date_key("d"), dates.iso_weekday("d"), dates.day_name("d"),
                  dates.month_name("d"), F.weekofyear("d")).first()
    assert tuple(r) == (20241230, 1, "Monday", "December", 1)


def test_local_hour_follows_the_business_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 22, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(dates.local_hour("t", "Europe/Tallinn")).first()[0] == 0
    assert df.select(dates.utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_exact_decimal_uses_shortest_text(spark):
    assert one(spark, numbers.exact_decimal("v"), 0.1, "v double") == Decimal("0.1")
    assert one(spark, numbers.round_half_up(numbers.exact_decimal("v"), 2), 2.675, "v double") == Decimal("2.68")


def test_safe_ratio_never_raises(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(numbers.safe_ratio("a", "b")).collect()] == [None, None, 1.5]
