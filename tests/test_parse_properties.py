"""Random lines parsed by Spark against a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.operators.visits import parse_visits

DATE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})\s")
POSITIONS = {"visitor_last": 0, "visitor_first": 1, "visitor_mid": 2, "appt_start": 11,
             "visitee_last": 19, "visitee_first": 20, "location": 21}

# made-up field values: names with case, spaces, quotes and non-ASCII letters, dates good and bad
values = st.sampled_from(
    ["", " ", "Doe", "DOE ", '"Fox', ' Jr"', "İLKAR", "ΣΟΛΑΣ", "STRAẞE", "a\tb", "POTUS", "potus",
     "3/5/2014 9:00", "03/07/2014 9:00", "3/5/2014", "13/45/2014 0:00", "3/5/14 9:00", " 3/5/2014 9:00",
     "2014-03-05T09:00:00", "TBD", "12/1/2013\t8:00"]
)
lines = st.lists(values, min_size=0, max_size=30).map(",".join)


def fields_of(line: str) -> list[str]:
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_row(line: str):
    f = fields_of(line)
    row = {name: (f[i] if i < len(f) else None) for name, i in POSITIONS.items()}
    row["n_fields"] = len(f)
    return row


def month_of(appt: str) -> str:
    m = DATE.match(appt)
    return f"{m.group(1)}-{m.group(3)}" if m else "NULL-NULL"


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=25))
def test_parse_matches_python(spark, sample):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(sample)], "line_no int, line string")
    visits = parse_visits(df).select(
        "*",
        K.month_label().alias("month"),
        K.visitor_key().alias("visitor"),
    )
    got = {r.line_no: r for r in visits.collect()}
    for i, line in enumerate(sample):
        want = expected_row(line)
        row = got[i]
        for name, value in want.items():
            assert getattr(row, name) == value, (line, name)
        if want["n_fields"] >= 12:
            assert row.month == month_of(want["appt_start"])
        if want["n_fields"] >= 3:
            raw = "_".join([want["visitor_last"], want["visitor_first"], want["visitor_mid"]])
            assert row.visitor == raw.lower()


def test_all_commas_has_width_zero(spark):
    df = spark.createDataFrame([(0, ",,,"), (1, ","), (2, "a,,"), (3, ",a")], "line_no int, line string")
    got = {r.line_no: (r.n_fields, r.visitor_last) for r in parse_visits(df).collect()}
    assert got == {0: (0, None), 1: (0, None), 2: (1, "a"), 3: (2, "")}


def test_month_label_cases(spark):
    cases = {
        "3/5/2014 9:00": "3-2014",
        "03/07/2014 9:00": "03-2014",
        "13/45/2014 0:00": "13-2014",
        "3/5/2014": "NULL-NULL",
        "3/5/14 9:00": "NULL-NULL",
        " 3/5/2014 9:00": "NULL-NULL",
        "12/1/2013\t8:00": "12-2013",
        "": "NULL-NULL",
    }
    df = spark.createDataFrame(list(cases.items()), "appt_start string, want string")
    for r in df.select("want", K.month_label().alias("got")).collect():
        assert r.got == r.want
    assert df.select(F.count_if(K.month_label() == F.col("want"))).first()[0] == len(cases)
