"""A small made-up visitor log with one example of every awkward input.

All names, dates and places are invented for the tests.  ``a.csv`` has LF
endings; ``b.csv`` has CRLF endings, so its stored lines keep a final ``\\r``.
A record written with ``|`` is shorthand for a 23-field line whose eight
values sit at positions 0, 1, 2, 11, 19, 20, 21 and 22; other records are
literal lines.
"""

from __future__ import annotations

HEADER = "LAST|FIRST|MID|START|VLAST|VFIRST|LOC|EXTRA"
A_ROWS = [
    "Doe|Jan|A|3/5/2014 9:00||POTUS|WH|x",
    "DOE|JAN|a|3/6/2014 10:00||potus|wh|x",
    "Doe|Jan|A|03/07/2014 9:00|POTUS||WH|x",
    "Roe|Sam||3/5/2014|Lee|Kim|OEOB|x",
    "Roe|Sam||3/5/14 9:00|Lee|Kim||x",
    "Roe|Sam||13/45/2014 0:00|Lee|Kim||",
    "Poe|Al|B|12/1/2013 8:00|Lee|||",
    "Poe,Al,B",
    "Poe,Al,",
    ",,,",
    "",
]
B_ROWS = [
    "Doe|Jan|A|3/5/2014 9:00||POTUS|WH|x",
    "Doe |Jan|A|||POTUS|WH|x",
    '"Fox, Jr"|Lou|C|4/1/2014 9:00|POTUS|Kim|WH|x',
    "A_B|C|D|12/2/2013 8:00|Lee|Kim|OEOB|x",
    "A|B_C|D|12/3/2013 8:00|Lee|Kim|East--Wing|x",
]
POSITIONS = (0, 1, 2, 11, 19, 20, 21, 22)


def expand(record: str) -> str:
    if "|" not in record:
        return record
    fields = [""] * 23
    for pos, value in zip(POSITIONS, record.split("|")):
        fields[pos] = value
    return ",".join(fields)


def log_rows():
    """Rows of a ``log_lines`` table: (file_name, line_no, line, landed_at)."""
    rows = []
    for no, rec in enumerate([HEADER, *A_ROWS]):
        rows.append(("a.csv", no, expand(rec), None))
    for no, rec in enumerate([HEADER, *B_ROWS]):
        rows.append(("b.csv", no, expand(rec) + "\r", None))
    return rows


SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"

EXPECTED = {
    "visitor": {"doe_jan_a": 4, "roe_sam_": 3, "a_b_c_d": 2, "poe_al_b": 2, '"fox_ jr"_lou': 1, "doe _jan_a": 1},
    "visitee": {"_potus": 5, "lee_kim": 5, "potus_": 1},
    "pair": {
        "doe_jan_a_&&__potus": 3,
        "roe_sam__&&_lee_kim": 3,
        "a_b_c_d_&&_lee_kim": 2,
        '"fox_ jr"_lou_&&__potus': 1,
        "doe _jan_a_&&__potus": 1,
        "doe_jan_a_&&_potus_": 1,
    },
    "location": {"wh": 5, "oeob": 2, "east--wing": 1, "kim": 1},
    "month": {"NULL-NULL": 4, "12-2013": 3, "3-2014": 3, "03-2014": 1, "13-2014": 1},
    "month_potus": {"3-2014": 2, "NULL-NULL": 2},
}
