"""Small edge-case datasets. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.sources.datasets import SCHEMAS, dataset_path
from millrace.sources.schemas import to_struct_type
from tests.support import png

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "\t",
        "None",
        "007",
        "#first",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
    ),
    *("two\nlines", "two\r\nlines", "Zoë", "Zoë", "\U0001f6eb", "￮"),
]

DATE_CODES = [
    *(
        "01010000",
        "01010959",
        "01011245",
        "02282359",
        "12312359",
        "04260230",
        "01010xyz",
        "02",
        "1011245",
    ),
    *(
        "02291200",
        "04311200",
        "01012400",
        "01011260",
        "13011200",
        "00011200",
        "01001200",
        "01011200\n",
    ),
    *(" 01011200", "٠١٠١١٢٠٠", "+1011200", "", None),
]
DELAYS = [
    None,
    INT_MIN,
    -(2**21),
    -61,
    -60,
    -1,
    0,
    1,
    10,
    11,
    59,
    60,
    119,
    120,
    121,
    360,
    361,
    2**21,
    INT_MAX,
]

FLIGHTS = [
    *(
        (code, delay, 679, "SEA", "SFO")
        for code in DATE_CODES
        for delay in (None, 0, 10, 11)
    ),
    *((code, 200, 1001, "SFO", "ORD") for code in DATE_CODES),
    *(("03050700", delay, 1000, "JFK", "ATL") for delay in DELAYS),
    *(("01020800", 5, 40, text, "SEA") for text in EDGE_CASE_TEXTS),
    *(("02020800", 7, 2000, "SEA", text) for text in EDGE_CASE_TEXTS),
    # Mean delays of exactly 0.125 and -0.125 minutes.
    *(
        (code, delay, 90, "SEA", "HLF")
        for code, sign in (("0105", 1), ("0205", -1))
        for delay in [sign] + [0] * 7
    ),
    *((f"01{day:02}1200", day, 300, "DEN", "LAX") for day in (1, 2, 7, 8, 9, 20)),
    *((None, None, 10, f"C{stop}", f"C{stop + 1}") for stop in range(6)),
    (None, None, 10, "SEA", "C0"),
    (None, None, 500, "SEA", "C5"),
    (None, None, 0, "LAX", "NIL"),
    (None, None, -1, "LAX", "LAX"),
    *[(None, None, None, None, None)] * 2,
    ("date_code", None, None, "origin", "destination"),
]

AIRPORTS = [
    *[("SEA", "Seaport", "WA", "Here")] * 2,
    ("SEA", "Other Seaport", "OR", "Here"),
    ("SFO", None, None, "Here"),
    ("JFK", "￮", "NY", None),
    ("JFK", "\U0001f6eb", "NY", None),
    ("IDL", "Idle", "NY", "Here"),
    *((text,) * 4 for text in EDGE_CASE_TEXTS),
]

US_DATES = [
    *(
        "01/02/2020",
        "02/29/2020",
        "12/31/2020",
        "01/01/2021",
        "03/14/2021",
        "06/30/2022",
        "01/01/1900",
    ),
    *(
        "02/29/2021",
        "02/30/2016",
        "3/7/2016",
        "13/01/2020",
        "00/10/2020",
        "01/01/0000",
        "2020-01-02",
    ),
    *("01/02/2020 ", "01/02/2020\n", "01/02/20", "", None),
]
US_TIMES = [
    *(
        "03/14/2021 02:30:00 AM",
        "01/02/2020 12:00:00 AM",
        "01/02/2020 12:59:59 pm",
        "01/02/2020 11:00:00 Pm",
    ),
    *(
        "01/02/2020 00:30:00 AM",
        "01/02/2020 13:00:00 PM",
        "01/02/2020 01:00:60 AM",
        "01/02/2020 1:00:00 AM",
    ),
    *("02/30/2020 01:00:00 AM", "01/02/2020  01:00:00 AM", None),
]
_FIRE_VALUES = {
    "call_number": [1, 1, 2, 3, None, 2**40, 1],
    "unit_id": ["P1", "P1", "a2", "B3", None, ""],
    "call_type": [
        "Medical Incident",
        "medical incident",
        "Medical Incident ",
        *EDGE_CASE_TEXTS,
    ],
    "call_date": US_DATES,
    "watch_date": US_DATES[::-1],
    "available_dt_tm": US_TIMES,
    "call_final_disposition": [
        "Logged Twice",
        "logged twice",
        None,
        "Handled",
        "Logged Twice",
    ],
    "address": [*EDGE_CASE_TEXTS, "x" * 5000],
    "zipcode": [None, 411, 0],
    "box": ["0012", "12"],
    "als_unit": [True, False, None],
    "num_alarms": [1, INT_MAX, None, 2],
    "neighborhood": ["North", "North", "None", "", None, "South", "East", "West"],
    "row_id": ["1-P1", "1-P1", "1-p1", "", None, "2-B3", "3", "4", "5"],
    "delay": [5.0, 5.25, nan, inf, -inf, None, 0.0, -0.0, -2.5, 1e-7, 1440.5, 7.1, 6.0],
}
FIRE_CALLS = [
    *(
        dict(zip(_FIRE_VALUES, row))
        for _, *row in zip(range(300), *map(cycle, _FIRE_VALUES.values()))
    ),
    {},
    {"call_number": 9, "row_id": "only nulls"},
    {"call_date": "05/05/2030", "call_final_disposition": "Logged Twice"},
]

_CAMPAIGNS = [
    None,
    [],
    [None],
    ["webinar", "webinar", None, "video"],
    ["forum", "", "Forum", "新"],
    ["newsletter"],
]
_HITS = [
    None,
    -1,
    10_000,
    10_001,
    2**21 - 1,
    2**21,
    -(2**21),
    -(2**21) - 1,
    INT_MAX,
    5,
    5,
]
_AUTHORS = [
    ("Ann", "Lee"),
    ("Ann", "Lee"),
    ("ann", "Lee"),
    ("", " "),
    (None, "Lee"),
    ("Bo", None),
    ("Cy", "Po"),
]
BLOG_POSTS = [
    (post_id, *author, None, published, hits, campaigns)
    for post_id, author, published, hits, campaigns in zip(
        range(1, 200, 2), *map(cycle, (_AUTHORS, US_DATES, _HITS, _CAMPAIGNS))
    )
]


def _make_change(
    change_id: int,
    loan_id: int,
    batch_no: int,
    event_time: str,
    paid: int | None = None,
    delete: bool = False,
):
    values = (
        (None, None, None, None) if delete else ("CA" if paid else None, 100, paid, "")
    )
    return (
        change_id,
        loan_id,
        batch_no,
        datetime.fromisoformat(f"2024-{event_time}"),
        delete,
        *values,
    )


LOAN_CHANGES = [
    # A newer change arrives out of order and is redelivered.
    *[_make_change(2, 1, 1, "03-01T00:00:00", 60)] * 3,
    _make_change(1, 1, 5, "01-01T00:00:00", 40),
    # An older update arrives after the delete.
    _make_change(4, 2, 2, "02-01T00:00:00", delete=True),
    _make_change(3, 2, 5, "01-31T23:59:59.999999", 10),
    # The loan is reinserted after a delete, with a timestamp in the daylight saving time gap.
    _make_change(5, 3, 1, "01-05T00:00:00", delete=True),
    _make_change(6, 3, 4, "03-10T02:30:00", 100),
    # Tied timestamps, at exactly midnight on 15 March.
    _make_change(8, 4, 2, "03-15T00:00:00", 150),
    _make_change(7, 4, 2, "03-15T00:00:00", delete=True),
    # A change in batch 4 takes precedence over a late-arriving one.
    _make_change(10, 5, 4, "04-02T00:00:00", 70),
    _make_change(9, 5, 5, "03-15T00:00:00.000001"),
    # Loan IDs that are missing from the loans table.
    _make_change(11, 90, 1, "01-09T00:00:00", 5),
    _make_change(12, 91, 10, "06-01T00:00:00", delete=True),
    # A no-op update.
    _make_change(13, 6, 2, "02-02T00:00:00", 100),
]

_HEADER = "date,delay,distance,origin,destination"
_ROUTE_HEADER = "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count"
FEED_FILES = {
    "flights_csv": [
        f" \n\t\r\n{_HEADER}\r01011200,+7,-0,SEA,SFO\r\n\n"
        + '"01","1","","A ""B""",", "\n,,,,\n#1,1,1, x ,y\\',
        f"{_HEADER}\n{_HEADER}\n1, 5,1,A,B\n1,12.5,1,A,B\n1,NA,1,A,B\n1,2147483648,1,A,B\n1,٣,1,A,B\n",
        f"{_HEADER}\n1,100,1,A\n1,9,1,A,B,\n1,-2147483648,007,A,B\n1,\t8 ,1,C,B\n1, ,1,C,B\nword\n",
        f"{_HEADER}\n{'long ' * 3000}\n",
        "short,header\n1,1,1,Zü,B",
        _HEADER,
        "",
    ],
    "routes_csv": [
        f'{_ROUTE_HEADER}\r\n"A, ""B""", C ,+1\r\n,,\r\n"","",""\r\n007,#,0\r\n007,#,0',
        f"{_ROUTE_HEADER}\nA,B,1\nA,B,1.0\n",
        f"{_ROUTE_HEADER}\nA,B\nA,B,1,2\n",
        f"{_ROUTE_HEADER}\n",
    ],
    "routes_json": [
        '{"count":9223372036854775807,"DEST_COUNTRY_NAME":"\\u00e9\\n","ORIGIN_COUNTRY_NAME":"","x":[{}]}\r'
        ' {} \r\n\n{"count":null,"dest_country_name":5}\n{"count":-1}',
        '{"count":9223372036854775808}\n{"count":1.0}\n{"count":1e2}\n{"count":"1"}\n{"count":true}\n',
        '{"DEST_COUNTRY_NAME":5}\n{"ORIGIN_COUNTRY_NAME":{"a":1}}\n[{"count":1}]\nnull\n7\n{"count":1\n',
        '{"count":1} and more\n{"count":1}{"count":2}\n{"count":1},{"count":2}\n{"count":1}]\n'
        + "{'count':1}",
    ],
}

IMAGES = {
    "gray.png": png(4, 5, 1),
    "color 100%+.jpg": png(6, 4, 3),
    "same.jpg": png(6, 4, 3),
    "alpha.JPG": png(7, 9, 4),
    "cut.jpg": png(4, 4, 3)[:12],
    "notes.jpg.txt": b"not a picture",
    "empty.jpg": b"",
}

ROWS = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "fire_calls": FIRE_CALLS,
    "blog_posts": BLOG_POSTS,
    "loan_changes": LOAN_CHANGES,
    "route_summaries": [
        *((text, "Home", INT_MAX) for text in EDGE_CASE_TEXTS),
        *(("Home", text, None) for text in EDGE_CASE_TEXTS),
        *[("Home", "Home", 3)] * 2,
    ],
    "candy_counts": [
        *((text, "Red", 1) for text in EDGE_CASE_TEXTS),
        *(("CA", text, -4) for text in EDGE_CASE_TEXTS),
        *[("CA", "Blue", INT_MAX)] * 2,
        ("ca", "Lone", None),
        (None, "Stateless", 2),
    ],
    "authors": [
        *[("Ann", "Lee", "CA", 20)] * 2,
        *[
            ("Ann", "Lee", "NY", 999),
            ("Ann", "Lee", None, None),
            (None, "Lee", "TX", 0),
            ("", " ", "", None),
        ],
    ],
    "temperatures": list(
        enumerate(
            [
                None,
                [],
                [None],
                [38],
                [None, 38],
                [39, None],
                [20, 23],
                [-3, -4],
                [37, -1, -9999],
                [INT_MAX] * 3,
            ]
        )
    ),
    "loans": [
        (1, "CA", 100, 0, date(2019, 1, 1), 36, 9.5, 5000, False),
        (2, " ca", 100, 101, date(2021, 12, 31), 60, nan, 0, True),
        (3, "", None, 50, date(2022, 1, 1), None, inf, None, None),
        (4, None, 100, None, None, 12, None, -5, True),
        (5, "NY", -5, -1, date(2020, 1, 1), 36, 30.0, 2**60, None),
        (6, "CA", 100, 100, date(2023, 1, 1), 36, 12.0, 700, False),
        (7, None, None, None, None, None, None, None, None),
    ],
    "feed_files": [
        (f"{feed} {index}+%41.txt", feed, datetime(2023, 1, 1), text)
        for feed, texts in FEED_FILES.items()
        for index, text in enumerate(texts)
    ],
    "image_files": [
        (name, datetime(2023, 3, 12, 2, 30, 5, 999_999), content)
        for name, content in IMAGES.items()
    ],
}


def write_datasets(output_dir: Path, datasets: Mapping[str, Sequence]) -> str:
    """Write each dataset as Parquet and return the directory. Rows are tuples or dicts; missing keys become null."""
    for name, rows in datasets.items():
        schema = to_arrow_schema(to_struct_type(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_path(str(output_dir), name)
        )
    return str(output_dir)
