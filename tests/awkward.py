"""Generate a dataset with many ties, boundary values, hot keys and malformed records. The corrupted text is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import csv_record, nightly_load_ts, write_dataset
from tillhouse.schemas import EFFECTS, SESSIONS, Feed

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025-01",
    "01/05/2025",
    "2025-02-30 10:00:00",
    "2025-02-03",
    "2025-02-03 24:00:00",
    "1970-01-01 00:00:00 UTC",
    "1969-12-31 23:59:59.9994",
    "2024-12-31 23:59:59.9995 UTC",
    "2025-03-31 23:59:59.9995",
    "2025-03-31T23:59:59.999499999Z",
    " 2025-03-09 02:30:00-05:00 ",
    "2025-03-30 02:30:00\r",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "n/a",
    "0",
    "-0.004",
    "-12.5",
    "+7.",
    ".505",
    " 3 ",
    "2e2",
    "5,00",
    "4.00\r",
    "9" * 17,
]
EDGE_CASE_STATES = [
    " Closed ",
    "OPEN",
    "closed\t",
    "GEPRÜFT",
    "",
    None,
    "x" * 21,
    'a,"b"\n',
]
STATES = ["closed"] * 8 + ["open"] * 5 + ["cancelled", *EDGE_CASE_STATES]
STORES = ["A"] * 4 + [
    "B",
    "B",
    " B ",
    "b",
    "ONLINE",
    "online",
    "",
    "  ",
    None,
    None,
    "😀",
    "ｚ",
    "NULL",
    'q"\\',
    "\tT\r",
]
CHANNELS = ["ecom", "In-Store", "ecom store", "ECOM_APP", "kiosk", "", None, "app\r"]
EFFECT_TYPES = (
    ["setDiscountPerItem"] * 5
    + ["couponRefused"] * 6
    + [
        "setDiscountPerAdditionalCost",
        " setDiscountPerItem",
        "setDiscountPerItem ",
        "setdiscountperitem",
    ]
    + ["grantPoints", " couponRefused", "", " ", None, "😀", "ｚ"]
)
EDGE_CASE_NAMES = [
    " Alpha",
    "ALPHA",
    'Say "hi", all',
    "Two\nlines",
    "a\n\nb,c,d,e,f,g,h\ni",
    "春灯",
    "",
    None,
]
NAMES = ["Alpha", "Beta", "Gamma", *EDGE_CASE_NAMES]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, default, alternatives: list, probability: float = 0.15):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def session(self) -> str | None:
        key = f"s{self.random.randrange(700)}"
        return self.sometimes(
            self.sometimes(key, [None, "", key.upper(), f"{key} ", f" {key}"]),
            ["kiosk"],
            0.3,
        )

    def customer(self) -> str | None:
        return self.sometimes(
            f"c{self.random.randrange(400)}", ["walk-in"] * 4 + ["", None], 0.5
        )

    def time(self) -> str | None:
        """Generate a timestamp on a coarse grid, so many are exactly 10 minutes, 30 minutes or a week apart."""
        day_offset = self.sometimes(
            self.pick([4, 11, 60, 67]), list(range(-5, 95)), 0.5
        )
        timestamp = datetime(2025, 1, 1, 2) + timedelta(
            days=day_offset, minutes=10 * self.random.randrange(9)
        )
        return self.sometimes(
            f"{timestamp}{self.pick(['', '', '', '.001', '.0004'])} UTC",
            EDGE_CASE_TIMESTAMPS,
        )

    def amount(self, upper_bound: int) -> str | None:
        return self.sometimes(
            f"{self.random.randrange(1, upper_bound)}.{self.pick(['00', '00', '50', '125'])}",
            EDGE_CASE_AMOUNTS,
        )

    def lineage(self) -> dict:
        load_ts = self.sometimes(
            nightly_load_ts(self.pick([7, 14, 40, 63, 70, 92])),
            [datetime(2025, 2, 2), nightly_load_ts(96), nightly_load_ts(125)],
        )
        return {"_file_name": self.pick(["a.csv", "b.csv", None]), "_load_ts": load_ts}

    def row(self, feed: Feed) -> dict:
        if feed is SESSIONS:
            item_count = self.sometimes(
                str(self.random.randrange(1, 15)),
                [None, "", "3.0", " 4 ", "0", "-1", "2147483648"],
            )
            values = [
                self.session(),
                self.time(),
                self.time(),
                self.time(),
                self.pick(STATES),
                self.amount(41),
            ]
            values += [
                self.customer(),
                self.pick(STORES),
                item_count,
                self.pick(CHANNELS),
            ]
        else:
            values = [
                self.sometimes(str(self.random.randrange(2500)), [None, ""], 0.03),
                self.session(),
            ]
            values += [
                self.customer(),
                self.time(),
                self.pick(EFFECT_TYPES),
                self.pick(NAMES),
                self.amount(11),
            ]
        return dict(zip(feed.columns, values)) | self.lineage()

    def rows(self, feed: Feed, count: int) -> list[dict]:
        rows = [self.row(feed) for _ in range(count)]
        rows += [
            self.pick(rows) | self.pick([{}, self.lineage()]) for _ in range(count // 5)
        ]
        return rows

    def draw(self) -> dict:
        name = self.sometimes(
            self.random.choice(NAMES), [f"rare {i}" for i in range(30)], 0.05
        )
        arm = self.sometimes(
            self.random.choice(["treated", "holdout"]), ["pending", "Treated", None]
        )
        return {"session_fk": self.session(), "name": name, "arm": arm}

    def record(self, feed: Feed, quote_all: bool) -> str:
        return csv_record(map(self.row(feed).get, feed.columns), quote_all)

    def files(self, feed: Feed) -> dict[str, list[str]]:
        def make_valid_csv(
            count: int, quote_all: bool = False, line_suffix: str = ""
        ) -> list[str]:
            records = [
                ",".join(feed.columns),
                *(self.record(feed, quote_all) for _ in range(count)),
            ]
            return [record + line_suffix for record in records]

        commas = "," * (len(feed.columns) - 1)
        return {
            "plain.csv": make_valid_csv(300),
            "all quoted +50% é.csv": make_valid_csv(60, quote_all=True),
            "windows/2025=01.csv": make_valid_csv(60, line_suffix="\r"),
            "007": [
                *make_valid_csv(3),
                "😀" * 64 + commas,
                '"' + '""' * 64 + '"' + commas,
                commas,
                "a\rb" + commas,
            ],
            "_header_only.csv": make_valid_csv(0),
            "odd_header.csv": ['not "a header', *make_valid_csv(20)[1:]],
            "short.csv": [*make_valid_csv(5), commas[1:], *make_valid_csv(5)[1:]],
            "long.csv": [*make_valid_csv(5), commas + ","],
            "blank.csv": [*make_valid_csv(5), "", *make_valid_csv(2)[1:]],
            "too_long.csv": [
                *make_valid_csv(5),
                "," + "é" * 65 + commas[1:],
                commas + '"' + 'x""\n' * 9000 + '"',
            ],
            "stray_quote.csv": [
                *make_valid_csv(5),
                'a"b' + commas,
                *make_valid_csv(30)[1:],
                '"a"b' + commas,
            ],
            "cut_off.csv": [*make_valid_csv(5), commas + '"cut'],
        }


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    raw_rows = {
        SESSIONS: generator.rows(SESSIONS, 1500),
        EFFECTS: generator.rows(EFFECTS, 3000),
    }
    staging_rows = {
        feed: generator.rows(feed, 200) + generator.random.sample(rows, 100)
        for feed, rows in raw_rows.items()
    }
    staging_rows[EFFECTS] += [
        generator.row(EFFECTS) | oversized_field
        for oversized_field in ({"name": "n" * 257}, {"value": "v" * 30_000})
    ]
    staging_rows[EFFECTS].append(generator.row(EFFECTS) | {"name": "😀" * 256})
    files = {feed: generator.files(feed) for feed in raw_rows}
    return write_dataset(
        output_dir,
        raw_rows,
        staging_rows,
        files,
        [generator.draw() for _ in range(1500)],
    )
