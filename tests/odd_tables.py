"""Small random tables with nulls, duplicates, ties and extreme values wherever the schemas allow.

All data, including the malformed text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from hexmill.sources import schemas
from tests.support import create_arrow_table, timestamp_at, make_log_line

IDS = [0, 1, 2, 3, 4, -1, 2**63 - 1, -(2**63)]
NAMES = [
    "Poland",
    "Congo, A",
    "Congo B",
    " X Is.\t",
    "X Islands",
    "É & 🙂",
    "\uffee",
    "",
]
CITIES = ["Berg", "Aber", "Town", "town", "NULL", "", None]
NEAR_EPOCH_TIMESTAMPS = [
    datetime.fromisoformat(f"{year}-12-31T23:59:59.9995Z") for year in (1969, 1970)
]


class EdgeCaseTableGenerator:
    """Generate edge-case data. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int):
        self._chance = random.Random(seed)

    def _one(self, *values):
        return self._chance.choice(values)

    def _time(self) -> datetime:
        return timestamp_at(
            self._chance.randrange(-90, 700, 15) + self._one(0, 0, 0.000001, -0.000001)
        )

    def _price(self) -> float:
        return self._one(0.0, -1.5, 0.1, 0.2, 0.3, 2.0, 1e-9, 1e12)

    def _some(self, make_item) -> list | None:
        items = [
            self._one(make_item(), make_item(), make_item(), None)
            for _ in range(self._one(0, 1, 1, 2, 4))
        ]
        return self._one(items, items, items, None)

    def _side(self) -> list | None:
        sizes = (1.0, 2.0, 3.0, 0.0, -1.0, None)
        return self._some(lambda: {"price": self._price(), "size": self._one(*sizes)})

    def _damaged(self, text: str) -> str:
        offset = self._chance.randrange(len(text))
        return self._one(
            *[text] * 6,
            text[:offset],
            text[offset:],
            text[:offset] + text[offset + 1 :],
        )

    def access_log(self) -> list[tuple]:
        def make_line() -> str:
            return make_log_line(
                self._one(
                    *["10.0.0.1"] * 4, "255.255.255.255", "0.0.0.0", "10.0.0.01", "::1"
                ),
                self._one("29/Feb/2024:23:59:59 -0930", "01/Mar/2023:00:00:00 +1400"),
                self._one(
                    "GET /a.png?b.gif HTTP/1.1", "PUT /steps", 'GET /\\"x.tif y', "-"
                ),
                self._one(200, 404),
                self._one(
                    "-",
                    "",
                    "http://a.b.test./ https://c.test",
                    "http://fernquill.example",
                ),
                self._one("cURL 1.2.3.4.5", "(/A 1 (b2) 3", 'é \\" (Sys 9x)'),
            )

        return [
            (self._damaged(make_line()), self._one("a", "b", "c", "d"))
            for _ in range(600)
        ]

    def ip_ranges(self) -> list[tuple]:
        return [(0, 0, "-0.5, 1"), (1, 2**24, "x"), (2**24 + 1, 2**32 - 1, " 90,-180 ")]

    def countries(self) -> list[tuple]:
        regions = ("EUROPE", "BALTICS", "ASIA", "", None)
        rates = ("1,5", " 7\t", "3", "x", None)
        column_choices = (
            regions,
            (1, 2**62, None),
            (1.0, 1.0, -2.0, None),
            rates,
            rates,
        )
        return [
            (name, *(self._one(*choices) for choices in column_choices))
            for name in NAMES
        ]

    def airports(self) -> list[tuple]:
        strings = (*NAMES, None)
        degrees = (-180.0, -90.0, -0.0, -1e-9, 90.0, 180.0, 1e300, None)
        column_choices = (
            *[strings] * 5,
            degrees,
            degrees,
            (2**31 - 1, 25, 1875, None),
            *[strings] * 5,
        )
        return [
            (airport_id, *(self._one(*choices) for choices in column_choices))
            for airport_id in range(60)
        ]

    def air_locations(self) -> list[tuple]:
        def make_sensor() -> dict:
            return {"id": self._one(*IDS, None), "name": None}

        def make_country() -> dict | None:
            return self._one(
                *[{"code": None, "name": self._one(*NAMES, "Poland", None)}] * 4, None
            )

        return [
            (1, None, self._one(*CITIES), make_country(), self._some(make_sensor))
            for _ in range(60)
        ]

    def air_readings(self) -> list[tuple]:
        timestamps = [
            "2022-05-31T23:30:00",
            " 2022-06-01T05:15:00+05:45 ",
            "1969-12-31T23:59:59.5Z",
        ]
        column_choices = (
            (*map(str, IDS), " +1 ", "1.0", "9" * 20, "77", None),
            (1, 2**40),
            (
                *timestamps,
                *timestamps,
                "2022-05-01T00:00:00.000001-01:00",
                "2022-05",
                "2022-05-01",
                None,
            ),
            ("pm25", "pm25", "pm10", "pm10", "pm25 ", "", None),
            ("ppb", None),
            (
                "1",
                "1.0",
                "-0",
                "2.5",
                " 3 ",
                "-4e0",
                "1e30",
                "1e999",
                "NaN",
                "1,5",
                "",
                None,
            ),
            (timestamp_at(0), timestamp_at(0.000001), timestamp_at(86400)),
        )
        return [
            tuple(self._one(*choices) for choices in column_choices) for _ in range(800)
        ]

    def ticks(self) -> list[tuple]:
        def make_row() -> tuple:
            numeric_fields = (self._one(*[self._price()] * 5, None) for _ in range(4))
            event_time = self._one(*[self._time()] * 12, *NEAR_EPOCH_TIMESTAMPS, None)
            trade_fields = (
                self._one(*IDS, None),
                self._one("A", "a", ""),
                self._one("buy", "sell", None),
            )
            return (*trade_fields, *numeric_fields, event_time, self._time())

        return [make_row() for _ in range(150)] * 2

    def heartbeats(self) -> list[tuple]:
        def make_row() -> tuple:
            event_time = self._one(self._time(), *NEAR_EPOCH_TIMESTAMPS, None)
            return (
                self._one(*IDS, 9, None),
                self._one("A", "a", "B"),
                event_time,
                self._time(),
            )

        return [make_row() for _ in range(40)] * 2

    def order_books(self) -> list[tuple]:
        def make_row(update_id: int) -> tuple:
            symbol = self._one("BTC/USD", "BTC/USD", "GRT/USD", "btc/usd", "")
            reset = self._one(*[False] * 9, True, None)
            return update_id, symbol, self._time(), self._side(), self._side(), reset

        return [make_row(update_id) for update_id in (*range(5, 300), *IDS)]

    def book_messages(self) -> list[tuple]:
        def make_payload(
            symbol: str, event_time: datetime, bids: list, asks: list, reset: bool
        ) -> str | None:
            fields = {
                "symbol": symbol,
                "timestamp": event_time.isoformat(),
                "bids": bids,
                "asks": asks,
            }
            corrupted_field = {
                self._one(*fields, *["reset"] * 20): self._one(1, "x", {}, None)
            }
            payload = json.dumps(
                fields | corrupted_field | ({"reset": True} if reset else {})
            )
            return self._one(
                *[payload, json.dumps(payload)] * 6, payload[:-1], f"{payload}]", None
            )

        return [
            (update_id, make_payload(*update), self._time())
            for update_id, *update in self.order_books()
        ]

    def page_nodes(self) -> list[tuple]:
        page_types = ("government", "government", "tvshow", "Tvshow", "", None)
        page_ids = (*IDS, *range(5, 70))
        return [
            (page_id, self._one(*NAMES, None), self._one(*page_types))
            for page_id in page_ids
        ]

    def page_links(self) -> list[tuple]:
        page_ids = (*IDS, *IDS, *range(75))
        return [(self._one(*page_ids), self._one(*page_ids)) for _ in range(130)] + [
            (0, 0),
            (1, 2),
        ] * 20


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write each table as a directory of two Parquet files."""
    generator = EdgeCaseTableGenerator(seed)
    for name, schema in schemas.TABLES.items():
        rows = getattr(generator, name)()
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in (0, 1):
            pq.write_table(
                create_arrow_table(rows[part::2], schema), table_dir / f"{part}.parquet"
            )
    return str(data_dir)
