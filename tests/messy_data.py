"""Randomly generated synthetic test tables with ties, nulls, duplicates and malformed text."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date

from quayside.cleaning.logistics import SCORE_COLUMNS
from quayside.sources.tables import RAW_TABLES

COUNTRIES = [
    ("Morocco", "MAR"),
    ("Morocco", "MAR"),
    ("morocco", "mar"),
    ("Morocco ", "MAR"),
    ("Côte d'Or", "CDO"),
    ("Co\u0302te d'Or", "CDO"),
    ('Isle, "North"', "ISN"),
    ("\U0001f6a2land", "SHP"),
    ("\uff21land", "WID"),
    ("NA", ""),
    (None, "NON"),
    ("Nowhere", None),
    (None, None),
]
PORT_NAMES = [
    *(f"Port of P{i}" for i in range(40)),
    "Port of Port of Twice",
    "port of lower",
    " Port of Padded ",
    "Port of Line\nBreak",
    "Port of Return\r\nBreak",
    'Quay "7", East',
    "Pier 2\\3\\",
    "#1 Dock",
    "Port of " + "Long " * 500,
    "C1",
    "None",
    "",
    None,
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
INVALID_DEPTHS = [
    None,
    "",
    "unknown",
    "12,5",
    "12d",
    "N/A",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    ".",
]
INVALID_DEPTHS += [
    " 12.5 ",
    "\t9\u00a0",
    "+9",
    "14.",
    ".5",
    "1.35e1",
    "-3",
    "0",
    "1 2",
    "\u0661\u0662",
]
MALFORMED_DATES = [
    None,
    "",
    "invalid",
    "2021-02-30",
    "01/03/2021",
    "2021-3-1",
    "2021-03",
    " 2021-03-01",
]
MALFORMED_DATES += [
    "2021-03-01\n",
    "2021-03-01T00",
    "0000-01-01",
    "2020-02-29",
    "2023-02-29",
]
MALFORMED_DATES += ["1900-01-31", "0001-01-01", "1582-10-10", "9999-12-31"]
YES_NO_VALUES = [
    "Yes",
    "Yes",
    "No",
    "yes",
    "Y",
    " Yes ",
    "\tYes",
    "Yes\u00a0",
    "",
    None,
]


class _MessyDataGenerator(random.Random):
    def either(self, default, edge_cases, probability=0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def numbered(self, rows):
        """Assign increasing row numbers with gaps of varying size, and return the rows shuffled."""
        row_no = -20
        for row in rows:
            row_no += self.choice([1, 1, 1, 2, 1000, 2**40])
            row["row_no"] = row_no
        return self.sample(rows, len(rows))

    def logistics_index(self):
        country, iso3 = self.choice(COUNTRIES)
        scores = {
            s: self.either(round(self.uniform(0.5, 5.5), 1), INVALID_NUMBERS)
            for s in SCORE_COLUMNS
        }
        rank = self.choice([None, 1, 7, 90])
        return {"country": country, "iso3": iso3, "rank": rank, **scores}

    def ports(self):
        country, iso3 = self.choice(COUNTRIES[: self.choice([4, len(COUNTRIES)])])
        base_lat, base_lon = self.choice(
            [(0, 179), (0, -179), (88, 0), (88, 170), (35, -6)]
        )
        return {
            "port_name": self.choice(PORT_NAMES),
            "country": country,
            "iso3": iso3,
            "latitude": self.either(
                base_lat + self.randint(-4, 4) / 2, [*INVALID_NUMBERS, 90.0, -90.5]
            ),
            "longitude": self.either(
                base_lon + self.randint(-2, 2) / 2, [*INVALID_NUMBERS, 999.0]
            ),
            "max_depth": self.either(
                str(self.randint(40, 250) / 10), INVALID_DEPTHS, 0.3
            ),
            **{
                name: self.choice(YES_NO_VALUES)
                for name in ("anchorage", "drydock", "railway")
            },
            "congestion_index": self.either(
                self.randint(0, 20) / 20, [*INVALID_NUMBERS, -0.1, 1.35]
            ),
            "harbor_size": self.either(
                self.choice(["VL", "L", "M"]), [None, "", "vl", "L "]
            ),
            "annual_teu_millions": self.either(
                self.randint(1, 90) / 10, [*INVALID_NUMBERS, 0.0, -1.0]
            ),
        }

    def trade_flows(self):
        (reporter, reporter_iso), (partner, partner_iso) = self.choices(COUNTRIES, k=2)
        row = {
            "year": self.either(self.randint(2021, 2024), [None, 23, 2020, 2025, -1]),
            "reporter": reporter,
            "partner": partner,
            "flow": self.either(
                self.choice(["Export", "Import"]), [None, "export", "Re-export"]
            ),
            "reporter_iso": reporter_iso,
            "partner_iso": partner_iso,
            "trade_value_usd": self.either(
                round(10 ** self.uniform(0, 12), 2),
                [*INVALID_NUMBERS, 0.0, -5e9, 1e9, 1e10, 5e10],
                0.3,
            ),
        }
        hot_key = {
            "year": 2023,
            "reporter": "Morocco",
            "partner": "Côte d'Or",
            "flow": "Export",
        }
        return {**row, **hot_key} if self.random() < 1 / 3 else row

    def canal_traffic(self):
        waterway_id = self.choice([1, 1, 1, 2, 3, 4, 5, 6])
        northbound = self.either(self.randint(400, 500), [0, 9000], 0.03)
        southbound = northbound and self.randint(400, 500)
        if waterway_id == 4:
            northbound = southbound = 50
        discrepancy = {1: self.choice([0, 5, -6]), 2: self.choice([0, 5, -5])}.get(
            waterway_id, 0
        )
        total = northbound + southbound + discrepancy
        event_flags = [None, "normal", "Houthi Crisis", "Ever Given Blockage"]
        month = f"{self.randint(2019, 2024)}-{self.randint(1, 12):02d}-01"
        return {
            "waterway_id": self.either(waterway_id, range(10, 20), 0.03),
            "date": self.either(month, MALFORMED_DATES),
            "northbound": self.either(northbound, [None], 0.1),
            "southbound": self.either(southbound, [None], 0.1),
            "total_transits": self.either(
                total, [None], {5: 0.9}.get(waterway_id, 0.1)
            ),
            "event_flag": self.either(
                "Normal", event_flags, {6: 1}.get(waterway_id, 0.3)
            ),
        }

    def road_routes(self):
        edge_case_distances = [*INVALID_NUMBERS, 0.0, -3.0, 0.5, 5.0, 99.9]
        distance_km = self.either(self.randint(1, 14) * 50.0, edge_case_distances, 0.25)
        city = self.either(
            f"C{self.randint(1, 150)}", [None, "", "Hub City", "Hub City"]
        )
        return {
            "start_port": self.either(self.choice(PORT_NAMES), ["Port of P0"], 0.2),
            "destination_city": city,
            "country_iso": self.choice(["MAR", "MAR", "MAR", "mar", "CDO", None]),
            "distance_km": distance_km,
            "duration_minutes": self.either(
                self.randint(30, 600) * 1.0, [*INVALID_NUMBERS, 0.0, -1.0]
            ),
            "risk_level": self.either(
                self.choice(["Low", "Medium", "High"]), [None, "high", ""]
            ),
        }

    def canal_markers(self):
        marker_date = date(
            self.randint(2018, 2025), self.randint(1, 12), self.choice([1, 2, 28])
        )
        return {
            "waterway_id": self.either(self.choice([1, 1, 2, 5, 11]), [None, 99]),
            "marker_date": self.either(marker_date, [None]),
            "label": self.choice(["Fog", None]),
        }

    def csv_deliveries(self):
        table = self.choice(RAW_TABLES)
        columns = self.sample(list(table.file_columns), len(table.file_columns))
        columns = self.either(
            columns, [columns + ["notes"], columns + ["Source-Réf"]], 0.4
        )
        columns = self.either(columns, [columns[1:], columns + columns[:1]])
        format_header = self.choice(
            [str, str.upper, lambda name: f" {name.replace('_', ' ').title()}\t"]
        )
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.either(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(
            self.either("", ["\ufeff", line_ending, "\ufeff" + line_ending], 0.4)
        )
        writer.writerow(map(format_header, columns))
        corruption_rate = self.choice([0, 0.1])
        edge_case_cells = [
            "NA",
            "#N/A N/A",
            " NA",
            "?",
            "1,234.5",
            "2023.0",
            "2023.5",
            " 7 ",
            "2.023e3",
        ]
        edge_case_cells += [
            "9223372036854775807",
            "9223372036854775808",
            '"',
            '""',
            ",",
        ]
        for _ in range(self.choice([0, 1, 5, 30])):
            row = {"notes": 'late, "again"\nsee file', **getattr(self, table.name)()}
            cells = [
                self.either(row.get(name), edge_case_cells, corruption_rate)
                for name in columns
            ]
            cells = self.either(
                cells,
                [cells[:2], cells + [""], cells + ["a", "b"], [" "]],
                corruption_rate,
            )
            writer.writerows([cells] * self.choice([1, 1, 1, 2]))
            buffer.write(self.either("", [line_ending]))
        content = buffer.getvalue()
        content = self.either(content, [content.rstrip("\r\n")], 0.3)
        return {"dataset": table.name, "content": content}


def generate_messy_tables(seed):
    """Generate all input tables, skewing about a third of rows to one trade key or waterway."""
    generator = _MessyDataGenerator(seed)
    row_counts = {
        "logistics_index": 60,
        "ports": 400,
        "trade_flows": 1500,
        "canal_traffic": 700,
        "road_routes": 600,
    }
    tables = {
        name: generator.numbered([getattr(generator, name)() for _ in range(n)])
        for name, n in row_counts.items()
    }
    tables["canal_markers"] = [generator.canal_markers() for _ in range(200)]
    tables["csv_deliveries"] = [generator.csv_deliveries() for _ in range(90)] + [
        {"dataset": "trade_flows", "content": ""},
        {"dataset": "ports", "content": "\ufeff"},
        {"dataset": "road_routes", "content": "\r\n\n"},
        {"dataset": "weather", "content": ""},
        {"dataset": "weather", "content": 'ÉTÉ Wind\n""\n3\nnull\n"null"\n'},
        {"dataset": "weather", "content": ",\n,\n,,\n"},
    ]
    return tables
