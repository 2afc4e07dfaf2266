"""Generate a small synthetic, deliberately corrupted dataset in which nearly every row is an edge case.

Each column is sampled from a short list of valid and invalid values to force duplicate keys and ranking ties.
"""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import make_arrow_table
from wingledger.sources.dataset import MEMBER_FEEDS, SCHEMAS
from wingledger.sources.layouts import FORMAL, REGIONAL_LAYOUTS, Layout

KNOWN_IDS = [f"{n:04}" for n in range(1, 25)] + ["", " 0001", "ü1"]
IDS = (
    ["0001"] * 15
    + KNOWN_IDS
    + [f"{n:04}" for n in range(25, 40)]
    + [None, " ", "0002 ", "\t0003", "1", "#4"]
)
NAMES = [
    "Ila Voss",
    "ILA VOSS",
    "Ila Vos",
    "Ila Moss",
    "Oren Pike",
    "Orin Pyke",
    "Zoë Lund",
    "Zoe Lund",
    "明 山田",
    "A",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    " Ila Voss ",
    'Pike, "Oz"',
    "back\\slash\\",
    "🛫 Lund",
    "NULL",
    '""',
    "x" * 1000,
]
TIERS = ["PLT", "GLD", "SLV"] * 5 + ["gld", " slv ", "\tPLT", "BRZ", "", None]
COUNTRIES = ["USA", "AUS", "IND"] * 2 + [
    "NZL",
    "usa",
    " IND",
    "",
    " ",
    "U5A",
    "UNROUTED",
    "USA\n",
    None,
]
NUMERIC_STRINGS = [
    "4075",
    "0800",
    " -12.5 ",
    "+.5",
    "7.",
    "1e3",
    "1,000",
    "N/A",
    "",
    "9223372036854775808",
    "١٢",
    None,
]
ENROLLMENT_DATES = [date(2019, 1, 11), date(2020, 2, 29), date(2021, 11, 3)]
FLIGHT_DATES = [
    date(2020, 2, 29),
    date(2022, 5, 16),
    date(2022, 5, 17),
    date(2022, 9, 1),
]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(2000, 2, 29),
    date(1990, 8, 15),
    date(1990, 8, 16),
] * 2 + [date(2022, 8, 16)]
EVENT_DATES = [
    date(1582, 10, 10),
    date(2022, 5, 31),
    date(2022, 6, 30),
    date(2022, 7, 1),
    date(2022, 8, 20),
]
BAD_DATES = [
    None,
    "",
    " ",
    "null",
    "20210230",
    "2021-13-13",
    "31/12/2021",
    "2021-1-5",
    "110120199",
    " 20220101",
]
BATCH_IDS = ["20220802", "20220803", "20220810", "20220815", "020220804", "a/b=c %20*"]
INGESTION_TIMESTAMPS = [
    datetime(2022, 8, 2, 6),
    datetime(2022, 8, 2, 6, 0, 0, 1),
    datetime(2022, 10, 2, 2, 30),
]
TXN_IDS = ["T1"] * 20 + [f"T{n}" for n in range(2, 90)] + ["t2", "", " "]
PARTNERS = ["Kestrel Inns", "kestrel inns", "Ölbaum Cars", "🛫", "ｚ", "", None]
MILES = [500, 500, 1200, 75_000, 0, -300, 2**33, None]
STATUSES = ["COMPLETED"] * 4 + [
    "PENDING",
    "PENDING",
    "CANCELLED",
    " PENDING",
    "REFUNDED",
    "",
    None,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " \t\n",
    "null",
    "42",
    '"text"',
    "[]",
    "{",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
    "<p>",
]

_DATE_FORMAT_TEMPLATES = {
    "yyyy-MM-dd": "{0:%Y-%m-%d}",
    "yyyyMMdd": "{0:%Y%m%d}",
    "ddMMyyyy": "{0:%d%m%Y}",
    "MMddyyyy": "{0.month}{0:%d%Y}",
    "M/d/yyyy": "{0.month}/{0.day}/{0.year}",
}


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def build(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    landing_rows = generator.numbered(
        "record_id", [{"raw_record": generator.portal_record()} for _ in range(150)]
    )
    envelopes = [{**generator.envelope(), **generator.stamps()} for _ in range(150)]
    fact_rows = [generator.report() for _ in range(300)]
    return {
        **{
            name: generator.numbered(
                "record_id",
                [generator.member_record(layout, "two\nlines") for _ in range(200)],
            )
            for layout, name in MEMBER_FEEDS.items()
        },
        "member_landing": landing_rows + landing_rows[:20],
        "member_csv_files": generator.numbered(
            "file_id", [generator.csv_file() for _ in range(40)]
        ),
        "member_dim": [generator.stored_member(member_id) for member_id in KNOWN_IDS],
        "redemption_feed": envelopes + envelopes[:20],
        "redemption_json_lines": generator.numbered(
            "record_id", [{"json_text": generator.json_line()} for _ in range(150)]
        ),
        "redemption_json_files": generator.numbered(
            "file_id", [{"file_text": generator.json_file()} for _ in range(40)]
        ),
        "redemption_fact": fact_rows + fact_rows[:30],
    }


class _RowGenerator(random.Random):
    def sometimes(
        self, default: object, alternatives: list, probability: float = 0.15
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def stamps(self) -> dict:
        file_name = self.choice(["a.csv", "A.csv", 'in/b, "c".csv'])
        return dict(
            source_file=file_name,
            batch_id=self.choice(BATCH_IDS),
            ingestion_ts=self.choice(INGESTION_TIMESTAMPS),
        )

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        rows_with_metadata = [{**row, **self.stamps()} for row in rows]
        return [
            {**row, id_column: row_id}
            for row_id, row in enumerate(rows_with_metadata + rows_with_metadata[:5])
        ]

    def date_text(self, dates: list[date], pattern: str = "yyyyMMdd") -> str | None:
        return self.sometimes(
            _DATE_FORMAT_TEMPLATES[pattern].format(self.choice(dates)), BAD_DATES
        )

    def member_record(self, layout: Layout, *extra_names: str) -> dict:
        dates_by_field = {
            "enrollment_date": ENROLLMENT_DATES,
            "flight_date": FLIGHT_DATES,
            "dob": BIRTH_DATES,
        }
        fields = {
            **{
                field: self.date_text(dates, layout.form_of(field).pattern)
                for field, dates in dates_by_field.items()
            },
            "member_id": self.choice(IDS),
            "member_name": self.sometimes(
                self.choice(NAMES), [*EDGE_CASE_NAMES, *extra_names], 0.3
            ),
            "tier_code": self.choice(TIERS),
            "country": self.choice(COUNTRIES),
            "post_code": self.choice(NUMERIC_STRINGS),
        }
        fallback_values = ["Y", " C", "", None]
        return {
            column: fields.get(field, self.choice(fallback_values))
            for column, field in layout.columns.items()
        }

    def stored_member(self, member_id: str) -> dict:
        return dict(
            member_id=member_id,
            member_name=self.choice([*NAMES, ""]),
            enrollment_date=self.choice(ENROLLMENT_DATES),
            flight_date=self.choice([*FLIGHT_DATES, None]),
            tier_code=self.choice(TIERS),
            country=self.choice(COUNTRIES),
            dob=self.choice([*BIRTH_DATES, None]),
            age=self.choice([22, 31, 32, None]),
            stale_member=self.choice([True, False, None]),
            updated_ts=self.choice([*INGESTION_TIMESTAMPS, None]),
        )

    def loosened(self, record: dict) -> dict:
        """Simulate schema drift by randomly dropping, reordering and uppercasing keys and changing value types."""
        items = [(key, value) for key, value in record.items() if self.random() > 0.03]
        mistyped_values = [20220701, 12.5, -3, True, {"a": [1]}, ["b"]]
        self.shuffle(items)
        return {
            self.sometimes(key, [key.upper()], 0.02): self.sometimes(
                val, mistyped_values, 0.05
            )
            for key, val in items
        }

    def json_text(self, value: object, **options: object) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5, **options)
        return self.sometimes(
            text,
            [*INVALID_JSON_OBJECTS, text[:-1], text + "}", f" {text} ", f"[{text}]"],
            0.25,
        )

    def portal_record(self) -> str | None:
        extra_fields = self.choice(
            [
                {},
                {"home_airport": " syd"},
                {"preferences": {"seat": "A"}, "remarks": [], "é": None},
            ]
        )
        return self.json_text(
            self.loosened({**self.member_record(FORMAL), **extra_fields})
        )

    def csv_file(self) -> dict:
        layout = self.choice(REGIONAL_LAYOUTS)
        header = self.sample(list(layout.columns), len(layout.columns))
        header = self.sometimes(
            header, [header[1:], [*header, "note", "note"], [*header, header[0]]], 0.3
        )

        def make_csv_line(record: dict) -> str:
            fields = [record.get(name) or "" for name in header]
            quoted = [
                '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
                for text in fields
            ]
            text = ",".join(quoted)
            return self.sometimes(
                text, ["", " ", text + ",x", '"' + text.replace('"', ""), "0001,Ila"]
            )

        lines = [
            ",".join(header),
            *(
                make_csv_line(self.member_record(layout))
                for _ in range(self.randrange(12))
            ),
        ]
        text = (
            self.choice(["", "\ufeff"])
            + self.choice(["\n", "\r\n"]).join(lines)
            + self.choice(["", "\n"])
        )
        country = self.sometimes(layout.country, [None, "usa", "NZL", "AUS"])
        return dict(
            country=country, file_text=self.sometimes(text, [None, "", "\n" + text])
        )

    def txn(self) -> dict:
        status = self.choice(STATUSES)
        return dict(
            txn_id=self.sometimes(self.choice(TXN_IDS), [None], 0.05),
            txn_date=self.date_text(EVENT_DATES),
            partner=self.choice(PARTNERS),
            miles_redeemed=self.choice(MILES),
            status=self.sometimes(status, ["completed", "Pending"]),
        )

    def envelope(self) -> dict:
        transactions = [
            self.sometimes(self.txn(), [None], 0.05) for _ in range(self.randrange(5))
        ]
        redemptions = self.sometimes(transactions, [None, transactions * 2])
        return dict(
            member_id=self.choice(IDS),
            feed_date=self.date_text(EVENT_DATES),
            redemptions=redemptions,
        )

    def loose_envelope(self) -> dict:
        envelope = self.envelope()
        for redemption in filter(None, envelope["redemptions"] or []):
            redemption.update(
                self.loosened(redemption),
                miles_redeemed=self.sometimes(
                    redemption["miles_redeemed"], NUMERIC_STRINGS
                ),
            )
        if envelope["redemptions"] and self.random() < 0.1:
            envelope["redemptions"].insert(
                0, self.choice([7, [], "", json.dumps(self.txn())])
            )
        return self.loosened(envelope)

    def json_line(self) -> str | None:
        return self.json_text(self.loose_envelope())

    def json_file(self) -> str | None:
        invalid_envelopes = [None, 7, [], json.dumps(self.envelope())]
        envelopes = [
            self.sometimes(self.loose_envelope(), invalid_envelopes)
            for _ in range(self.randrange(6))
        ]
        return self.json_text(
            self.sometimes(envelopes, [self.loose_envelope()]), indent=2
        )

    def report(self) -> dict:
        return dict(
            member_id=self.choice(IDS) or "",
            feed_date=self.choice(EVENT_DATES),
            txn_id=self.choice(TXN_IDS),
            txn_date=self.choice([*EVENT_DATES, None]),
            partner=self.choice(PARTNERS),
            miles_redeemed=self.choice(MILES),
            status=self.choice(STATUSES),
            ingestion_ts=self.choice([*INGESTION_TIMESTAMPS, None]),
        )
