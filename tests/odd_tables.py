"""Generate small source tables of edge-case rows from a random seed.

All names, addresses and deliberately corrupted files are synthetic test data. Values are sampled
from short lists, so collisions, reverted changes and duplicates are far more common than in
real data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

DAYS = [date(2024, month, 1) for month in range(1, 6)]

_FIRST_NAMES = ["Ann", "ANN", "Ann ", "Anne", "Än", "Bo", " Bo", "李", "𝒜nn"]
_LAST_NAMES = ["Lee", "lee ", "Le", "Leé", "O'Neil", 'Van "der", Berg']
_EMAILS = [
    "ann@example.com",
    "ANN@example.com",
    "bo.b-b@x.example.org",
    "é_1@例.jp",
    "bo@example",
]
_CITIES = ["Oak", "OAK ", " Oak", "Öak", "Elm+Ash Town", "Fir's 100%"]
_STATES = ["WA", "wa ", " OR ", "Wash"]
_ZIPS = ["98001", "98001", " 98001", "00501", "501"]
_STREETS = ["1 Main St", "1 MAIN ST ", "2 Hill Rd, Flat 3"]
_NAMES = ["North", "NORTH ", 'South, "the" old', "East (DELETED) wing", " West\\", ""]
_NOTES = [
    "Plain",
    "PLAIN  ",
    'a, "b" \\ c',
    "two\nlines",
    "cr\r\nlf\r",
    " ",
    "",
    "\\",
    "#x",
]
_TIMES = [
    "09:00:00",
    "09:45:00",
    "09:30:00",
    "17:15:00",
    "21:00:00",
    "05:00:00",
    "00:00:00",
]
_SITE_IDS = [100, 150, 200, 250, 300, 400, 99, -150]
_MESSAGES = [
    "dim synced",
    "DIM FILLED  ",
    "synced",
    "x synced\n",
    "Timeout",
    "a\nb",
    "",
]
# 02:30 on 10 March 2024 falls in the US daylight saving time gap.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1999, 12, 31, 23, 59, 59, 999_999),
    datetime(2000, 1, 1),
    datetime(2030, 12, 31, 23, 59, 59),
    datetime(2031, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 30),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table. Each extract table omits one date in ``DAYS``."""
    rng = _RandomDataGenerator(seed)
    visits = rng.extracts(range(2**33, 2**33 + 400), rng.visit)
    return {
        "patients": rng.extracts(range(1, 31), rng.patient),
        "visits": visits,
        "procedure_list": rng.extracts(range(1, 7), rng.procedure),
        "sites": list(zip(_SITE_IDS, [*_CITIES, None, "Pine"], strict=True)),
        "clinics": rng.with_copies(rng.extracts(range(-1, 5), rng.clinic)),
        "doctors": rng.with_copies(rng.extracts(range(-1, 7), rng.doctor)),
        "shifts": rng.with_copies(rng.extracts(range(2, 8), rng.shift)),
        "doctor_shifts": rng.with_copies(rng.extracts(range(1, 200), rng.worked_shift)),
        "drop_files": [rng.drop_file(file_number, visits) for file_number in range(60)],
        "etl_jobs": [("j1", "Load"), ("J1", "load "), ("j2", "Étape"), ("j3", "Idle")],
        "job_steps": rng.with_copies([rng.step() for _ in range(300)]),
        "etl_log": [rng.log_entry(log_id) for log_id in rng.sample(range(1000), 400)],
    }


class _RandomDataGenerator(Random):
    def mostly(self, common_values: Sequence, *edge_cases):
        """Return a random common value or, 5% of the time, null or an edge case."""
        return self.choice(
            [None, *edge_cases] if self.random() < 0.05 else common_values
        )

    def extracts(
        self, ids: Iterable[int], generate_values: Callable[[], tuple]
    ) -> list[tuple]:
        days = sorted(self.sample(DAYS, len(DAYS) - 1))
        rows = []
        for row_id in ids:
            original, alternate = generate_values(), generate_values()
            updated = tuple(
                self.choice([a, a, b]) for a, b in zip(original, alternate, strict=True)
            )
            extract_dates = (day for day in days if self.random() < 0.85)
            rows += [
                (row_id, day, *self.choice([original, updated]))
                for day in extract_dates
            ]
        self.shuffle(rows)
        return rows

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def moment(self) -> datetime | None:
        day = datetime(2023, 12, 30) + timedelta(
            self.choice([0, 1, 2, 3, 33, 34, 62, 93, 124])
        )
        offsets = [
            timedelta(hours=hours) for hours in (0, 4.99, 5, 9, 9.75, 17.25, 21.5)
        ]
        return self.mostly([day + offset for offset in offsets], *_EDGE_CASE_TIMESTAMPS)

    def place(self) -> tuple:
        return (
            self.mostly(_CITIES, "c" * 100, "c" * 101, ""),
            self.mostly(_STATES, "s" * 95, "s" * 101),
            self.mostly(
                _ZIPS, "", "98001-1234", "٩٨٠٠١", "1234567890", "98001\n", "-5"
            ),
        )

    def patient(self) -> tuple:
        return (
            self.mostly(_FIRST_NAMES, "", "f" * 99),
            self.mostly(_LAST_NAMES, " "),
            self.mostly([*_EMAILS, "bo@example (error)"], "", " (error)"),
            self.mostly(_STREETS, ""),
            *self.place(),
        )

    def doctor(self) -> tuple:
        names = self.mostly(_FIRST_NAMES, "f" * 199), self.mostly(_LAST_NAMES)
        return *names, self.mostly(_EMAILS, "e" * 101), *self.place()

    def clinic(self) -> tuple:
        return self.mostly(_NAMES, "n" * 100, "n" * 101), *self.place()

    def procedure(self) -> tuple:
        prices = [Decimal("100"), Decimal("100.0001"), Decimal("250.5")]
        return (
            self.mostly(_NAMES, "n" * 101),
            self.mostly(_NOTES, "d" * 1001),
            self.mostly(prices),
        )

    def shift(self) -> tuple:
        return self.mostly(_TIMES, "9:00:00", "09:00:00\n"), self.mostly(
            _TIMES, "24:00:00"
        )

    def worked_shift(self) -> tuple:
        timestamp = self.moment()
        if timestamp and self.random() < 0.9:
            timestamp = datetime(timestamp.year, timestamp.month, timestamp.day)
        clinic_id = self.mostly(range(1, 4), -1, 9)
        shift_id = self.mostly(range(2, 8), 9)
        return timestamp, clinic_id, shift_id, self.mostly(range(1, 7), -1, 9)

    def visit(self) -> tuple:
        extreme_charges = [
            "999999999999999.99",
            "1000000000000000.00",
            "-9999999999999999.99",
        ]
        charge = self.mostly(
            ["100.00", "250.50", "99.99", "0.00", "-20.00"], *extreme_charges
        )
        return (
            self.moment(),
            self.mostly(_SITE_IDS, 900),
            self.mostly([*range(1, 31), *[1] * 15], 77),
            self.mostly([*range(1, 7), None], -1, 9),
            self.mostly(range(1, 7), 9),
            charge and Decimal(charge),
        )

    def step(self) -> tuple:
        return (
            self.choice(["j1", "j1", "J1", "j2", "gone"]),
            self.mostly(["(whole job)", "Load", "load", "Ünload"], ""),
            self.mostly(
                [20240310, 20240311], 20240230, 240310, -1, 120240310, 19691231
            ),
            self.mostly([0, 10000, 10000, 23000, 235959], 240000, 6000, 60, -1),
            self.mostly([0, 130, 5959, 250000], 160, 6000, -5, 2_147_480_000),
            self.mostly([0, 1, 1, 1, 2, 3, 4], 5, -1),
        )

    def log_entry(self, log_id: int) -> tuple:
        start = datetime(2024, 3, self.choice([10, 11]))
        seconds = [0, 3600, 3630.5, 3690, 3690.001, 9000, 86_399.9]
        return (
            log_id,
            self.mostly(
                [start + timedelta(seconds=n) for n in seconds],
                _EDGE_CASE_TIMESTAMPS[-1],
            ),
            self.mostly(["j1", "j1", "J1", "j2", "gone"]),
            self.mostly(
                ["fill_dim_dates", "FILL_DIM_DATES ", " fill_dim_dates", "sync"], ""
            ),
            self.mostly(_MESSAGES, "m" * 2001),
        )

    def drop_file(self, file_number: int, visits: list[tuple]) -> tuple:
        day = (self.moment() or datetime(2024, 2, 2)).date()
        folder = self.mostly(_CITIES, "x" * 21, "_Oak", "..", "a:b*[c]", "k=v", "%41")
        date_prefix = (
            self.mostly([f"{day:%Y%m%d}"], "20240230", "2024-1-1", "_0240101")
            or "00000000"
        )
        file_type = (
            self.mostly(["Visits", "Visits", "NewPatients"], "visits", "Notes")
            or "News"
        )
        filename = f"{date_prefix}{file_type} ({file_number}).csv{self.mostly([''], '.gz') or ''}"
        if file_type.startswith("New"):
            columns = ["FName", "LName", "Email", "Address", "City", "State", "ZipCode"]
            records = [self.patient() for _ in range(self.randrange(6))]
        else:
            columns = ["Time", "Clinic", "Patient", "Doctor", "Procedure", "Charge"]
            existing = [row[2:] for row in visits if row[2] and row[2].date() == day]
            incoming = [
                *self.sample(existing, min(20, len(existing))),
                *(self.visit() for _ in range(5)),
            ]
            records = list(map(self._visit_cells, incoming))
        arrival_time = datetime(day.year, day.month, day.day) + timedelta(
            hours=self.choice([24, 25, 90])
        )
        path = f"in/{folder}/{filename}" if folder else filename
        return (
            path,
            arrival_time,
            self.mostly([self._csv(columns, records)], "\ufeff", "\n") or "",
        )

    def _visit_cells(self, visit: tuple) -> tuple:
        timestamp, site_id, patient_id, doctor_id, procedure_id, charge = visit
        time_text = timestamp and f"{timestamp.hour}:{timestamp:%M:%S}".removesuffix(
            ":00"
        )
        return (
            self.mostly([time_text], "24:00", " 9:00 ", "9:5", "09:00:60", " "),
            site_id,
            self.mostly([patient_id], 31, 32, "٣", "1e1", "+1", "9" * 19),
            self.mostly([doctor_id], " 001", "1\t"),
            procedure_id,
            self.mostly(
                [charge, charge, "7.5"], "1.234", "1.", ".5", "1,000", "9" * 17
            ),
        )

    def _csv(self, columns: list[str], records: list[tuple]) -> str:
        order = self.sample(range(len(columns)), len(columns))
        order = self.mostly([order], order[1:], order + order[:1]) or order
        lines = [
            ",".join(self._cell(row[i]) for i in order) for row in [columns, *records]
        ]
        fuzzed_lines = (
            self.mostly([line], f"{line},x", line[:9], f'{line}"', f'"{line}', lines[0])
            for line in lines
        )
        text = self.choice(["\n", "\r\n"]).join(line or "" for line in fuzzed_lines)
        return (
            self.choice(["", "\ufeff"]) + text + self.choice(["", "\n", "\r\n", "\r"])
        )

    def _cell(self, value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        if "," in text or '"' in text or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text
