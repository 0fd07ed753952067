"""Small test tables with many edge cases. All names, numbers and corrupted values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from dealdesk.sources.schemas import SCHEMAS, column_names

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 8, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

PRODUCT_LINES = ["Kites", "Sleds", "Yachts"]
EDGE_CASE_PRODUCT_LINES = [
    None,
    "",
    " \xa0",
    "kites",
    "\tKites\r\n",
    "\N{EM SPACE}Sleds",
    "Éclairs",
    "it's `a` \\ ${x}.y",
    "NA",
]
STATUSES = [
    "Shipped",
    "Shipped",
    "Resolved",
    "On Hold",
    "In Progress",
    "Cancelled",
    "Disputed",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "SHIPPED",
    " resolved\x85",
    "on-hold",
    "On  Hold",
    "-Shipped",
    "Canceled",
    "ſhipped",
    "nan",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "NULL",
    " NA",
    "N/A",
    'say "hi", twice',
    "a\r\nb\rc\n",
    "\\",
    '\\"',
    "#1",
    " padded ",
    "😀",
    "～",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    " 41.0\t",
    "4e1",
    "1.2E2",
    "5.",
    ".5",
    ".",
    "+7",
    "-0",
    "0",
    "-3",
    "2.5",
    "$9.50",
    "12,50",
    "7d",
    "1f",
    "0x1F",
    "inf",
    "Infinity",
    "1e999",
    "1e",
    "2147483647",
    "2147483648",
    "-2147483648",
    "１２",
    "1 2",
    "1_000",
]
EDGE_CASE_DATES = [
    None,
    "N/A",
    "2024-02-29",
    "2023-02-29",
    "2021-3-4",
    "02/03/2021",
    "2/30/2021 0:00",
    "13/1/2021",
    "3/14/2021 2:30",
    "1/1/2021 24:00",
    "1/1/2021 23:59:59",
    "1/1/2021 7:5",
    "1/1/2021 7:60",
    "1/1/2021  7:00",
    "2021-01-01T07:00",
    "0000-01-01",
    "0001-01-01",
    "10/10/1582",
    "9999-12-31 23:59",
    "\xa01/2/2022 3:04:05\n",
    "1/1/21",
    "2021",
    "soon",
]
PHONES = [
    None,
    "",
    "none",
    "212-555-0100",
    "1 212 555 0100",
    "555-0100",
    "617-0100",
    "020 7946 0100",
    "0",
    "01.23.45.67.89",
    "\t+44 (0)20 7946 0100",
    "+358 9 8045 010",
    "+35 1234 5678",
    "+55 11 5555 0100",
    "+44",
    "+",
    "+1 1 212 555 0100",
    "(+44) 20 7946 0100",
    "٥٥٥ 0100",
    "26.47.0100",
    "555-0100 ext. 12",
]
LOCATIONS = [
    ("NYC", "NY", "USA"),
    ("Boston", "MA", "USA"),
    ("Boston", None, "USA"),
    ("London", None, "UK"),
    (" Paris\t", "NA", "France "),
    ("paris", "", "France"),
    ("Gensve", None, "Switzerland"),
    ("Genf", None, "Switzerland"),
    ("Montreal", "QC", "Canada"),
    (None, None, None),
    ("Oslo", None, "nan"),
    ("NULL", None, "Norway"),
    ("Atlantis", None, "Mu"),
]


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the table's declared schema."""
    schema = pa.schema(
        [
            (column.split()[0], _ARROW_TYPES[column.split()[1]])
            for column in SCHEMAS[name].split(",")
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path, write_statistics=False
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_deal(deal_id: int, **overrides) -> dict:
    """Build a deal record from valid defaults and optional column overrides."""
    defaults = (
        deal_id,
        1,
        datetime(2023, 6, 1),
        2,
        6,
        2023,
        20,
        90.1,
        100.0,
        "Shipped",
        "Kites",
        "K1",
        "Acme",
        "UK",
    )
    return dict(zip(column_names("deals"), defaults), **overrides)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        return START + timedelta(hours=self.randrange(0, 72, 3))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Duplicate a sample of rows, repeat one row many times to add skew, and shuffle the result."""
        rows = rows + self.sample(rows, len(rows) // 8) + [rows[1]] * (len(rows) // 3)
        return self.sample(rows, len(rows))


def _generate_deals(rng: _RandomDataGenerator) -> list[dict]:
    edge_case_prices = [None, NAN, INF, -INF, 0.0, -0.0, -40.0, 1e-3, 1e7]
    edge_case_timestamps = [
        None,
        datetime(2021, 3, 14, 2, 30),
        datetime(1901, 1, 1, 0, 0, 0, 500_000),
    ]
    rows = []
    for deal_id in [-5, *range(1, 480), 2**62, 2**62 + 1]:
        msrp = float(rng.randrange(40, 200))
        rows.append(
            make_deal(
                deal_id,
                ordernumber=rng.mostly(deal_id // 4, [None]),
                orderdate=rng.mostly(
                    datetime(2021, 1, 1) + timedelta(days=rng.random() * 1400),
                    edge_case_timestamps,
                ),
                qtr_id=rng.mostly(rng.randint(1, 4), [None, 10]),
                month_id=rng.mostly(rng.randint(1, 12), [None, 0, 13]),
                year_id=rng.mostly(rng.randint(2021, 2024), [None, 11, -1]),
                quantityordered=rng.mostly(
                    rng.randint(1, 60), [None, 0, -3, 90_000, 2**31 - 1]
                ),
                priceeach=rng.mostly(
                    round(msrp * rng.choice([0.5, 1, 1.1, rng.uniform(0.3, 1.3)]), 2),
                    edge_case_prices,
                ),
                msrp=rng.mostly(msrp, edge_case_prices),
                status=rng.mostly(rng.choice(STATUSES), EDGE_CASE_STATUSES, 0.25),
                productline=rng.mostly(
                    rng.choice(PRODUCT_LINES), EDGE_CASE_PRODUCT_LINES, 0.25
                ),
                productcode=None,
                customername=rng.mostly("Acme", EDGE_CASE_TEXTS, 0.6),
            )
        )
    return rng.sample(rows, len(rows))


def _generate_raw_order_lines(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "ordernumber": rng.mostly(rng.randrange(40) * 300_000, [None], 0.05),
            "orderlinenumber": rng.mostly(rng.randint(1, 3), [None], 0.05),
            **{
                name: rng.mostly(str(rng.randint(20, 60)), EDGE_CASE_NUMBERS, 0.35)
                for name in ("quantityordered", "priceeach", "msrp", "salesamount")
            },
            "orderdate": rng.mostly("7/4/2022 0:00", EDGE_CASE_DATES, 0.6),
            "status": rng.mostly(rng.choice(STATUSES), EDGE_CASE_STATUSES, 0.3),
            "qtr_id": rng.mostly(3, [None]),
            "month_id": rng.mostly(rng.randint(7, 8), [None, 13]),
            "year_id": rng.mostly(2022, [None]),
            "productline": rng.mostly(
                rng.choice(PRODUCT_LINES), EDGE_CASE_PRODUCT_LINES, 0.3
            ),
            "productcode": rng.mostly("K1", EDGE_CASE_TEXTS),
            "customername": rng.mostly("Acme", EDGE_CASE_TEXTS, 0.5),
            "phone": rng.choice(PHONES),
            "addressline2": rng.choice(EDGE_CASE_TEXTS),
            **dict(zip(("city", "state", "country"), rng.choice(LOCATIONS))),
            "territory": rng.choice([None, "NA", "EMEA", "N/A", " NA", ""]),
            "exported_at": rng.moment(),
        }
        for _ in range(500)
    ]
    reexported_rows = [{**row, "exported_at": rng.moment()} for row in rows[:40]]
    updated_rows = [
        {**row, "addressline1": "moved", "status": rng.choice([None, row["status"]])}
        for row in rows[30:70]
    ]
    return rng.with_copies(rows + reexported_rows + updated_rows)


def _generate_deal_contexts(rng: _RandomDataGenerator) -> list[dict]:
    edge_case_quantities = [None, NAN, INF, 0, -2, 2.5, 20_000, 35_550, 1e12]
    edge_case_grids = [
        (-30, 15, None),
        (None, 33, 5),
        (0, 0.3, 0.1),
        (-100, 100, 2.5),
        (10, 10, 1),
        (100, 100, 1),
        (0, 40, 500),
        (30, 10, 1),
        (0, 101, 1),
        (0, 40, 0),
        (0, 40, 0.05),
        (NAN, 40, 1),
        (0, NAN, 1),
        (0, 40, NAN),
        (0, 40, INF),
        (50, None, None),
        (0, INF, 1),
        (0, 40, 1e-12),
    ]
    return [
        {
            "context_id": context_id,
            "requested_at": rng.moment(),
            "productline": rng.mostly(
                rng.choice(PRODUCT_LINES), [*EDGE_CASE_PRODUCT_LINES, "Unseen"], 0.3
            ),
            "quantityordered": rng.mostly(
                rng.randint(1, 99), edge_case_quantities, 0.3
            ),
            "msrp": rng.mostly(120.0, [None, NAN, 0.0, -5.0]),
            "priceeach": rng.mostly(rng.uniform(50, 130), [None, -INF, 0.0, -80.0]),
            "month_id": rng.mostly(3, [None]),
            "year_id": rng.mostly(2025, [None, 11]),
            "asked_discount": rng.mostly(10.0, [None, NAN, 80.0]),
            **dict(
                zip(
                    ("discount_min", "discount_max", "discount_step"),
                    rng.mostly((), edge_case_grids, 0.5),
                )
            ),
        }
        for context_id in range(300)
    ]


def _generate_score_log(rng: _RandomDataGenerator) -> list[dict]:
    edge_case_scores = [
        (0.5, 0, 0.5),
        (0.3, 0.3, 0.3),
        (0, 0, 1),
        (1, 0, 0),
        (0.2, 0.1, 7 / 199),
    ]
    invalid_scores = [(20, 10, 70), (None, 0, 1), (0, NAN, 1), (0, 0, INF)]
    rows = []
    for _ in range(400):
        p_won = round(rng.random(), rng.choice([1, 6]))
        model = rng.mostly("first", ["second", "only wins"], 0.4)
        scores = rng.mostly(
            ((1 - p_won) * 0.6, (1 - p_won) * 0.4, p_won),
            edge_case_scores + invalid_scores,
            0.3,
        )
        rows.append(
            {
                "deal_id": rng.mostly(rng.randrange(520), [2], 0.3),
                "model_name": model,
                "split_name": rng.mostly(rng.choice(["train", "test"]), ["Test"], 0.02),
                "scored_at": rng.mostly(
                    rng.moment(),
                    [datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)],
                    0.02,
                ),
                "actual_class": (
                    2
                    if model == "only wins"
                    else rng.mostly(rng.randrange(3), [None, -1, 3])
                ),
                **dict(zip(("p_lost", "p_pending", "p_won"), scores)),
            }
        )
    return rng.with_copies(
        [{**rows[0], "model_name": "never scored", "p_won": None}, *rows]
    )


def _generate_batch_log(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "step_no": step * (1 + run_id * 10**9),
            "epoch_no": rng.mostly(step // 4 * (1 + run_id % 2), [0], 0.03),
            "split_name": rng.mostly(
                "valid" if step % 4 == 3 and run_id else "train", ["Train"], 0.04
            ),
            "loss": rng.mostly(rng.random(), [None, NAN, INF]),
            "grad_norm": rng.mostly(rng.random(), [None, NAN, INF]),
            "n_rows": rng.mostly(8, [0], 0.08),
            "n_correct": rng.randrange(9),
        }
        for run_id, n_steps in enumerate([20, 160, 1, 4, 24, 40, 40, 60])
        for step in range(n_steps)
    ]
    return rng.with_copies(rows)


def _generate_geocode_replies(rng: _RandomDataGenerator) -> list[dict]:
    edge_case_coords = [
        (None, None),
        (NAN, 5.0),
        (5.0, None),
        (999.0, 5.0),
        (90.0, -180.0),
    ]
    return [
        dict(
            zip(
                column_names("geocode_replies"),
                (
                    reply_id,
                    *rng.choice(LOCATIONS[1:]),
                    rng.moment(),
                    *rng.mostly((reply_id, -1.5), edge_case_coords, 0.7),
                ),
            )
        )
        for reply_id in range(45)
    ]


def _generate_model_terms(rng: _RandomDataGenerator) -> list[tuple]:
    close_terms = {
        "intercept": 0.1,
        "quantityordered": -0.02,
        "discount_pct_clipped": 0.05,
        "msrp": 0.001,
        "year_id": 1e-4,
    }
    ignored_terms = {"log_deal_size": 9.0, "year_id_2025": 9.0, "colour": 9.0}
    product_line_terms = {
        "productline_Kites": 0.3,
        "productline_Éclairs": -0.4,
        f"productline_{EDGE_CASE_PRODUCT_LINES[-2]}": 0.7,
    }
    numeric_terms = [
        "intercept",
        "quantityordered",
        "discount_pct_clipped",
        "log_deal_size",
        "month_sin",
        "month_cos",
    ]
    status_terms = [
        *numeric_terms,
        *product_line_terms,
        "price_to_msrp_ratio",
        "year_id_2022",
        "year_id_-1",
        "qtr_id_4",
        "month_id",
        "year_id",
    ]
    return [
        *[
            ("close", 1, *term)
            for term in {**close_terms, **ignored_terms, **product_line_terms}.items()
        ],
        ("close", 0, "intercept", 9.0),
        ("retired", 1, "intercept", 9.0),
        *[
            ("status", k, name, rng.uniform(-0.1, 0.1))
            for k in (0, 2, 3)
            for name in rng.sample(status_terms, 13)
        ],
    ]
