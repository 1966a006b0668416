"""Small synthetic raw tables with nulls, ties, duplicates and malformed text for edge-case tests."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.sources import schemas
from tickerloom.sources.feeds import FEEDS

TICKERS = ["HOT"] * 4 + ["hot", "AAA", "AB1", " AAA", "", "ĐÔ"]
TIMESTAMPS = [
    datetime(2026, 4, 1),
    datetime(2026, 5, 1),
    datetime(2026, 6, 1),
    datetime(2026, 6, 23, 18),
]
DAYS = [date(2025, 10, 1) + timedelta(days=offset) for offset in range(70)] + [
    date(2026, 6, 21),
    date(2014, 1, 1),
]
PHRASES = [
    "tăng",
    "Tăng  12,5 %",
    "giảm\xa03%",
    "lỗ 1.234,5 tỷ",
    "５ nghìn tỷ",
    "lợi nhuận\nquý tăng",
    "lợi nhuận\rtăng",
    "chia cổ tức",
    "KỶ LỤC",
    "thua lỗ",
    "cảnh báo",
    "BCTC",
    "thông báo",
    "tăng",
    "7.",
    "2026",
    '"a, b"',
    "\\",
    "😀",
    "\r\n",
    "\t",
    " ",
    "phạt",
    "lãi",
    "vượt kế hoạch",
    "",
    "công ty",
    "công ty công ty",
]
VALUES_BY_COLUMN = {
    "ticker": TICKERS,
    "symbol": [*TICKERS, None],
    "ingested_at": TIMESTAMPS,
    "exchange": ["MAIN", "OTC", "main", "", None],
    "listing_date": [
        "5/1/2015",
        " 05/01/2015 ",
        "31/02/2020",
        "1/1/15",
        "2015-01-05",
        "1/1/2015\n",
        "",
        None,
    ],
    "event_type": ["dividend", "meeting", None],
    "item_id": ["revenue", "cash", "", None],
    "feed": ["balance_sheet", "income_statement", "cash_flow", "notes"],
    "url": [
        "/a/b.htm",
        " /padded\xa0",
        "https://x.example:80/p?uid=1&id=2#f",
        "x.example",
        "x.example?to=/y",
        "None",
        " nan",
        "android-app://m.example/http://z",
        "?utm_medium=&id=id=3",
        "h?utm_medium=a&utm_medium=b",
        "",
        None,
    ],
    "sentiment_label": ["positive", "NEGATIVE", " neutral", "mixed", None],
    "sentiment_score": [
        "positive=7.25%; neutral=80.50%; negative=12.25%",
        "negative=.5%; positive=5.%",
        "positive=1.2.3%; neutral=5%",
        "neutral=.%",
        "Positive=3%",
        "positive=x% positive=4%",
        "",
        None,
    ],
    "volatility_level": ["High", "HIGH", "Low", " high", "", None],
    "label": [
        "Neutral",
        "neutral\xa0",
        " Negative\n",
        "POSITIVE",
        "Neutral",
        "Positive.",
        "",
        None,
    ],
    "venue_lat": [10.77, 21.03, -33.9, 95.0, None],
    "venue_lon": [106.70, 105.85, -200.0, None],
}
VALUES_BY_TYPE = {
    schemas.REAL: [
        None,
        0.0,
        0.1,
        5.0,
        10.0,
        12.125,
        2.675,
        33.3,
        47.0005,
        105.0,
        1000.0,
        72250.0,
        -1.5,
    ],
    schemas.WHOLE: [None, 0, 100, 1200, 9_000_000_000, 250, 7, -5],
    schemas.DAY: [None, *DAYS[:8]],
}
MALFORMED_TIMESTAMPS = [
    "2025-02-30",
    "2025-10-05T25:00",
    "2025-10-05T10",
    "2025-10-05 10:00Z",
    "05/10/2025",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "[1]",
    "[null]",
    '[{"a":1},2]',
    '[{"a":1}',
    '{"time":"2026-06-24"}',
    "[{}] and more",
    "[{'a':1}]",
    '"[]"',
    '[""]',
    "[[{}]]",
    "[{}]",
    "[{}]}",
]


def _text(rng):
    if rng.random() < 0.25:
        return rng.choice(
            [None, "", "  ", "\xa0", "None", " nan\n", "HOT: tăng", "Không có tóm tắt"]
        )
    prefix = rng.choice(["", "HOT: ", "AAA:", "AB1: ", "TOOLONG: ", "HOT:\n"])
    return prefix + " ".join(rng.choices(PHRASES, k=rng.randint(1, 12)))


def _random_timestamp(rng):
    return datetime.fromisoformat(
        f"{rng.choice(DAYS)} {rng.choice(['00:00', '00:00', '07:00'])}"
    )


def _random_value(rng, field):
    if field.name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[field.name])
    if field.name == "article_id":
        return rng.choice([None, 2**62, *range(120)])
    if field.name == "publish_time":
        day = rng.choice(DAYS)
        candidates = [
            f"{day}",
            f" {day}T09:30 ",
            f"{day} 23:59:59.123456",
            "2026-03-08T02:30:00",
            rng.choice(MALFORMED_TIMESTAMPS),
        ]
        return rng.choice(candidates)
    if field.name in schemas.QUARTER_COLUMNS and field.dataType == schemas.WHOLE:
        return rng.choice([None, 0, 5, -70_000_000, 2**63 - 1, -(2**63)])
    if field.dataType == schemas.TIME:
        return None if rng.random() < 0.05 else _random_timestamp(rng)
    return (
        _text(rng)
        if field.dataType == schemas.TEXT
        else rng.choice(VALUES_BY_TYPE[field.dataType])
    )


def _random_response(rng, reply_id):
    def random_record():
        timestamp = rng.choice(
            [
                "2026-06-20",
                "2026-06-21",
                "2026-06-24T23:00",
                "2026-06-25",
                "soon",
                7,
                None,
            ]
        )
        fields = {
            rng.choice(["time", "date"]): timestamp,
            "open": rng.choice([1, 2.5, "n/a", "3", None, True]),
            "volume": rng.choice([1200, 1200.0, 1.5, 1e30, "4", None]),
            "item_id": rng.choice(["revenue", "equity", 3, None]),
            "article_id": rng.choice([1, 500, "2", None]),
        }
        return {"time": None, **fields} if rng.random() < 0.3 else fields

    records = [random_record() for _ in range(rng.choice([1, 2, 3, 200]))]
    return {
        "reply_id": reply_id,
        "run_at": rng.choice([datetime(2026, 6, 24, 18), datetime(2026, 6, 25, 18)]),
        "feed": rng.choice([*FEEDS, "prices", "prices", "weather"]),
        "symbol": rng.choice([*TICKERS, None]),
        "status": rng.choice([200] * 8 + [503, None]),
        "body": (
            rng.choice(MALFORMED_BODIES) if rng.random() < 0.4 else json.dumps(records)
        ),
    }


def write_edge_case_tables(output_dir, seed=0):
    """Write every raw table except the embeddings to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    row_counts = {
        schemas.PRICES: 900,
        schemas.NEWS: 300,
        schemas.SCORES_TABLE: 90,
        schemas.LABELS_TABLE: 130,
        schemas.PROFILES: 12,
    }
    other_tables = (
        schemas.QUOTES,
        schemas.EVENTS,
        schemas.STATEMENTS,
        schemas.RATIOS_TABLE,
        schemas.INDEX_PRICES_TABLE,
    )
    tables = {
        schemas.REPLIES_TABLE: [
            _random_response(rng, reply_id) for reply_id in range(300)
        ]
    }
    for name in (*row_counts, *other_tables):
        schema = schemas.SCHEMAS[name]
        rows = [
            {field.name: _random_value(rng, field) for field in schema}
            for _ in range(row_counts.get(name, 80))
        ]
        if name in (schemas.SCORES_TABLE, schemas.LABELS_TABLE):
            tables[name] = [
                {**row, "article_id": article_id} for article_id, row in enumerate(rows)
            ]
        else:
            tables[name] = rows + rng.sample(rows, len(rows) // 10)
    tables[schemas.PRICES].append(
        {
            "ticker": "FLAT",
            "open": 1.0,
            "close": 1.0,
            "volume": 1,
            "ingested_at": TIMESTAMPS[0],
        }
    )
    tables[schemas.NEWS].append(
        {"article_id": 999, "ticker": "MUTE", "ingested_at": TIMESTAMPS[0]}
    )
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schemas.SCHEMAS[name])),
            f"{output_dir}/{name}.parquet",
        )
