"""Input tables extended with edge-case rows. All extra rows are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import PURCHASE

NAN = float("nan")
NULL_PURCHASE = dict.fromkeys(PURCHASE)

PURCHASES = [
    NULL_PURCHASE,
    {**NULL_PURCHASE, "card_id": "C_only_nulls"},
    {
        **NULL_PURCHASE,
        "card_id": "C_only_nulls",
        "authorized_flag": "Y",
        "month_lag": 0,
    },
    {**PURCHASE, "card_id": "C_in_both"},
    {**PURCHASE, "card_id": "C_in_both"},
    {**PURCHASE, "card_id": "C_in_both", "purchase_amount": NAN, "category_2": NAN},
    {
        **PURCHASE,
        "card_id": "C_in_both",
        "merchant_id": "",
        "category_3": "",
        "category_2": 2.5,
    },
    # Out-of-range codes, some of which collide with in-range codes modulo 64.
    {
        **PURCHASE,
        "card_id": "C_in_both",
        "city_id": 2**40 + 3,
        "state_id": 68,
        "subsector_id": -62,
    },
    {**PURCHASE, "card_id": "C_in_both", "merchant_category_id": 319, "month_lag": -66},
    # Timestamps in New York's DST gap and overlap, and at the cutoff boundary.
    {**PURCHASE, "card_id": "C_outlier", "purchase_date": datetime(2017, 3, 12, 2, 30)},
    {
        **PURCHASE,
        "card_id": "C_outlier",
        "purchase_date": datetime(2017, 11, 5, 1, 30, 0, 250),
    },
    {**PURCHASE, "card_id": "C_outlier", "purchase_date": datetime(2018, 2, 1)},
    {
        **PURCHASE,
        "card_id": "C_outlier",
        "purchase_date": datetime(2018, 2, 1, 0, 0, 0, 1),
    },
    {
        **PURCHASE,
        "card_id": "C_outlier",
        "purchase_date": datetime(1969, 12, 31, 23, 59, 59, 500),
    },
    {**PURCHASE, "card_id": "", "merchant_id": "\U0001f6d2"},
    {**PURCHASE, "card_id": "", "merchant_id": "Ｍ"},
    {**PURCHASE, "card_id": "C_declined", "authorized_flag": "N", "category_1": None},
]

CARD = {"first_active_month": "2017-01", "feature_1": 1, "feature_2": 1, "feature_3": 0}
TRAIN_CARDS = [
    {**CARD, "card_id": "C_in_both", "target": -31.0},
    {
        **CARD,
        "card_id": "C_outlier",
        "target": -30.5,
        "first_active_month": "2019-03-09",
    },
    {
        **CARD,
        "card_id": "C_declined",
        "target": -30.0,
        "first_active_month": " 2017-01",
    },
    {**CARD, "card_id": "C_unlabelled", "target": NAN, "first_active_month": "2017-1"},
    {"card_id": "C_only_nulls", "target": 0.0},
]
TEST_CARDS = [
    {**CARD, "card_id": "C_in_both", "feature_2": 99},
    {"card_id": "C_without_purchases", "first_active_month": "2017-01\n"},
]

# Deliberately malformed CSV lines. Each list starts with its file's header.
PURCHASE_LINES = [
    'purchase_date,"card_id",installments,purchase_amount,note',
    '2017-03-12 02:30:00.123456,"C_1, ""a""",+007,.5e-1,',
    '2017-01-01 00:00:00,"",-9223372036854775808,NaN,"x,y"',
    ",,,,",
    "",
    " ",
    "2017-02-29 00:00:00,C_1,x,1,",
    "2017-01-01 24:00:00,C_1,1,1,",
    "2017-01-01T00:00:00,C_1,1,1,",
    "2017-01-01 00:00:00.1234567,C_1,1,1,",
    ",C_1,9223372036854775808,1,",
    ",C_1, 1,1,",
    ",C_1,1.0,1,",
    ",C_1,١,1,",
    ",C_1,1,1e999,",
    ",C_1,1,1d,",
    ",C_1,1,Infinity,",
    ",C_1,1,1,,",
]
FEATURE_LINES = [
    "card_id,app_logins,app_minutes",
    "C_in_both,1,1.5",
    "C_in_both,1,1.5",
    '"C_outlier",NaN,many',
    "C_declined,2",
    ",3,3",
    "",
]

EVENTS = [
    {"event_id": -1, "user_id": -1},
    {"event_id": -1, "user_id": -2, "ts": datetime(2024, 3, 10, 2, 30), "value": NAN},
    {"event_id": -1, "user_id": -2, "event_type": "click"},
    {"event_id": -1, "value": 1.0},
]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the library's input tables from `source_dir` to `target_dir`, appending edge cases."""
    extra_rows_by_table = {
        "historical_transactions": PURCHASES,
        "new_merchant_transactions": PURCHASES[::2],
        "late_transactions": [
            {**row, "received_at": datetime(2018, 3, 5, 6)} for row in PURCHASES
        ],
        "train_cards": TRAIN_CARDS,
        "test_cards": TEST_CARDS,
        "transaction_csv_lines": _make_line_rows("odd name+%41.csv", PURCHASE_LINES),
        "feature_csv_lines": _make_line_rows("app_usage_odd.csv", FEATURE_LINES),
        "events": EVENTS,
    }
    for name, rows in extra_rows_by_table.items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), target_dir / f"{name}.parquet"
        )


def _make_line_rows(file_name, lines):
    file_metadata = {"feature_table": "app_usage", "file_name": file_name}
    return [
        {**file_metadata, "line_id": -line_no, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
