"""Small retail tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text.
"""

import math
from datetime import datetime

from tests.building import (
    make_forecast_row,
    line,
    make_order_lines,
    make_feed_message,
    model,
    month,
    regressors,
    make_seasonality,
)


def _make_seasonal_series(n_months: int, level: float) -> list[float]:
    factors = [1 + i / 90 + 0.3 * math.sin(i * math.pi / 6) for i in range(n_months)]
    return [level * factor + i * 7 % 11 for i, factor in enumerate(factors)]


def order_lines() -> list[dict]:
    lines = make_order_lines(
        {
            1: _make_seasonal_series(64, 800),
            None: _make_seasonal_series(48, 50),
            2: [0] * 48,
            3: [19.99] * 40,
            4: [-y for y in _make_seasonal_series(30, 20)],
            5: [10] + [None] * 46 + [20],
            6: [75.5],
            7: _make_seasonal_series(25, 100),
            8: _make_seasonal_series(26, 100),
            9: [5, -5] * 14,
            99: [None] * 50 + _make_seasonal_series(12, 30),
        }
    )
    for i, row in enumerate(lines):
        row["product_id"] = (1, 2, 3, 4, 404, None, 1)[i % 7]
        row["segment"] = ("trade", None, "Trade")[i % 3]
        row["customer_id"] = i % 17 or None
    late_load_time = datetime(2025, 6, 1)
    return [
        *lines,
        *[lines[3]] * 3,
        lines[4] | {"loaded_at": late_load_time, "store_id": None},
        line(9001, 1, None, 12),
        line(9002, 1, "2030-01-01", None),
        line(9003, 1, "2015-02-28 23:59:59", 0.0001, loaded_at=datetime(2015, 3, 2)),
        line(
            9004,
            1,
            "2015-03-31 23:59:59",
            3,
            loaded_at=datetime(2015, 4, 1, 23, 59, 59),
        ),
        line(9005, 6, "2013-09-15", 8, loaded_at=late_load_time),
        line(9006, 10, "2016-05-05", 40, loaded_at=late_load_time, product_id=1),
        line(9007, 10, "2016-05-06", -40, loaded_at=late_load_time, product_id=1),
        line(
            9008,
            11,
            "2016-03-13 02:30:00",
            1e6,
            note="",
            loaded_at=datetime(2015, 1, 1),
        ),
    ]


def order_feed() -> list[dict]:
    order_update = make_feed_message(
        2, "2019-05-03", 5000, "6/1/2019", "  20.5 ", store_id=2, product_id=1
    )
    return [
        make_feed_message(1, "2019-05-02", 5000, "5/1/2019", "10"),
        *[order_update] * 3,
        make_feed_message(3, "2019-05-04", 5000, "2/30/2019", "99"),
        make_feed_message(5, "2019-05-04", 5001, "2019-05-02T10:00:00", "$18.00"),
        make_feed_message(4, "2019-05-04", 5001, "2019-05-02", "7"),
        make_feed_message(
            6, "2019-05-04 23:59:59", 4, " 2014-04-09 ", "-1.5e1", store_id=None
        ),
        *[make_feed_message(7, "2019-05-05", 5002, None, None)] * 2,
        make_feed_message(8, "2019-05-05", 5003, "NA", "free"),
        make_feed_message(9, "2019-05-05", 5004, "5/3/2019", "NaN", note="entrée"),
        make_feed_message(10, "2019-05-05", 5005, "5/4/2019", "1500"),
        make_feed_message(11, "2019-05-06", 5006, "5/5/2019", "-1400"),
        make_feed_message(
            12, "2019-05-06", 2**62 + 1, "5/5/2019", "1", store_id=2**62 + 1
        ),
    ]


def order_exports() -> list[dict]:
    monthly_rows = "".join(
        f"{month(i)},{y:.2f},{i % 2}\n"
        for i, y in enumerate(_make_seasonal_series(40, 500))
    )
    csv_texts = [
        f"Order Date,Sales,Store No.\n{monthly_rows}",
        "",
        "\r\n\n",
        "Order Date,Sales,Coupon\r\n",
        'Row ID,"Order Date",Sales,ÉQUIPE,Note\r\n1,1/5/2015,1e3,é,"a ""b"",\nc"\r\n\r\n2,1/6/2015',
        'Sales,Order Date,Sub-Category\n"NA", 2015-02-01 ," x "\n3d,2015-02-02,""\n4,1/5/15,N/A\n',
        "Order Date,Sales,Weight\n1/5/2015,1,1234567890123456\n1/5/2015,1,1.5\n",
        "Order Date ,Sales\n1/5/2015,1\n",
        "Order Date,sales\n1/5/2015,1\n",
        "Order Date,Sales,A-B,a b\n1/5/2015,1,2,3\n",
    ]
    received_at = datetime(2019, 5, 1)
    return [
        {
            "file_id": i,
            "file_name": "orders 1.csv",
            "received_at": received_at,
            "csv_bytes": content,
        }
        for i, content in enumerate(
            text.encode("latin-1") for text in [*csv_texts, csv_texts[4]]
        )
    ]


def saved_models() -> list[dict]:
    return [
        model(1, train_end=month(51)),
        model(2, changepoints=[], delta=[], converged=False, y_scale=-1.0),
        model(
            3,
            train_end=month(24),
            seasonalities=[make_seasonality(fourier_order=2)],
            beta=[0.01] * 7,
        ),
        model(4, beta=[0.3, None, 0.0, 0.0, 0.0]),
        model(5, train_end=month(12)),
        {"store_id": 6, "status": "too_short", "n_train": 0},
        model(7, regressors=regressors(std=0.0)),
        model(9, seasonalities=[]),
        model(10, delta=[0.1]),
        model(50),
    ]


def forecast_runs() -> list[dict]:
    no_upper_bound_row = make_forecast_row(1, month(55), month(56), 2000.0, 5.0) | {
        "yhat_upper": None
    }
    return [
        *(
            make_forecast_row(1, month(50), month(i), 1100.0 + 9 * i, 150.0)
            for i in range(50, 62)
        ),
        no_upper_bound_row,
        make_forecast_row(1, month(55), month(57), 1.0, 0.0),
        *(
            make_forecast_row(1, month(63), month(i), 1200.0 + i, 90.0)
            for i in range(12, 76)
            if i != 30
        ),
        *(make_forecast_row(2, month(40), month(i), 0.0, None) for i in range(30, 70)),
        *(make_forecast_row(3, month(36), month(i), 19.99, 1.0) for i in range(30, 48)),
        *(make_forecast_row(4, month(20), month(i), -25.0, 3.0) for i in range(20, 36)),
        *(make_forecast_row(50, month(60), month(i), 10.0, 2.0) for i in range(60, 72)),
    ]


def stores() -> list[dict]:
    regions = {1: "North", 2: "North", 3: "north", 4: None, 5: "Côte", 8: "Côte"}
    regions |= {50: "Far", 60: "Far"}
    return [
        {"store_id": store, "sales_region": region} for store, region in regions.items()
    ]


def products() -> list[dict]:
    categories = {1: "Garden", 2: "Garden ", 3: "garden", 4: None}
    return [
        {"product_id": product, "category": name}
        for product, name in categories.items()
    ]
