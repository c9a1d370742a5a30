"""Build tiny invoice-line tables for tests.

Every line defaults to its own invoice, code P1, description 'mug', quantity
1, price 10, customer c1, country UK and 2010-01-15 12:00; tests override
only what matters. All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import count

from tillroll.schema import LINE_SCHEMA

_ids = count(1)


def line(**kw):
    row = {
        "invoice": f"I{next(_ids)}",
        "stockcode": "P1",
        "description": "mug",
        "quantity": 1,
        "invoice_timestamp": dt.datetime(2010, 1, 15, 12, 0),
        "price_numeric": Decimal("10"),
        "customer_id": "c1",
        "country": "UK",
    }
    for k, v in kw.items():
        if k == "ts":
            row["invoice_timestamp"] = v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(v)
        elif k == "price":
            row["price_numeric"] = None if v is None else Decimal(str(v))
        else:
            row[k] = v
    return tuple(row[c] for c in LINE_SCHEMA.fieldNames())


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)
