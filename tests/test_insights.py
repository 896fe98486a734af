"""Report jobs over a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime

from larder.operators import insights
from larder.tables import FOOD_ORDERS


def test_kitchen_peak_load(spark):
    """Orders that meet at an instant, stay over midnight, or leave before they enter."""
    at = datetime.datetime
    stays = {"a": (at(2024, 5, 1, 10, 50), at(2024, 5, 1, 11, 10)),
             "b": (at(2024, 5, 1, 11, 5), at(2024, 5, 1, 11, 20)),
             "c": (at(2024, 5, 1, 11, 20), at(2024, 5, 1, 11, 30)),
             "d": (at(2024, 5, 1, 23, 50), at(2024, 5, 2, 0, 0, 1)),
             "e": (at(2024, 5, 1, 11, 8), at(2024, 5, 1, 11, 7))}
    orders = spark.createDataFrame(
        [(k, "u", "r", 1, "d", at(2024, 5, 1), 1.0, "p", at(2024, 5, 1)) for k in stays], FOOD_ORDERS)
    events = spark.createDataFrame(
        [(k, status, when) for k, span in stays.items() for status, when in zip(("Accepted", "Ready for Pickup"), span)],
        "order_id string, status string, timestamp timestamp_ntz")
    rows = sorted(tuple(r) for r in insights.kitchen_peak_load(orders, events).collect())
    assert rows == [("r", datetime.date(2024, 5, 1), 2, at(2024, 5, 1, 11, 5)),
                    ("r", datetime.date(2024, 5, 2), 1, at(2024, 5, 2))]
