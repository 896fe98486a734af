"""Generated tables: exact counts, domains, valid check digits, links, and
the same rows however the work is partitioned."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from larder.generators import entities as G
from larder.operators.landing import CRM_CATEGORIES
from larder.plans import generation
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 6, 15, 13, 45, 30, 123456)
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def luhn_ok(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    total = 0
    for i, d in enumerate(reversed(digits)):
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def collect(df):
    return sorted(map(lambda r: tuple(str(x) for x in r), df.collect()))


@pytest.mark.parametrize("gen", [G.users, G.customers, G.drivers, G.restaurants, G.menu, G.payments,
                                 G.credit_cards, G.crm_merchants, G.merchants])
def test_same_rows_however_partitioned(spark, gen):
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    a = collect(gen(spark, 300, 11, AS_OF))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    b = collect(gen(spark, 300, 11, AS_OF))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(a) == 300 and a == b
    assert collect(gen(spark, 300, 12, AS_OF)) != a


def test_user_and_driver_domains(spark):
    users = G.users(spark, 500, 5, AS_OF).collect()
    assert all(0 <= r.user_id <= 10000 and UUID4.match(r.uuid) for r in users)
    assert all(r.dt_current_timestamp == dt.datetime(2026, 6, 15, 13, 45, 30, 123000) for r in users)
    assert all(AS_OF.date() - dt.timedelta(days=115 * 366) <= r.date_birth <= AS_OF.date() for r in users)
    assert all(dt.datetime(1970, 1, 1) <= r.last_access_time <= AS_OF for r in users)
    assert all(all(getattr(r, c) for c in ("first_name", "city", "company_name", "job", "phone_number"))
               for r in users)
    drivers = G.drivers(spark, 500, 5, AS_OF).collect()
    assert all(re.fullmatch(r"[A-Za-z]{2}[0-9]{6}", r.license_number) for r in drivers)
    assert all(re.fullmatch(r"[A-Za-z]{3}[0-9]{3}", r.vehicle_license_plate) for r in drivers)
    assert all(1970 <= r.vehicle_year <= 2026 for r in drivers)
    assert {r.vehicle_type for r in drivers} <= {"Motorcycle", "Car", "Bicycle", "Scooter", "E-Bike", "Walk"}
    assert all(r.vehicle_model[0].isupper() and r.vehicle_model[1:].islower() for r in drivers)


def test_money_ratings_and_cards(spark):
    rest = G.restaurants(spark, 400, 5, AS_OF).collect()
    assert all(1 <= r.average_rating * 10 <= 50 and (r.average_rating * 10) % 1 == 0 for r in rest)
    assert all(r.opening_time == "10:00 AM" and r.closing_time == "10:00 PM" for r in rest)
    assert all(r.name.endswith(" Restaurant") for r in rest)
    menu = G.menu(spark, 2000, 5, AS_OF).collect()
    share = sum(r.availability for r in menu) / len(menu)
    assert 0.8 < share < 0.9
    assert all(0 <= r.price <= 99.9 and (r.price * 10) % 1 == 0 for r in menu)
    pays = G.payments(spark, 500, 5, AS_OF).collect()
    assert all(dt.datetime(2026, 1, 1) <= r.payment_date <= AS_OF for r in pays)
    assert all(re.fullmatch(r"[A-Z]{3}", r.currency) for r in pays)
    cards = G.credit_cards(spark, 500, 5, AS_OF).collect()
    assert all(re.fullmatch(r"[0-9]+(-[0-9]+)*", c.credit_card_number) and luhn_ok(c.credit_card_number)
               for c in cards)
    assert all(AS_OF.date() <= c.credit_card_expiry_date <= AS_OF.date() + dt.timedelta(days=3653) for c in cards)


def test_merchants(spark):
    crm = G.crm_merchants(spark, 500, 5, AS_OF).collect()
    assert all(r.sub_category in CRM_CATEGORIES[r.category] for r in crm)
    assert all(15 <= r.delivery_time <= 60 and 1 <= r.merchant_id <= 100000 for r in crm)
    ops = G.merchants(spark, 500, 5, AS_OF).collect()
    assert all(6 <= r.shift_opening <= 10 and 8 <= r.shift_closing - r.shift_opening <= 14 for r in ops)


def test_customer_identity(spark):
    cust = G.customers(spark, 300, 5, AS_OF).collect()
    for r in cust:
        assert r.username == f"{r.first_name.lower()}.{r.last_name.lower()}"
        assert r.email == r.username + "@example.com"
        assert -90 <= r.address.coordinates.lat <= 90 and -180 <= r.address.coordinates.lng <= 180
        assert re.fullmatch(r"[0-9]{4}(-[0-9]{4}){3}", r.credit_card.cc_number)


def test_user_id_lists(spark):
    root = data_dir("odd")
    out = generation.attach_user_ids(spark, root, seed=3, length=100)
    assert out.columns[-1] == "user_id"
    lists = [r.user_id for r in out.collect()]
    assert all(len(x) == 100 and all(1 <= v <= 49999 for v in x) for x in lists)
    again = G.attach_user_ids(out, 3)
    assert again.columns == out.columns


def test_orders_link_to_parents(spark):
    root = data_dir("sf0.01")
    orders = generation.gen_orders(spark, root, n=2000, seed=5)
    assert orders.count() == 2000 and orders.select("order_id").distinct().count() == 2000
    parents = generation.order_parents(spark, root)
    for col, (parent, pcol) in parents.items():
        missing = orders.join(parent.select(F.col(pcol).alias(col)).distinct(), col, "left_anti").count()
        assert missing == 0, col


def test_status_timeline_gaps(spark):
    root = data_dir("odd")
    from larder.plans import orders as order_plans
    rows = order_plans.status_timeline(spark, root, seed=4).collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    for events in by_order.values():
        events.sort(key=lambda r: r.step)
        assert [e.step for e in events] == list(range(1, 10))
        gaps = [(b.timestamp - a.timestamp).total_seconds() / 60 for a, b in zip(events, events[1:])]
        assert all(5 <= g <= 15 and g == int(g) for g in gaps)


def test_status_timeline_independent_of_partitioning(spark):
    from larder.operators import status as st
    starts = spark.range(0, 500).select(F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
                                        F.lit("2026-09-01 10:00:00").cast("timestamp_ntz").alias("start"))
    a = collect(st.timeline(starts, 9))
    b = collect(st.timeline(starts.repartition(7), 9))
    assert a == b and len(a) == 4500
    assert collect(st.timeline(starts, 10)) != a
