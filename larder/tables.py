"""Declared schemas of the operational tables and readers that apply them.

Every table is read with its schema declared here, never inferred, so a
column that changes type upstream fails loudly instead of drifting.  A table
named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DRIVERS = (
    "driver_id bigint, uuid string, first_name string, last_name string, date_birth date, "
    "city string, country string, phone_number string, license_number string, "
    "vehicle_type string, vehicle_make string, vehicle_model string, vehicle_year int, "
    "vehicle_license_plate string, cpf string, dt_current_timestamp timestamp_ntz, "
    "row_in_batch int"
)

RESTAURANTS = (
    "restaurant_id bigint, uuid string, name string, address string, city string, "
    "country string, phone_number string, cuisine_type string, opening_time string, "
    "closing_time string, average_rating double, num_reviews int, cnpj string, "
    "dt_current_timestamp timestamp_ntz, row_in_batch int"
)

MENU_ITEMS = (
    "menu_id bigint, restaurant_id bigint, uuid string, item_name string, "
    "item_description string, price double, category string, availability boolean, "
    "dt_current_timestamp timestamp_ntz"
)

USER_DOCS = (
    "_id string, user_id array<bigint>, uuid string, first_name string, last_name string, "
    "date_birth string, city string, country string, company_name string, job string, "
    "phone_number string, last_access_time string, time_zone string, "
    "dt_current_timestamp timestamp_ntz, cpf string"
)

PAYMENT_DOCS = (
    "_id string, payment_id bigint, uuid string, order_id bigint, amount double, "
    "currency string, payment_method string, payment_date timestamp_ntz, status string, "
    "user_id array<bigint>, cpf string, dt_current_timestamp timestamp_ntz"
)

FOOD_ORDERS = (
    "order_id string, user_id string, restaurant_cnpj string, menu_id bigint, "
    "driver_license_number string, order_date timestamp_ntz, total_amount double, "
    "payment_id string, dt_current_timestamp timestamp_ntz"
)

ORDER_STATUS = (
    "order_id string, status string, timestamp timestamp_ntz, "
    "dt_current_timestamp timestamp_ntz"
)

API_RESPONSES = (
    "response_id bigint, endpoint string, asset string, url string, "
    "requested_at timestamp_ntz, http_status int, error string, body string"
)

LANDING_RECORDS = (
    "file_name string, line_no int, system string, entity string, record string"
)

# Complete landing runs, eleven datasets each, in the form of landing_records.
LANDING_RUNS = LANDING_RECORDS

SCHEMAS: dict[str, str] = {
    "drivers": DRIVERS,
    "restaurants": RESTAURANTS,
    "menu_items": MENU_ITEMS,
    "user_docs": USER_DOCS,
    "payment_docs": PAYMENT_DOCS,
    "food_orders": FOOD_ORDERS,
    "order_status": ORDER_STATUS,
    "api_responses": API_RESPONSES,
    "landing_records": LANDING_RECORDS,
    "landing_runs": LANDING_RUNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def columns_of(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order (no Spark session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names
