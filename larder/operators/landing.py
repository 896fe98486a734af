"""Typed loads of landing JSON lines, with a quarantine for unreadable lines.

A landing line is read as one JSON object against its entity's declared
schema: field names match exactly, unknown fields are ignored, a missing
field or JSON null gives null.  A line that is not one complete JSON object
is quarantined as ``malformed``; a line whose fields hold values of the wrong
JSON type (a quoted integer, an unparseable date) as ``type``.  Each line is
parsed once (see ``larder.functions.json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import temporal
from larder.functions.json import read_fields, with_object

# Declared JSON schema of each landing entity, keyed by (system, entity).
ENTITY_SCHEMAS: dict[tuple[str, str], str] = {
    ("mssql", "users"): (
        "user_id array<bigint>, uuid string, first_name string, last_name string, date_birth date, "
        "city string, country string, company_name string, job string, phone_number string, "
        "last_access_time bigint, time_zone string, dt_current_timestamp timestamp_ntz, cpf string"),
    ("mssql", "credit_card"): (
        "id bigint, uid string, credit_card_number string, credit_card_expiry_date date, "
        "credit_card_type string, user_id array<bigint>, dt_current_timestamp timestamp_ntz"),
    ("salesforce", "merchants"): (
        "merchant_id bigint, name string, contract_type string, category string, "
        "sub_category string, delivery_time int, dt_current_timestamp timestamp_ntz, cnpj string"),
    ("kafka", "merchants"): (
        "merchant_id bigint, city string, address string, min_order decimal(10,2), group_id string, "
        "price_range int, shift_opening int, shift_closing int, week_availability string, "
        "dt_current_timestamp timestamp_ntz, cnpj string"),
}

# Allowed CRM (category, sub-category) pairs.
CRM_CATEGORIES: dict[str, list[str]] = {
    "Fast Food": ["Burger", "Pizza", "Fried Chicken", "Tacos"],
    "Casual Dining": ["American", "Italian", "Mexican", "Japanese"],
    "Fine Dining": ["French", "Steakhouse", "Sushi", "Mediterranean"],
    "Café": ["Coffee", "Bakery", "Brunch", "Pastry"],
    "Buffet": ["Chinese", "Indian", "Seafood", "Global"],
    "Food Truck": ["Street Food", "Fusion", "Gourmet", "BBQ"],
}


def _fields(value: Column, system: str, entity: str) -> tuple[Column, Column]:
    """A parsed line's declared fields and, if it can't be read, why."""
    fields, fits = read_fields(value, T.StructType.fromDDL(ENTITY_SCHEMAS[(system, entity)]))
    return fields, F.when(value.isNull(), F.lit("malformed")).when(~fits, F.lit("type"))


def parse_lines(lines: DataFrame, system: str, entity: str) -> DataFrame:
    """Parse one entity's lines (one row per distinct file_name, line_no) and
    classify each as loaded or rejected (``reason`` null when loaded)."""
    # Rows sharing (file_name, line_no) are copies of one line, so a plain
    # distinct keeps one of each as a hash aggregate.
    sel = lines.filter((F.col("system") == system) & (F.col("entity") == entity)).distinct()
    fields, reason = _fields(F.col("_value"), system, entity)
    return (with_object(sel, "record", "_value")
            .select("file_name", "line_no", "system", "entity", "record", fields.alias("_j"), reason.alias("reason")))


def _typed(parsed: DataFrame, system: str, entity: str) -> DataFrame:
    columns = [F.col(f"_j.{f.name}") for f in T.StructType.fromDDL(ENTITY_SCHEMAS[(system, entity)])]
    rows = parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *columns)
    if "last_access_time" in rows.columns:
        rows = rows.withColumn("last_access_time", temporal.from_epoch_millis(F.col("last_access_time")))
    return rows


def load_entity(lines: DataFrame, system: str, entity: str) -> DataFrame:
    """The typed table of one landing entity (readable lines only)."""
    return _typed(parse_lines(lines, system, entity), system, entity)


def line_reason(value: Column, system: Column, entity: Column) -> Column:
    """Why a line, parsed to ``value``, cannot be read against its entity's schema
    (null when it can).  Lines of unknown entities are not classified."""
    reason = F.lit(None)
    for s, e in ENTITY_SCHEMAS:
        reason = F.when((system == s) & (entity == e), _fields(value, s, e)[1]).otherwise(reason)
    return reason


def _with_reason(lines: DataFrame) -> DataFrame:
    """Each distinct line, parsed once, with its reason and how many times it arrived."""
    distinct = (lines.groupBy("file_name", "line_no", "system", "entity", "record")
                .agg(F.count(F.lit(1)).alias("copies")))
    return (with_object(distinct, "record", "_value")
            .withColumn("reason", line_reason(F.col("_value"), F.col("system"), F.col("entity"))).drop("_value"))


def classify(lines: DataFrame) -> DataFrame:
    """Each distinct landing line of the four entities, once, with its reason
    (null when readable) and how many times it arrived.  One shuffle."""
    known = F.struct("system", "entity").isin([F.struct(F.lit(s), F.lit(e)) for s, e in ENTITY_SCHEMAS])
    return _with_reason(lines.filter(known))


def typed_from_classified(classified: DataFrame, system: str, entity: str) -> DataFrame:
    """The typed rows of one entity from ``classify`` output (readable lines only)."""
    rows = classified.filter((F.col("system") == system) & (F.col("entity") == entity) & F.col("reason").isNull())
    parsed = with_object(rows, "record", "_value")
    return _typed(parsed.withColumn("_j", _fields(F.col("_value"), system, entity)[0]), system, entity)


def rejects(lines: DataFrame) -> DataFrame:
    """Quarantine of all four entities' unreadable lines, with the reason."""
    return (classify(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "system", "entity", "record", "reason"))


def split_entity(lines: DataFrame, system: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of one entity from a single parse."""
    parsed = parse_lines(lines, system, entity)
    bad = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "system", "entity", "record", "reason")
    return _typed(parsed, system, entity), bad


def subcategory_mismatches(crm: DataFrame) -> DataFrame:
    """CRM merchant rows whose sub-category is not one of their category's own."""
    allowed = F.create_map(*[x for cat, subs in CRM_CATEGORIES.items()
                             for x in (F.lit(cat), F.array(*[F.lit(s) for s in subs]))])
    subs = F.try_element_at(allowed, F.col("category"))
    ok = F.coalesce(F.array_contains(subs, F.col("sub_category")), F.lit(False))
    return crm.filter(~ok).select("file_name", "line_no", "merchant_id", "category", "sub_category")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per landing file: its run id, lines received (repeats included),
    distinct lines, and distinct lines quarantined.  Two shuffles: one to
    classify distinct lines, one to roll them up per file."""
    name = F.element_at(F.split(F.col("file_name"), "/"), -1)
    return (_with_reason(lines).groupBy("file_name", "system", "entity")
            .agg(F.sum("copies").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.count("reason").alias("rejected"))
            .select("file_name", "system", "entity", F.substring(name, 1, 19).alias("run_id"),
                    "lines", "distinct_lines", "rejected"))
