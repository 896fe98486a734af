"""Distributed, seeded generators of the food-delivery entities.

Each generator is ``spark.range(n)`` followed by one projection: every value
is a draw from (seed, column tag, row id), so the same (n, seed, as_of) gives
the same rows however the range is partitioned, and generating 10^9 rows is
as parallel as scanning them.  ``as_of`` fixes "now" (dates, years, the batch
timestamp), so nothing depends on the clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import draws as d
from larder.functions import taxid, temporal, text
from larder.generators import vocab as V
from larder.operators.landing import CRM_CATEGORIES
from larder.operators.rows import sample_foreign_key, sample_foreign_keys


def _id() -> Column:
    return F.col("id")


def _rows(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    if n < 0:
        raise ValueError("n must be >= 0")
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def positional(gen):
    """Generators return their rows without the row position unless
    ``position=True``, which keeps it as ``_pos`` (0..n-1) for pairing rows
    of two generated tables by position."""
    def wrapper(*args, position: bool = False, **kwargs):
        df = gen(*args, **kwargs)
        return df if position else df.drop("_pos")
    wrapper.__name__, wrapper.__doc__ = gen.__name__, gen.__doc__
    return wrapper


def _ts(as_of: datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def batch_stamp(as_of: datetime) -> Column:
    """``as_of`` truncated to milliseconds, one value for the whole batch."""
    return temporal.truncate_millis(_ts(as_of))


def _word(seed: int, tag: str, words: list[str]) -> Column:
    return d.pick(seed, tag, words, _id())


def person_name(seed: int, tag: str) -> tuple[Column, Column]:
    return _word(seed, f"{tag}.first", V.FIRST_NAMES), _word(seed, f"{tag}.last", V.LAST_NAMES)


def place(seed: int, tag: str) -> Column:
    return F.concat_ws(" ", _word(seed, f"{tag}.head", V.PLACE_HEADS), _word(seed, f"{tag}.tail", V.PLACE_TAILS))


def company(seed: int, tag: str) -> Column:
    """An invented company name: two or three syllables and a suffix."""
    stem = F.concat(_word(seed, f"{tag}.s1", V.SYLLABLES), _word(seed, f"{tag}.s2", V.SYLLABLES),
                    F.when(d.bernoulli(seed, f"{tag}.long", 0.5, _id()), _word(seed, f"{tag}.s3", V.SYLLABLES))
                    .otherwise(F.lit("")))
    return F.concat(text.capitalize(stem), F.lit(" "), _word(seed, f"{tag}.suffix", V.COMPANY_SUFFIXES))


def phone(seed: int, tag: str) -> Column:
    return F.concat(F.lit("("), d.digit_string(seed, f"{tag}.ddd", 2, _id()), F.lit(") 9"),
                    d.digit_string(seed, f"{tag}.a", 4, _id()), F.lit("-"), d.digit_string(seed, f"{tag}.b", 4, _id()))


def address(seed: int, tag: str) -> Column:
    return F.concat_ws(" ", d.uniform_int(seed, f"{tag}.no", 1, 9999, _id()).cast("string"),
                       _word(seed, f"{tag}.kind", V.STREET_KINDS), _word(seed, f"{tag}.name", V.FOOD_WORDS))


def birth_date(seed: int, tag: str, as_of: datetime, max_years: int = 115) -> Column:
    days = d.uniform_int(seed, tag, 0, max_years * 365, _id())
    return F.date_sub(F.lit(as_of.date()), days.cast("int"))


def time_in_year(seed: int, tag: str, as_of: datetime) -> Column:
    """A timestamp from 1 January of ``as_of``'s year up to ``as_of``."""
    start = datetime(as_of.year, 1, 1)
    span = int((as_of - start).total_seconds() * 1_000_000)
    micros = F.pmod(d.draw(seed, tag, _id()), F.lit(span + 1))
    return F.timestamp_add("MICROSECOND", micros, _ts(start))


def money_steps(seed: int, tag: str, max_steps: int, scale: int) -> Column:
    """One of 0, 1/scale, ..., max_steps/scale as decimal(10,2)."""
    steps = d.uniform_int(seed, tag, 0, max_steps, _id())
    return (steps.cast("decimal(12,0)") / F.lit(scale)).cast("decimal(10,2)")


def luhn_complete(payload: Column, length: int) -> Column:
    """Append the Luhn check digit to a ``length``-digit payload."""
    total = F.lit(0)
    for i in range(1, length + 1):
        digit = F.substring(payload, i, 1).cast("int")
        if (length - i) % 2 == 0:
            doubled = digit * 2
            digit = F.when(doubled > 9, doubled - 9).otherwise(doubled)
        total = total + digit
    check = F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
    return F.concat(payload, check.cast("string"))


def card_number(seed: int, tag: str) -> Column:
    """16 digits ending in a Luhn check digit, sometimes grouped by dashes."""
    digits = luhn_complete(d.digit_string(seed, f"{tag}.payload", 15, _id()), 15)
    grouped = F.concat_ws("-", *[F.substring(digits, 1 + 4 * k, 4) for k in range(4)])
    return F.when(d.bernoulli(seed, f"{tag}.dashes", 0.5, _id()), grouped).otherwise(digits)


@positional
def users(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    first, last = person_name(seed, "user")
    epoch_span = int((as_of - datetime(1970, 1, 1)).total_seconds())
    last_access = temporal.from_epoch_seconds(d.uniform_int(seed, "user.access", 0, epoch_span, _id()))
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "user.id", 0, 10000, _id()).alias("user_id"),
        d.uuid4_text(seed, "user.uuid", _id()).alias("uuid"),
        first.alias("first_name"), last.alias("last_name"),
        birth_date(seed, "user.birth", as_of).alias("date_birth"),
        place(seed, "user.city").alias("city"),
        _word(seed, "user.country", V.COUNTRIES).alias("country"),
        company(seed, "user.company").alias("company_name"),
        _word(seed, "user.job", V.JOBS).alias("job"),
        phone(seed, "user.phone").alias("phone_number"),
        last_access.alias("last_access_time"),
        _word(seed, "user.tz", V.TIME_ZONES).alias("time_zone"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def customers(spark: SparkSession, n: int, seed: int, as_of: datetime,
              domain: str = "example.com") -> DataFrame:
    first, last = person_name(seed, "cust")
    user = text.username(first, last)
    lat = d.uniform_unit(seed, "cust.lat", _id()) * 180 - 90
    lng = d.uniform_unit(seed, "cust.lng", _id()) * 360 - 180
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "cust.id", 1, 10000, _id()).alias("id"),
        d.uuid4_text(seed, "cust.uid", _id()).alias("uid"),
        d.fill_mask("??##??##??", seed, "cust.password", _id(), letters="abcdefghijkmnpqrstuvwxyz").alias("password"),
        first.alias("first_name"), last.alias("last_name"),
        user.alias("username"), text.email(user, domain).alias("email"),
        F.concat(F.lit("https://avatars.example.com/300x300/"),
                 d.hex64(seed, "cust.avatar", _id()), F.lit(".png")).alias("avatar"),
        _word(seed, "cust.gender", V.GENDERS).alias("gender"),
        phone(seed, "cust.phone").alias("phone_number"),
        d.fill_mask("###-##-####", seed, "cust.sin", _id()).alias("social_insurance_number"),
        birth_date(seed, "cust.birth", as_of).alias("date_of_birth"),
        F.struct(_word(seed, "cust.title", V.JOBS).alias("title"),
                 _word(seed, "cust.skill", V.KEY_SKILLS).alias("key_skill")).alias("employment"),
        F.struct(place(seed, "cust.city").alias("city"),
                 _word(seed, "cust.street", V.FOOD_WORDS).alias("street_name"),
                 address(seed, "cust.addr").alias("street_address"),
                 d.fill_mask("#####-###", seed, "cust.zip", _id()).alias("zip_code"),
                 _word(seed, "cust.state", V.STATES).alias("state"),
                 _word(seed, "cust.country", V.COUNTRIES).alias("country"),
                 F.struct(lat.alias("lat"), lng.alias("lng")).alias("coordinates")).alias("address"),
        F.struct(F.concat_ws("-", *[d.digit_string(seed, f"cust.cc{k}", 4, _id()) for k in range(4)])
                 .alias("cc_number")).alias("credit_card"),
        F.struct(_word(seed, "cust.plan", V.PLANS).alias("plan"),
                 _word(seed, "cust.sub", V.SUBSCRIPTION_STATUSES).alias("status"),
                 _word(seed, "cust.pay", V.SUBSCRIPTION_PAYMENTS).alias("payment_method"),
                 _word(seed, "cust.term", V.TERMS).alias("term")).alias("subscription"),
    )


@positional
def drivers(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    first, last = person_name(seed, "driver")
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "driver.id", 0, 10000, _id()).alias("driver_id"),
        d.uuid4_text(seed, "driver.uuid", _id()).alias("uuid"),
        first.alias("first_name"), last.alias("last_name"),
        birth_date(seed, "driver.birth", as_of).alias("date_birth"),
        place(seed, "driver.city").alias("city"),
        _word(seed, "driver.country", V.COUNTRIES).alias("country"),
        phone(seed, "driver.phone").alias("phone_number"),
        d.fill_mask("??######", seed, "driver.licence", _id()).alias("license_number"),
        _word(seed, "driver.vtype", V.VEHICLE_TYPES).alias("vehicle_type"),
        company(seed, "driver.make").alias("vehicle_make"),
        text.capitalize(_word(seed, "driver.model", V.FOOD_WORDS)).alias("vehicle_model"),
        d.uniform_int(seed, "driver.year", 1970, as_of.year, _id()).cast("int").alias("vehicle_year"),
        d.fill_mask("???###", seed, "driver.plate", _id()).alias("vehicle_license_plate"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def restaurants(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    rating = (d.uniform_int(seed, "rest.rating", 1, 50, _id()).cast("decimal(4,0)") / F.lit(10)).cast("decimal(3,2)")
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "rest.id", 0, 10000, _id()).alias("restaurant_id"),
        d.uuid4_text(seed, "rest.uuid", _id()).alias("uuid"),
        F.concat(company(seed, "rest.name"), F.lit(" Restaurant")).alias("name"),
        address(seed, "rest.addr").alias("address"),
        place(seed, "rest.city").alias("city"),
        _word(seed, "rest.country", V.COUNTRIES).alias("country"),
        phone(seed, "rest.phone").alias("phone_number"),
        _word(seed, "rest.cuisine", V.CUISINES).alias("cuisine_type"),
        F.lit("10:00 AM").alias("opening_time"), F.lit("10:00 PM").alias("closing_time"),
        rating.alias("average_rating"),
        d.uniform_int(seed, "rest.reviews", 0, 10000, _id()).cast("int").alias("num_reviews"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def menu(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    description = F.concat_ws(" ", *[F.lower(_word(seed, f"menu.desc{k}", V.FOOD_WORDS)) for k in range(6)])
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "menu.id", 0, 50000, _id()).alias("menu_id"),
        d.uniform_int(seed, "menu.rest", 0, 10000, _id()).alias("restaurant_id"),
        d.uuid4_text(seed, "menu.uuid", _id()).alias("uuid"),
        F.concat(_word(seed, "menu.word", V.FOOD_WORDS), F.lit(" "),
                 _word(seed, "menu.suffix", V.MENU_SUFFIXES)).alias("item_name"),
        description.alias("item_description"),
        money_steps(seed, "menu.price", 999, 10).alias("price"),
        _word(seed, "menu.category", V.MENU_CATEGORIES).alias("category"),
        d.bernoulli(seed, "menu.available", 0.85, _id()).alias("availability"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def payments(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "pay.id", 0, 1000000, _id()).alias("payment_id"),
        d.uuid4_text(seed, "pay.uuid", _id()).alias("uuid"),
        d.uniform_int(seed, "pay.order", 0, 100000, _id()).alias("order_id"),
        money_steps(seed, "pay.amount", 9999, 100).alias("amount"),
        _word(seed, "pay.currency", V.CURRENCIES).alias("currency"),
        _word(seed, "pay.method", V.PAYMENT_METHODS).alias("payment_method"),
        time_in_year(seed, "pay.date", as_of).alias("payment_date"),
        _word(seed, "pay.status", V.PAYMENT_STATUSES).alias("status"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def credit_cards(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    days = d.uniform_int(seed, "card.expiry", 0, 3652, _id()).cast("int")
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "card.id", 0, 10000, _id()).alias("id"),
        d.uuid4_text(seed, "card.uid", _id()).alias("uid"),
        card_number(seed, "card.number").alias("credit_card_number"),
        F.date_add(F.lit(as_of.date()), days).alias("credit_card_expiry_date"),
        _word(seed, "card.type", V.CARD_TYPES).alias("credit_card_type"),
    )


@positional
def crm_merchants(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    categories = list(CRM_CATEGORIES)
    category = _word(seed, "crm.category", categories)
    subs = F.create_map(*[x for c in categories for x in (F.lit(c), F.array(*[F.lit(s) for s in CRM_CATEGORIES[c]]))])
    own = F.element_at(subs, category)
    sub = F.element_at(own, (F.pmod(d.draw(seed, "crm.sub", _id()), F.size(own)) + 1).cast("int"))
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "crm.id", 1, 100000, _id()).alias("merchant_id"),
        company(seed, "crm.name").alias("name"),
        _word(seed, "crm.contract", V.CONTRACT_TYPES).alias("contract_type"),
        category.alias("category"), sub.alias("sub_category"),
        d.uniform_int(seed, "crm.delivery", 15, 60, _id()).cast("int").alias("delivery_time"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


@positional
def merchants(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    opening = d.uniform_int(seed, "ops.open", 6, 10, _id()).cast("int")
    return _rows(spark, n).select(
        _id().alias("_pos"),
        d.uniform_int(seed, "ops.id", 1, 100000, _id()).alias("merchant_id"),
        place(seed, "ops.city").alias("city"),
        address(seed, "ops.addr").alias("address"),
        money_steps(seed, "ops.min", 999, 10).alias("min_order"),
        _word(seed, "ops.group", V.MERCHANT_GROUPS).alias("group_id"),
        d.uniform_int(seed, "ops.price", 100, 500, _id()).cast("int").alias("price_range"),
        opening.alias("shift_opening"),
        (opening + d.uniform_int(seed, "ops.len", 8, 14, _id()).cast("int")).alias("shift_closing"),
        _word(seed, "ops.week", V.WEEK_AVAILABILITY).alias("week_availability"),
        batch_stamp(as_of).alias("dt_current_timestamp"),
    )


def orders(spark: SparkSession, n: int, seed: int, as_of: datetime, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orders whose five foreign keys are drawn from parent columns.

    ``parents`` maps each output key column (user_id, restaurant_cnpj, menu_id,
    driver_license_number, payment_id) to (parent frame, parent column), or to
    (parent frame, parent column, ordinal column) for a parent that already
    numbers its rows 0..n-1 with no null values.
    """
    base = _rows(spark, n).select(
        _id(),
        d.uuid4_text(seed, "order.uuid", _id()).alias("order_id"),
        time_in_year(seed, "order.date", as_of).alias("order_date"),
        money_steps(seed, "order.total", 9999, 100).alias("total_amount"),
    )
    if all(len(spec) > 2 for spec in parents.values()):
        for out_col, (parent, parent_col, ordinal) in parents.items():
            base = sample_foreign_key(base, "id", parent, parent_col, out_col, seed, f"order.{out_col}", ordinal)
    else:
        base = sample_foreign_keys(base, "id", {k: (v[0], v[1]) for k, v in parents.items()}, seed, "order")
    return base.select("order_id", "user_id", "restaurant_cnpj", "menu_id", "driver_license_number",
                       "order_date", "total_amount", "payment_id")


# Enrichment columns ---------------------------------------------------------

def attach_user_ids(df: DataFrame, seed: int, length: int = 100, key: Column | None = None) -> DataFrame:
    """Add, or overwrite in place, a ``user_id`` list of ``length`` draws in 1..49999.

    Rows without an id of their own are keyed by their content, so the lists
    do not depend on partitioning.
    """
    k = key if key is not None else d.row_key(*[F.col(f"`{c}`") for c in df.columns if c != "user_id"])
    staged = df.withColumn("_list_key", k)
    return (staged.withColumn("user_id", d.int_list(seed, "user_id", length, 1, 49999, F.col("_list_key")))
            .drop("_list_key"))


def _attach_tax_id(df: DataFrame, out: str, seed: int, digits: int, complete, fmt,
                   key: Column | None) -> DataFrame:
    """Draw ``digits`` base digits, append the check digits and format them.

    The base digits are projected once into a helper column, so the
    check-digit arithmetic reads a column instead of re-evaluating the draws.
    """
    k = key if key is not None else d.row_key(*[F.col(f"`{c}`") for c in df.columns if c != out])
    base = F.concat(*[d.uniform_int(seed, f"{out}#{i}", 0, 9, k).cast("string") for i in range(digits)])
    staged = df.withColumn("_taxid_base", base)
    return staged.withColumn(out, fmt(complete(F.col("_taxid_base")))).drop("_taxid_base")


def attach_cpf(df: DataFrame, seed: int, key: Column | None = None) -> DataFrame:
    """Add, or overwrite, a fresh valid ``cpf`` (nine drawn digits + check digits)."""
    return _attach_tax_id(df, "cpf", seed, 9, taxid.complete_cpf, taxid.format_cpf, key)


def attach_cnpj(df: DataFrame, seed: int, key: Column | None = None) -> DataFrame:
    """Add, or overwrite, a fresh valid ``cnpj`` (twelve drawn digits + check digits)."""
    return _attach_tax_id(df, "cnpj", seed, 12, taxid.complete_cnpj, taxid.format_cnpj, key)


def stamp_batch(df: DataFrame, batch_ts: datetime | Column) -> DataFrame:
    """Set ``dt_current_timestamp`` to one value (truncated to ms) for the whole batch."""
    ts = batch_ts if isinstance(batch_ts, Column) else _ts(batch_ts)
    return df.withColumn("dt_current_timestamp", temporal.truncate_millis(ts.cast("timestamp_ntz")))
