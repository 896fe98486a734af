"""Transforms over captured price-API and crew-roster responses.

Responses are rows (response_id, endpoint, asset, url, requested_at,
http_status, error, body).  Bodies are parsed JVM-side and values taken by
their JSON type; malformed or truncated bodies parse to null and become
outcomes instead of failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text
from larder.functions.json import parse_object

# JSON has no NaN, but the price API sends the token; it is read as this number, which no price is.
NAN_STAND_IN = -1.5e300
ROSTER_PEOPLE_SCHEMA = "struct<people: array<struct<craft: string, name: string>>>"
ROSTER_NUMBER_SCHEMA = "struct<number: int>"

# Default crew roster used when the roster call or its payload fails: the
# number of people and their (craft, name) pairs, 9 on one craft, 3 on another.
DEFAULT_ROSTER_NUMBER = 12
DEFAULT_ROSTER = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]
DEFAULT_GREETING = "Hello! :)"


def finite(x: Column) -> Column:
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))


def response_object(body: Column) -> Column:
    """The one JSON object that a body holds, else null; see ``NAN_STAND_IN`` for NaN tokens."""
    return parse_object(F.regexp_replace(body, r"(?<=[:,\[])(\s*)NaN(?=\s*[,}\]])", f"$1{NAN_STAND_IN}"))


def asset_quote(body: Column, asset: Column) -> Column:
    """The quote object under ``asset`` in a price body, as (usd, usd_24h_change).

    A value that is not an object, or a field that is not a JSON number (quoted
    text, true, null), reads as null; a NaN token reads NaN.
    """
    quote = F.try_element_at(F.try_variant_get(response_object(body), "$", "map<string,variant>"), asset)

    def number(name: str) -> Column:
        value = F.try_variant_get(quote, f"$.{name}", "variant")
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL.*)$")
        read = F.when(is_number, F.try_variant_get(value, "$", "double"))
        return F.when(read == NAN_STAND_IN, float("nan")).otherwise(read).alias(name)
    return F.struct(number("usd"), number("usd_24h_change"))


def price_usd(body: Column, asset: Column, status: Column) -> Column:
    """``body[asset].usd`` of a 200 response whose body is one JSON object."""
    return F.when(status == 200, asset_quote(body, asset)["usd"])


def keyed_prices(responses: DataFrame) -> DataFrame:
    """Each price response's USD price for the asset it asked for."""
    r = responses.filter(F.col("endpoint") == "simple_price")
    usd = price_usd(F.col("body"), F.col("asset"), F.col("http_status"))
    return (r.select("response_id", "asset", "requested_at", usd.alias("usd"))
             .withColumn("ok", finite(F.col("usd"))))


def quotes(responses: DataFrame, asset: str = "bitcoin") -> DataFrame:
    """Usable quotes of one asset: price, 24-hour change and a message."""
    r = responses.filter((F.col("endpoint") == "simple_price") & (F.col("asset") == asset))
    usable = F.col("http_status") == 200
    q = asset_quote(F.col("body"), F.lit(asset))
    out = r.select("response_id", "requested_at",
                   F.when(usable, q["usd"]).alias("usd"),
                   F.when(usable, q["usd_24h_change"]).alias("change"))
    out = out.filter(finite(F.col("usd")) & finite(F.col("change")))
    label = asset[:1].upper() + asset[1:]
    message = F.concat(F.lit(f"{label} price: "), text.plain_number_text(F.col("usd")),
                       F.lit(", change: "), text.plain_number_text(F.col("change")))
    return out.withColumn("message", message)


def asset_prices(responses: DataFrame, asset: str = "bitcoin") -> DataFrame:
    return (keyed_prices(responses).filter(F.col("asset") == asset)
            .select("response_id", "requested_at", "usd"))


def above_threshold(prices: DataFrame, threshold: float = 75000.0) -> DataFrame:
    """Prices strictly above the threshold; null and NaN never pass."""
    return prices.filter(finite(F.col("usd")) & (F.col("usd") > F.lit(threshold)))


def route_high_low(usd: Column, threshold: float = 50000.0) -> Column:
    """``high`` above the threshold, ``low`` at or below it, null for null/NaN."""
    return (F.when(finite(usd) & (usd > F.lit(threshold)), "high")
             .when(finite(usd), "low"))


def tier(usd: Column, bounds: Sequence[tuple[float, str]] = ((72000.0, "high"), (40000.0, "medium")),
         floor_label: str = "low") -> Column:
    """Ordered tiers: the first ``(bound, label)`` whose bound ``usd`` exceeds.

    A value on a bound takes the lower tier; null and NaN give null.
    """
    expr = None
    for bound, label in bounds:
        cond = finite(usd) & (usd > F.lit(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fallback = F.when(finite(usd), floor_label)
    return fallback if expr is None else expr.when(finite(usd), floor_label)


def latest_prices(keyed: DataFrame) -> DataFrame:
    """Most recent valid price per asset; a tie on time goes to the greater id.

    A per-asset max_by aggregate: partial aggregation on the map side keeps
    the few hot assets from landing in one task with all their rows.
    """
    best = F.max_by(F.struct("response_id", "requested_at", "usd"),
                    F.struct("requested_at", "response_id"))
    return (keyed.filter(F.col("ok")).groupBy("asset").agg(best.alias("b"))
            .select("asset", "b.response_id", "b.requested_at", "b.usd"))


def roster_entries(body: Column) -> Column:
    return F.from_json(body, ROSTER_PEOPLE_SCHEMA)["people"]


def roster_ok(body: Column, status: Column) -> Column:
    """A roster response is usable when it is a 200 holding a people list."""
    parsed_ok = response_object(body).isNotNull() & roster_entries(body).isNotNull()
    return F.coalesce((status == 200) & parsed_ok, F.lit(False))


def outcomes(responses: DataFrame) -> DataFrame:
    """One outcome per response: no_response, http_error, bad_body or ok."""
    r = responses
    price_ok = finite(price_usd(F.col("body"), F.col("asset"), F.col("http_status")))
    body_ok = F.when(F.col("endpoint") == "simple_price", price_ok) \
               .otherwise(roster_ok(F.col("body"), F.col("http_status")))
    outcome = (F.when(F.col("http_status").isNull(), "no_response")
                .when(F.col("http_status") != 200, "http_error")
                .when(~body_ok, "bad_body")
                .otherwise("ok"))
    return r.select("response_id", "endpoint", "asset", outcome.alias("outcome"))


def outcome_summary(responses: DataFrame) -> DataFrame:
    return (outcomes(responses).groupBy("endpoint", "asset", "outcome")
            .agg(F.count(F.lit(1)).alias("responses")))


def roster_people(responses: DataFrame, greeting: str = DEFAULT_GREETING,
                  fallback_number: int = DEFAULT_ROSTER_NUMBER,
                  fallback: Sequence[tuple[str, str]] = tuple(DEFAULT_ROSTER)) -> DataFrame:
    """One row per person on each roster response, falling back to a default
    roster when the call or its payload fails."""
    r = responses.filter(F.col("endpoint") == "people")
    ok = roster_ok(F.col("body"), F.col("http_status"))
    default_list = F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name"))
                             for c, n in fallback]) if fallback else \
        F.array().cast("array<struct<craft: string, name: string>>")
    number = F.from_json(F.col("body"), ROSTER_NUMBER_SCHEMA)["number"]
    people = F.when(ok, roster_entries(F.col("body"))).otherwise(default_list)
    staged = r.select("response_id",
                      F.when(ok, number).otherwise(F.lit(fallback_number)).alias("number"),
                      (~ok).alias("used_fallback"), people.alias("people"))
    exploded = staged.select("response_id", "number", "used_fallback",
                             F.posexplode("people").alias("pos", "p"))
    msg = F.concat(F.col("p.name"), F.lit(" is currently in space flying on the "),
                   F.col("p.craft"), F.lit("! " + greeting))
    return exploded.select("response_id", (F.col("pos") + 1).cast("int").alias("position"),
                           "number", F.col("p.name").alias("name"), F.col("p.craft").alias("craft"),
                           "used_fallback", msg.alias("message"))
