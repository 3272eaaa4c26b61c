"""Parse landed rate-service responses with declared schemas.

A rate body is read as ``RATE_BODY``: the epoch ``timestamp``, the ``base``
code and ``rates`` as a map whose values stay VARIANT, so a number, a null
and a text value can be told apart per currency.  ``rates`` is NULL unless
the member is a JSON object, and a body cut off mid-JSON yields NULL fields
instead of failing the job.  A catalogue body is a map of code to VARIANT.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

RATES_ENDPOINT = "latest.json"
CATALOGUE_ENDPOINT = "currencies.json"
HTTP_OK = 200

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Fields of a rate body the jobs use; others (disclaimer, license) are ignored.
RATE_BODY = StructType([
    StructField("timestamp", VariantType(), True),
    StructField("base", StringType(), True),
    StructField("rates", MapType(StringType(), VariantType(), True), True),
])
# A catalogue body: currency code to name.
CATALOGUE_BODY = MapType(StringType(), VariantType(), True)


def is_number(v: Column) -> Column:
    """TRUE when a variant value is a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC), F.lit(False))


def number_or_null(v: Column) -> Column:
    """A JSON number as double; NULL for null, text or any other value."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


EPOCH = "1970-01-01 00:00:00"


# Epoch seconds from here on lie beyond the year 9999.
MAX_EPOCH = 253_402_300_800


def is_one_value(body: Column) -> Column:
    """TRUE when a body is one JSON value.

    Parsers stop at the end of the first object; in brackets, text after it
    makes the body invalid or gives a second element.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as a zoneless UTC wall-clock time, whatever the session zone.

    Interval arithmetic on a zoneless timestamp involves no time zone.
    """
    days = F.floor(seconds / 86400)
    rest = seconds - days * 86400
    return (F.lit(EPOCH).cast("timestamp_ntz")
            + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)")))


def rate_payloads(payloads: DataFrame) -> DataFrame:
    """Rate responses with their parse outcome.

    Columns: payload_id, fetched_at, http_status, payload, snapshot_ts,
    base, rates (``map<string,variant>``, NULL unless the body is an object
    whose ``rates`` member is an object) and ``problem``, NULL for a usable
    response, else why it cannot be used.
    """
    parsed = (payloads.filter(F.col("endpoint") == RATES_ENDPOINT)
              .withColumn("_body", F.from_json("payload", RATE_BODY)))
    rates, ts = F.col("_body.rates"), number_or_null(F.col("_body.timestamp"))
    ts = F.when(F.abs(ts) < MAX_EPOCH, ts)
    return parsed.select(
        "payload_id", "fetched_at", "http_status", "payload",
        epoch_to_utc(ts).alias("snapshot_ts"),
        F.col("_body.base").alias("base"),
        rates.alias("rates"),
        F.when(F.col("http_status") != HTTP_OK, F.lit("http_error"))
        .when(~is_one_value(F.col("payload")), F.lit("unparseable"))
        .when(rates.isNull(), F.lit("no_rates_object"))
        .when(F.size(F.map_keys(rates)) > F.size(F.array_distinct(F.map_keys(rates))), F.lit("repeated_currency"))
        .when(ts.isNull(), F.lit("no_timestamp"))
        .alias("problem"))


def usable_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Rate responses a run can convert with; it dates rates by their fetch, so the body needs no timestamp."""
    return (rate_payloads(payloads).filter(F.col("problem").isNull() | (F.col("problem") == "no_timestamp"))
            .drop("problem"))


def catalogue_payloads(payloads: DataFrame) -> DataFrame:
    """Usable catalogue responses: status 200 and a JSON object body.

    Columns: payload_id, fetched_at, codes (``map<string,variant>``).
    """
    ok = payloads.filter((F.col("endpoint") == CATALOGUE_ENDPOINT) & (F.col("http_status") == HTTP_OK))
    return (ok.select("payload_id", "fetched_at", "payload", F.from_json("payload", CATALOGUE_BODY).alias("codes"))
            .filter(F.col("codes").isNotNull() & is_one_value(F.col("payload")))
            .select("payload_id", "fetched_at", "codes"))
