"""Declared schemas of every stored table.

Reading with a declared schema keeps types stable: an all-NULL batch keeps its
column types, and a file with a drifted type fails at the scan instead of
deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLACES = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WEATHER_ROWS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precip_sum", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SHEET_CELLS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

PRICE_ROWS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LOAD_STATE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("last_loaded_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

WEATHER_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_requests", T.IntegerType()),
    T.StructField("request_no", T.IntegerType()),
    *WEATHER_RESPONSES.fields[2:],
])

WORKBOOK_VERSIONS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    *SHEET_CELLS.fields[1:],
])

FACT_WEATHER_DAILY = T.StructType([
    T.StructField("date_day", T.DateType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precip_sum", T.DoubleType()),
])

TABLES = {
    "places": PLACES,
    "weather_rows": WEATHER_ROWS,
    "weather_responses": WEATHER_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "sheet_cells": SHEET_CELLS,
    "price_rows": PRICE_ROWS,
    "load_state": LOAD_STATE,
    "weather_deliveries": WEATHER_DELIVERIES,
    "feed_pages": LISTING_PAGES,
    "workbook_versions": WORKBOOK_VERSIONS,
    "gold_fct_weather_daily": FACT_WEATHER_DAILY,
}

# The nine bronze weather columns in their stored order.
WEATHER_COLUMNS = [f.name for f in WEATHER_ROWS.fields]
# The eight bronze price columns in their stored order.
PRICE_COLUMNS = [f.name for f in PRICE_ROWS.fields]
# The four load-state columns in their stored order.
STATE_COLUMNS = [f.name for f in LOAD_STATE.fields]

# The JSON body of a weather API response, as far as the loader reads it.
WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    ])),
])
