"""Readers and loaders for the two raw extracts.

An extract arrives either as the original Latin-1 CSV files (read by header
name, then renamed to snake case) or as Parquet tables that already carry the
snake-case names and types. Either way the loader drops the personal and
bulky columns before anything is written and turns blank text into NULL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.functions import blank_to_null

log = logging.getLogger(__name__)

ORDERS = "order_lines"
ORDER_UPDATES = "order_updates"
ACCESS_LOG = "access_log"

# Header of the order-item CSV extract and the column each becomes, in the
# extract's own column order.
ORDER_CSV_HEADERS = (
    ("Type", "type"),
    ("Days for shipping (real)", "days_for_shipping_real"),
    ("Days for shipment (scheduled)", "days_for_shipment_scheduled"),
    ("Benefit per order", "benefit_per_order"),
    ("Sales per customer", "sales_per_customer"),
    ("Delivery Status", "delivery_status"),
    ("Late_delivery_risk", "late_delivery_risk"),
    ("Category Id", "category_id"),
    ("Category Name", "category_name"),
    ("Customer City", "customer_city"),
    ("Customer Country", "customer_country"),
    ("Customer Email", "customer_email"),
    ("Customer Fname", "customer_fname"),
    ("Customer Id", "customer_id"),
    ("Customer Lname", "customer_lname"),
    ("Customer Password", "customer_password"),
    ("Customer Segment", "customer_segment"),
    ("Customer State", "customer_state"),
    ("Customer Street", "customer_street"),
    ("Customer Zipcode", "customer_zipcode"),
    ("Department Id", "department_id"),
    ("Department Name", "department_name"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Market", "market"),
    ("Order City", "order_city"),
    ("Order Country", "order_country"),
    ("Order Customer Id", "order_customer_id"),
    ("order date (DateOrders)", "order_date"),
    ("Order Id", "order_id"),
    ("Order Item Cardprod Id", "order_item_cardprod_id"),
    ("Order Item Discount", "order_item_discount"),
    ("Order Item Discount Rate", "order_item_discount_rate"),
    ("Order Item Id", "order_item_id"),
    ("Order Item Product Price", "order_item_product_price"),
    ("Order Item Profit Ratio", "order_item_profit_ratio"),
    ("Order Item Quantity", "order_item_quantity"),
    ("Sales", "sales"),
    ("Order Item Total", "order_item_total"),
    ("Order Profit Per Order", "order_profit_per_order"),
    ("Order Region", "order_region"),
    ("Order State", "order_state"),
    ("Order Status", "order_status"),
    ("Order Zipcode", "order_zipcode"),
    ("Product Card Id", "product_card_id"),
    ("Product Category Id", "product_category_id"),
    ("Product Description", "product_description"),
    ("Product Image", "product_image"),
    ("Product Name", "product_name"),
    ("Product Price", "product_price"),
    ("Product Status", "product_status"),
    ("shipping date (DateOrders)", "shipping_date"),
    ("Shipping Mode", "shipping_mode"),
)

# Header of the web access-log CSV extract and the column each becomes.
WEB_CSV_HEADERS = (
    ("Product", "product"),
    ("Category", "category"),
    ("Date", "date_timestamp"),
    ("Month", "month"),
    ("Hour", "hour"),
    ("Department", "department"),
    ("ip", "ip_address"),
    ("url", "url"),
)

# Personal and bulky order columns that never reach a stored table.
SENSITIVE_ORDER_COLUMNS = (
    "customer_email",
    "customer_password",
    "customer_street",
    "product_description",
    "product_image",
    "order_zipcode",
)

_LONG, _DOUBLE, _STRING = T.LongType(), T.DoubleType(), T.StringType()

# Declared types of the order extract's columns (snake-case names).
ORDER_TYPES = {
    "order_item_id": _LONG, "order_id": _LONG, "order_item_cardprod_id": _LONG,
    "order_customer_id": _LONG, "order_date": _STRING, "shipping_date": _STRING,
    "type": _STRING, "days_for_shipping_real": _LONG, "days_for_shipment_scheduled": _LONG,
    "benefit_per_order": _DOUBLE, "sales_per_customer": _DOUBLE, "delivery_status": _STRING,
    "late_delivery_risk": _LONG, "category_id": _LONG, "category_name": _STRING,
    "customer_city": _STRING, "customer_country": _STRING, "customer_email": _STRING,
    "customer_fname": _STRING, "customer_id": _LONG, "customer_lname": _STRING,
    "customer_password": _STRING, "customer_segment": _STRING, "customer_state": _STRING,
    "customer_street": _STRING, "customer_zipcode": _LONG, "department_id": _LONG,
    "department_name": _STRING, "latitude": _DOUBLE, "longitude": _DOUBLE, "market": _STRING,
    "order_city": _STRING, "order_country": _STRING, "order_item_discount": _DOUBLE,
    "order_item_discount_rate": _DOUBLE, "order_item_product_price": _DOUBLE,
    "order_item_profit_ratio": _DOUBLE, "order_item_quantity": _LONG, "sales": _DOUBLE,
    "order_item_total": _DOUBLE, "order_profit_per_order": _DOUBLE, "order_region": _STRING,
    "order_state": _STRING, "order_status": _STRING, "order_zipcode": _LONG,
    "product_card_id": _LONG, "product_category_id": _LONG, "product_description": _STRING,
    "product_image": _STRING, "product_name": _STRING, "product_price": _DOUBLE,
    "product_status": _LONG, "shipping_mode": _STRING,
}

WEB_TYPES = {
    "product": _STRING, "category": _STRING, "date_timestamp": _STRING, "month": _STRING,
    "hour": _LONG, "department": _STRING, "ip_address": _STRING, "url": _STRING,
}

# Column order of the loaded raw order table: the extract's columns minus the
# sensitive ones, in the order the Parquet extract carries them.
RAW_ORDER_COLUMNS = (
    "order_item_id", "order_id", "order_item_cardprod_id", "order_customer_id", "order_date",
    "shipping_date", "type", "days_for_shipping_real", "days_for_shipment_scheduled",
    "benefit_per_order", "sales_per_customer", "delivery_status", "late_delivery_risk",
    "category_id", "category_name", "customer_city", "customer_country", "customer_fname",
    "customer_id", "customer_lname", "customer_segment", "customer_state", "customer_zipcode",
    "department_id", "department_name", "latitude", "longitude", "market", "order_city",
    "order_country", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales",
    "order_item_total", "order_profit_per_order", "order_region", "order_state",
    "order_status", "product_card_id", "product_category_id", "product_name", "product_price",
    "product_status", "shipping_mode",
)

RAW_WEB_COLUMNS = ("product", "category", "date_timestamp", "month", "hour", "department",
                   "ip_address", "url")


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet extract ``<root>/<name>.parquet`` as a lazy DataFrame."""
    return spark.read.parquet(extract_path(root, name))


def _read_csv_by_header(spark: SparkSession, path: str, headers, types) -> DataFrame:
    # A CSV schema binds by position, so read text by header name, keep the
    # known headers (in the file's order), rename, then cast by name. Quoted
    # line breaks keep Spark from splitting a file, so large extracts should
    # come as a folder of several files.
    raw = spark.read.csv(path, header=True, encoding="ISO-8859-1", escape='"', multiLine=True,
                         inferSchema=False, enforceSchema=False)
    mapping = dict(headers)
    present = [h for h in raw.columns if h in mapping]
    # Blank text becomes NULL before the cast, so a white-space cell cannot
    # turn a numeric column into text or fail the cast.
    return raw.select([blank_to_null(F.col(f"`{h}`")).cast(types[mapping[h]]).alias(mapping[h])
                       for h in present])


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """The Latin-1 order-item CSV extract, columns renamed to snake case.

    Headers missing from a file are not an error; unknown headers are left
    out. Date columns stay text.
    """
    return _read_csv_by_header(spark, path, ORDER_CSV_HEADERS, ORDER_TYPES)


def read_web_csv(spark: SparkSession, path: str) -> DataFrame:
    """The Latin-1 web access-log CSV extract, columns renamed to snake case."""
    return _read_csv_by_header(spark, path, WEB_CSV_HEADERS, WEB_TYPES)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def snapshot_folder(spark: SparkSession, root: str, date: str | None = None) -> str:
    """``root/<date>`` when that dated folder exists, else ``root`` with a warning."""
    root = root.rstrip("/")
    if date:
        dated = f"{root}/{date}"
        if path_exists(spark, dated):
            return dated
        log.warning("snapshot folder %s does not exist; reading %s", dated, root)
    return root


def read_snapshot(spark: SparkSession, root: str, date: str | None = None,
                  orders_file: str = "orders.csv",
                  web_file: str = "access_log.csv") -> tuple[DataFrame, DataFrame]:
    """The order and web CSV extracts of a day: (orders, visits).

    They are read from the folder ``root/<date>`` if it exists, else from
    ``root``. Each is a file or a folder of files with the same header.
    """
    folder = snapshot_folder(spark, root, date)
    return (read_orders_csv(spark, f"{folder}/{orders_file}"),
            read_web_csv(spark, f"{folder}/{web_file}"))


def blank_text_to_null(df: DataFrame) -> DataFrame:
    """Every string column with blank text as NULL; other columns unchanged."""
    return df.select([
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def drop_sensitive_columns(df: DataFrame, columns=SENSITIVE_ORDER_COLUMNS) -> DataFrame:
    """Drop personal and bulky columns; absent ones are ignored."""
    return df.drop(*columns)


def load_order_snapshot(orders: DataFrame) -> DataFrame:
    """The raw order table: the extract minus the six sensitive columns, blanks as NULL.

    One row per input row; nothing is filtered or de-duplicated. Dropping
    first means the sensitive columns are never even read from the scan.
    """
    kept = [c for c in RAW_ORDER_COLUMNS if c in orders.columns]
    return blank_text_to_null(orders.select(*kept))


def load_web_snapshot(web: DataFrame) -> DataFrame:
    """The raw web table: the eight access-log columns, blanks as NULL."""
    kept = [c for c in RAW_WEB_COLUMNS if c in web.columns]
    return blank_text_to_null(web.select(*kept))


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return load_order_snapshot(read_extract(spark, root, ORDERS))


def raw_web(spark: SparkSession, root: str) -> DataFrame:
    return load_web_snapshot(read_extract(spark, root, ACCESS_LOG))
