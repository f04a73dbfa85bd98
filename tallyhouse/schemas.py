"""Table schemas, primary keys and foreign keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 2)


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ADDRESS = dict(street=TEXT, city=TEXT, state=TEXT, zip_code=TEXT)

RETAIL_SCHEMAS = {
    "brands": table_schema(brand_id=ID, brand_name=TEXT),
    "categories": table_schema(category_id=ID, category_name=TEXT),
    "customers": table_schema(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        phone=TEXT,
        email=TEXT,
        **_ADDRESS,
    ),
    "order_items": table_schema(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=INT,
        list_price=PRICE,
        discount=PRICE,
    ),
    "products": table_schema(
        product_id=ID,
        product_name=TEXT,
        brand_id=ID,
        category_id=ID,
        model_year=INT,
        list_price=PRICE,
    ),
    "staffs": table_schema(
        staff_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        active=BooleanType(),
        store_id=ID,
        manager_id=ID,
    ),
    "stocks": table_schema(store_id=ID, product_id=ID, quantity=INT),
    "store_orders": table_schema(
        order_id=ID,
        customer_id=ID,
        order_status=TEXT,
        order_date=DATE,
        required_date=DATE,
        shipped_date=DATE,
        store_id=ID,
        staff_id=ID,
    ),
    "stores": table_schema(
        store_id=ID, store_name=TEXT, phone=TEXT, email=TEXT, **_ADDRESS
    ),
}

COUNTRY_CODES = table_schema(
    id=INT, iso=TEXT, name=TEXT, nicename=TEXT, iso3=TEXT, numcode=INT, phonecode=INT
)

LANDING_LINES = table_schema(
    file_id=ID, line_no=INT, dataset=TEXT, delivered_on=DATE, line=TEXT
)

SAVED_PAGES = table_schema(
    page_id=ID,
    account_id=ID,
    exported_at=TimestampNTZType(),
    page_no=INT,
    http_status=INT,
    body=TEXT,
)

SOURCE_SCHEMAS = {
    **RETAIL_SCHEMAS,
    "landing_lines": LANDING_LINES,
    "dataset_pages": SAVED_PAGES,
    "check_pages": SAVED_PAGES,
}

# Primary and foreign keys are not enforced on write; operators.audits validates them.
PRIMARY_KEYS = {
    **{name: schema.names[:1] for name, schema in RETAIL_SCHEMAS.items()},
    "stocks": ["store_id", "product_id"],
}


class ForeignKey(NamedTuple):
    """Values of ``dataset.column`` must exist in ``parent.key``."""

    dataset: str
    column: str
    parent: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "store_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("products", "brand_id", "brands", "brand_id"),
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("staffs", "store_id", "stores", "store_id"),
    ForeignKey("staffs", "manager_id", "staffs", "staff_id"),
    ForeignKey("stocks", "store_id", "stores", "store_id"),
    ForeignKey("stocks", "product_id", "products", "product_id"),
    ForeignKey("store_orders", "customer_id", "customers", "customer_id"),
    ForeignKey("store_orders", "store_id", "stores", "store_id"),
    ForeignKey("store_orders", "staff_id", "staffs", "staff_id"),
)
