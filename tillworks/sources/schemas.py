"""Explicit schemas for all inputs. Schema inference is never used, and all fields are nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, deduplicated by name."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Feed:
    """One of the shop's four source feeds. The first column is the key; dates arrive as strings.

    ``label_columns`` are the dimensions that reports group by.
    """

    name: str
    schema: StructType
    label_columns: tuple[str, ...]
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def number_types(self) -> dict[str, DataType]:
        """The data type of each non-string column."""
        return {
            field.name: field.dataType
            for field in self.schema
            if field.dataType != TEXT
        }

    @property
    def header(self) -> str:
        """The header line of the feed's CSV files."""
        return ",".join(self.columns)

    @property
    def table(self) -> str:
        """The name of the feed's raw Parquet table."""
        return f"shop_{self.name}"


# The columns of the four CSV sources, in file order.
ORDERS = Feed(
    "orders",
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TEXT,
        status=TEXT,
        total_amount=DOUBLE,
        discount_pct=DOUBLE,
    ),
    label_columns=("status",),
    date_column="order_date",
)
ORDER_ITEMS = Feed(
    "order_items",
    schema_of(
        item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=INT,
        unit_price=DOUBLE,
        category=TEXT,
    ),
    label_columns=("category",),
)
CUSTOMERS = Feed(
    "customers",
    schema_of(
        customer_id=TEXT, signup_date=TEXT, country=TEXT, customer_tier=TEXT, email=TEXT
    ),
    label_columns=("country", "customer_tier"),
    date_column="signup_date",
)
RETURNS = Feed(
    "returns",
    schema_of(
        return_id=TEXT,
        order_id=TEXT,
        return_date=TEXT,
        reason=TEXT,
        refund_amount=DOUBLE,
    ),
    label_columns=("reason",),
    date_column="return_date",
)
FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS, RETURNS)
# Maps each child feed to its parent. The foreign key has the same name as the parent's key.
REFERENCES = {ORDERS.name: CUSTOMERS, ORDER_ITEMS.name: ORDERS, RETURNS.name: ORDERS}

# Unparsed CSV files, one row per line; line numbers start at 1.
CSV_LINES = schema_of(file_name=TEXT, line_no=LONG, feed=TEXT, line_text=TEXT)

# Change data capture (CDC) feeds. Each record contains the full updated row.
_CHANGE = schema_of(update_id=LONG, changed_at=TIMESTAMP)
ORDER_UPDATES = schema_of(schema_of(_CHANGE, is_deleted=BOOLEAN), ORDERS.schema)
CUSTOMER_UPDATES = schema_of(_CHANGE, CUSTOMERS.schema)

# Tables that the jobs write and read back.
CLEAN_ORDERS = schema_of(ORDERS.schema, is_negative_amount=BOOLEAN)
CURRENT_ORDERS = schema_of(CLEAN_ORDERS, last_update_id=LONG)
ENRICHED_ORDERS = schema_of(
    CLEAN_ORDERS, CUSTOMERS.schema, ORDER_ITEMS.schema, net_amount=DOUBLE
)
REJECTED_LINES = schema_of(CSV_LINES, reject_reason=TEXT)
REFUND_TOTALS = schema_of(customer_id=TEXT, total_refund_amount=DOUBLE)
