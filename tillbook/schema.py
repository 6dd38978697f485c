"""Schemas for the shop's five tables: columns, defaults, check constraints and keys.

These declarations drive feed parsing, audits, deletes and the DDL for relational databases.
"""

from dataclasses import dataclass
from enum import Enum, auto

# Allowed values for order status and payment method.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("cash", "card", "bank_transfer", "online")


class FieldKind(Enum):
    """Logical type that determines how a raw feed value is parsed."""

    TEXT = auto()
    KEYWORD = auto()
    INTEGER = auto()
    NUMBER = auto()
    TIME = auto()
    JSON = auto()


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        dtype: The Spark type that an incoming value must fit.
        check: A standard SQL check constraint on the column. As in SQL, nulls pass.
        default: The value used when the input omits the column. Timestamps default to load time.
        widened_to: A wider storage type, for columns whose computed values may overflow ``dtype``.
    """

    name: str
    kind: FieldKind
    dtype: str = "string"
    nullable: bool = False
    max_length: int | None = None
    check: str | None = None
    default: int | str | None = None
    widened_to: str | None = None

    @property
    def stored_type(self) -> str:
        """The Spark type of the column in the store."""
        return self.widened_to or self.dtype


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent table's id. Restricts parent deletes unless ``cascade`` is set."""

    column: str
    parent: "Table"
    cascade: bool = False

    @property
    def orphan_reason(self) -> str:
        """The rejection reason for a feed row with no parent, such as ``orphan_customer``."""
        return f"orphan_{self.column.removesuffix('_id')}"


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """The definition of a stored table and its source feed's layout.

    Attributes:
        values: All columns except the generated primary key ``id``.
        unique: Columns that form a unique key, in addition to ``id``.
        money: The column summed as the control total for a load.
    """

    name: str
    values: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    money: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def fields(self) -> tuple[Field, ...]:
        """All column definitions in order, starting with ``id``."""
        return (_key("id"), *self.values)

    @property
    def columns(self) -> list[str]:
        """All column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The stored table's Spark schema as a DDL string."""
        return ", ".join(f"{field.name} {field.stored_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Look up a column definition by name."""
        return self.fields[self.columns.index(name)]


def _key(name: str) -> Field:
    return Field(name, FieldKind.INTEGER, "bigint")


def _timestamp_field(name: str) -> Field:
    return Field(name, FieldKind.TIME, "timestamp_ltz")


def _money_field(name: str, bound: str, widened_to: str | None = None) -> Field:
    return Field(
        name,
        FieldKind.NUMBER,
        "decimal(10,2)",
        check=f"{name} {bound}",
        widened_to=widened_to,
    )


def _count_field(name: str, bound: str, default: int, nullable: bool = False) -> Field:
    return Field(
        name,
        FieldKind.INTEGER,
        "int",
        nullable,
        check=f"{name} {bound}",
        default=default,
    )


def _keyword_field(
    name: str, allowed_values: tuple[str, ...], default: str | None = None
) -> Field:
    in_list = ", ".join(f"'{value}'" for value in allowed_values)
    return Field(
        name,
        FieldKind.KEYWORD,
        max_length=30,
        check=f"{name} IN ({in_list})",
        default=default,
    )


_DISCOUNT = Field(
    "discount_percentage",
    FieldKind.NUMBER,
    "decimal(5,2)",
    check="discount_percentage BETWEEN 0 AND 100",
    default=0,
)

CUSTOMERS = Table(
    "customers",
    (
        Field("name", FieldKind.TEXT, max_length=100),
        Field("email", FieldKind.TEXT),
        Field("phone", FieldKind.TEXT, nullable=True, max_length=20),
        Field("address", FieldKind.JSON, nullable=True),
        _timestamp_field("created_at"),
    ),
    unique=("email",),
)

PRODUCTS = Table(
    "products",
    (
        Field("title", FieldKind.TEXT, max_length=200),
        Field("description", FieldKind.TEXT, nullable=True),
        Field("category", FieldKind.TEXT, max_length=100),
        Field("brand", FieldKind.TEXT, nullable=True, max_length=100),
        _money_field("price", ">= 0"),
        _DISCOUNT,
        _count_field("stock_quantity", ">= 0", default=0),
        Field(
            "rating",
            FieldKind.NUMBER,
            "decimal(3,2)",
            nullable=True,
            check="rating BETWEEN 0 AND 5",
        ),
        Field(
            "availability_status",
            FieldKind.TEXT,
            nullable=True,
            max_length=30,
            default="In Stock",
        ),
        _count_field("minimum_order_quantity", "> 0", default=1, nullable=True),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    money="price",
)

ORDERS = Table(
    "orders",
    (
        _key("customer_id"),
        _timestamp_field("order_date"),
        _keyword_field("status", ORDER_STATUSES, default="pending"),
        _money_field("total_amount", ">= 0", widened_to="decimal(38,2)"),
    ),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS),),
    money="total_amount",
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _key("order_id"),
        _key("product_id"),
        _count_field("quantity", "> 0", default=1),
        _money_field("unit_price", ">= 0"),
        _DISCOUNT,
    ),
    unique=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, cascade=True),
        ForeignKey("product_id", PRODUCTS),
    ),
    money="unit_price",
)

PAYMENTS = Table(
    "payments",
    (
        _key("order_id"),
        _money_field("amount", "> 0"),
        _timestamp_field("payment_date"),
        _keyword_field("method", PAYMENT_METHODS),
    ),
    foreign_keys=(ForeignKey("order_id", ORDERS),),
    money="amount",
)

# In dependency order: parent tables precede their children.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
FOREIGN_KEYS = tuple((child, key) for child in TABLES for key in child.foreign_keys)
PARENT_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)
