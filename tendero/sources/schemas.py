"""Declared schemas and rules of the twelve business tables.

Money is ``decimal(12,2)``, quantities ``decimal(12,3)``, ids ``bigint`` and timestamps
are instants (``timestamp``). Each table also declares the columns that may never be
null, whether its first column is a unique key, and which id columns refer to which
table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
QTY = T.DecimalType(12, 3)
ID = T.LongType()
TS = T.TimestampType()
STR = T.StringType()
BOOL = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    unique_first: bool = True
    references: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name


STAFF = TableSpec(
    "staff",
    _schema(("id", ID), ("display_name", STR), ("email", STR), ("role", STR),
            ("active", BOOL), ("created_at", TS)),
    ("id", "display_name", "email", "role", "active", "created_at"),
)
CATEGORIES = TableSpec(
    "categories", _schema(("id", ID), ("name", STR), ("active", BOOL)), ("id", "name", "active")
)
BRANDS = TableSpec(
    "brands", _schema(("id", ID), ("name", STR), ("active", BOOL)), ("id", "name", "active")
)
PROVIDERS = TableSpec(
    "providers",
    _schema(("id", ID), ("name", STR), ("phone", STR), ("active", BOOL), ("contact_name", STR),
            ("email", STR), ("address", STR), ("notes", STR)),
    ("id", "name", "active"),
)
PRODUCTS = TableSpec(
    "products",
    _schema(("id", ID), ("barcode", STR), ("name", STR), ("cost", MONEY), ("price", MONEY),
            ("stock", QTY), ("stock_min", QTY), ("unit", STR), ("image_url", STR),
            ("qr_payload", STR), ("expires_at", T.DateType()), ("category_id", ID),
            ("brand_id", ID), ("supplier_id", ID), ("active", BOOL), ("created_at", TS),
            ("updated_at", TS)),
    ("id", "barcode", "name", "cost", "price", "stock", "stock_min", "unit", "active",
     "created_at", "updated_at"),
    references={"category_id": "categories", "brand_id": "brands", "supplier_id": "providers"},
)
TICKETS = TableSpec(
    "tickets",
    _schema(("id", ID), ("invoice_no", STR), ("created_by", ID), ("created_at", TS),
            ("status", STR), ("payment_method", STR), ("subtotal", MONEY), ("discount", MONEY),
            ("total", MONEY), ("commission_total", MONEY)),
    ("id", "invoice_no", "created_by", "created_at", "status", "payment_method", "subtotal",
     "discount", "total", "commission_total"),
    references={"created_by": "staff"},
)
TICKET_LINES = TableSpec(
    "ticket_lines",
    _schema(("id", ID), ("sale_id", ID), ("product_id", ID), ("qty", QTY), ("cost_snap", MONEY),
            ("price_snap", MONEY), ("name_snap", STR), ("barcode_snap", STR)),
    ("id", "sale_id", "product_id", "qty", "cost_snap", "price_snap", "name_snap",
     "barcode_snap"),
    references={"sale_id": "tickets", "product_id": "products"},
)
PAYMENT_META = TableSpec(
    "payment_meta",
    _schema(("sale_id", ID), ("cash_received", MONEY), ("change_due", MONEY),
            ("paid_amount", MONEY), ("created_at", TS)),
    ("sale_id", "change_due", "paid_amount", "created_at"),
    references={"sale_id": "tickets"},
)
POS_SESSIONS = TableSpec(
    "pos_sessions",
    _schema(("id", ID), ("employee_id", ID), ("created_at", TS), ("active", BOOL)),
    ("id", "employee_id", "created_at", "active"),
    references={"employee_id": "staff"},
)
SCAN_REQUESTS = TableSpec(
    "scan_requests",
    _schema(("id", ID), ("ts", TS), ("received_at", TS), ("pos_id", ID), ("actor_id", ID),
            ("qr_text", STR)),
    ("id", "ts", "received_at", "pos_id"),
    unique_first=False,
    references={"pos_id": "pos_sessions", "actor_id": "staff"},
)
CHECKOUT_REQUESTS = TableSpec(
    "checkout_requests",
    _schema(("id", ID), ("ts", TS), ("received_at", TS), ("pos_id", ID), ("actor_id", ID),
            ("payment_method", STR), ("discount", STR), ("cash_received", STR),
            ("qr_confirmed", STR)),
    ("id", "ts", "received_at", "pos_id", "actor_id"),
    unique_first=False,
    references={"pos_id": "pos_sessions", "actor_id": "staff"},
)
PRODUCT_CHANGES = TableSpec(
    "product_changes",
    _schema(("seq", ID), ("changed_at", TS), ("changed_by", ID), ("id", ID), ("barcode", STR),
            ("name", STR), ("cost", STR), ("price", STR), ("stock", STR), ("stock_min", STR),
            ("unit", STR), ("image_url", STR), ("qr_payload", STR), ("expires_at", STR),
            ("category_id", STR), ("brand_id", STR), ("supplier_id", STR), ("active", STR)),
    ("seq", "changed_at", "changed_by"),
    unique_first=False,
    references={"changed_by": "staff", "id": "products"},
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (STAFF, CATEGORIES, BRANDS, PROVIDERS, PRODUCTS, TICKETS, TICKET_LINES,
                 PAYMENT_META, POS_SESSIONS, SCAN_REQUESTS, CHECKOUT_REQUESTS, PRODUCT_CHANGES)
}

# The editable product fields, in the order a change request lists them.
PRODUCT_FIELDS = (
    "barcode", "name", "cost", "price", "stock", "stock_min", "unit", "image_url", "qr_payload",
    "expires_at", "category_id", "brand_id", "supplier_id", "active",
)

# Value domains of the enumerated columns.
ROLES = ("admin", "empleado")
STATUSES = ("PAID", "VOID")
METHODS = ("CASH", "CARD", "QR")
UNITS_DEFAULT = "und"
