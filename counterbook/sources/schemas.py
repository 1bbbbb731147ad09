"""Declared schemas and rules of the bank and warehouse tables.

One spec per table drives typed reading, bulk loading and the data-quality
checks: column types, NOT NULL columns, primary and unique keys, enumerated
domains, maximum string lengths, defaults and foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    # account numbers are matched ignoring trailing spaces
    trim: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    # unique columns whose duplicates the bulk loader rejects, compared in canonical form
    load_unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key is the first column."""
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _parse_datatype_string(t), True) for c, t in self.columns])


# Allowed values of the enumerated columns, in canonical (lower-case) form.
KYC_STATUSES = ("pending", "verified", "rejected")
ACCOUNT_STATUSES = ("active", "inactive", "frozen", "closed")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer_in", "transfer_out", "interest")
LOAN_TYPES = ("home", "personal", "vehicle", "education")
LOAN_STATUSES = ("active", "closed", "defaulted")
PO_STATUSES = ("draft", "sent", "received", "cancelled")
SO_STATUSES = ("pending", "fulfilled", "partial", "cancelled")

CLOCK = "as_of"

BANK_CUSTOMERS = TableSpec(
    "bank_customers",
    (("cust_id", "bigint"), ("full_name", "string"), ("dob", "date"), ("pan_number", "string"),
     ("email", "string"), ("phone", "string"), ("kyc_status", "string"), ("created_at", "timestamp_ntz")),
    not_null=("cust_id", "full_name"),
    unique=("pan_number", "email"),
    domains={"kyc_status": KYC_STATUSES},
    max_length={"full_name": 100, "pan_number": 10, "email": 100, "phone": 15, "kyc_status": 20},
    defaults={"kyc_status": "pending", "created_at": CLOCK},
)

ACCOUNT_TYPES = TableSpec(
    "account_types",
    (("type_id", "bigint"), ("name", "string"), ("interest_rate", "decimal(5,2)"),
     ("min_balance", "decimal(10,2)")),
    not_null=("type_id",),
    max_length={"name": 50},
)

ACCOUNTS = TableSpec(
    "accounts",
    (("account_no", "string"), ("cust_id", "bigint"), ("type_id", "bigint"), ("balance", "decimal(12,2)"),
     ("status", "string"), ("opened_at", "timestamp_ntz")),
    not_null=("account_no", "cust_id", "type_id"),
    domains={"status": ACCOUNT_STATUSES},
    max_length={"account_no": 20, "status": 20},
    defaults={"balance": "0.00", "status": "active", "opened_at": CLOCK},
    foreign_keys=(ForeignKey("cust_id", "bank_customers", "cust_id"),
                  ForeignKey("type_id", "account_types", "type_id")),
)

TRANSACTIONS = TableSpec(
    "transactions",
    (("txn_id", "string"), ("account_no", "string"), ("type", "string"), ("amount", "decimal(12,2)"),
     ("balance_after", "decimal(12,2)"), ("description", "string"), ("txn_date", "timestamp_ntz")),
    not_null=("txn_id", "account_no", "amount"),
    domains={"type": TRANSACTION_TYPES},
    max_length={"txn_id": 30, "account_no": 20, "type": 20, "description": 200},
    defaults={"txn_date": CLOCK},
    foreign_keys=(ForeignKey("account_no", "accounts", "account_no", trim=True),),
)

LOANS = TableSpec(
    "loans",
    (("loan_id", "bigint"), ("cust_id", "bigint"), ("loan_type", "string"), ("principal", "decimal(12,2)"),
     ("interest_rate", "decimal(5,2)"), ("tenure_months", "int"), ("emi_amount", "decimal(10,2)"),
     ("disbursed_on", "date"), ("status", "string")),
    not_null=("loan_id", "cust_id"),
    domains={"loan_type": LOAN_TYPES, "status": LOAN_STATUSES},
    max_length={"loan_type": 20, "status": 20},
    defaults={"status": "active"},
    foreign_keys=(ForeignKey("cust_id", "bank_customers", "cust_id"),),
)

INV_CATEGORIES = TableSpec(
    "inv_categories",
    (("cat_id", "bigint"), ("name", "string"), ("description", "string")),
    not_null=("cat_id",),
    max_length={"name": 80},
)

SUPPLIERS = TableSpec(
    "suppliers",
    (("supplier_id", "bigint"), ("name", "string"), ("contact_name", "string"), ("email", "string"),
     ("phone", "string"), ("city", "string"), ("rating", "decimal(3,1)")),
    not_null=("supplier_id", "name"),
    max_length={"name": 150, "contact_name": 100, "email": 100, "phone": 15, "city": 50},
    defaults={"rating": "3.0"},
)

PRODUCTS_INV = TableSpec(
    "products_inv",
    (("product_id", "bigint"), ("sku", "string"), ("name", "string"), ("cat_id", "bigint"), ("unit", "string"),
     ("cost_price", "decimal(10,2)"), ("selling_price", "decimal(10,2)"), ("stock_qty", "int"),
     ("reorder_level", "int"), ("max_stock", "int")),
    not_null=("product_id", "sku"),
    unique=("sku",),
    load_unique=("sku",),
    max_length={"sku": 30, "name": 150, "unit": 20},
    defaults={"stock_qty": 0, "reorder_level": 10, "max_stock": 500},
    foreign_keys=(ForeignKey("cat_id", "inv_categories", "cat_id"),),
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (("po_id", "bigint"), ("supplier_id", "bigint"), ("order_date", "timestamp_ntz"), ("expected_date", "date"),
     ("status", "string"), ("total_value", "decimal(12,2)")),
    not_null=("po_id", "supplier_id"),
    domains={"status": PO_STATUSES},
    max_length={"status": 20},
    defaults={"order_date": CLOCK, "status": "draft", "total_value": "0.00"},
    foreign_keys=(ForeignKey("supplier_id", "suppliers", "supplier_id"),),
)

PO_ITEMS = TableSpec(
    "po_items",
    (("po_item_id", "bigint"), ("po_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
     ("unit_cost", "decimal(10,2)"), ("received_qty", "int")),
    not_null=("po_item_id",),
    defaults={"received_qty": 0},
    foreign_keys=(ForeignKey("po_id", "purchase_orders", "po_id"),
                  ForeignKey("product_id", "products_inv", "product_id")),
)

SALES_ORDERS = TableSpec(
    "sales_orders",
    (("so_id", "bigint"), ("customer_name", "string"), ("order_date", "timestamp_ntz"), ("status", "string"),
     ("total_value", "decimal(12,2)")),
    not_null=("so_id",),
    domains={"status": SO_STATUSES},
    max_length={"customer_name": 150, "status": 20},
    defaults={"order_date": CLOCK, "status": "pending", "total_value": "0.00"},
)

SO_ITEMS = TableSpec(
    "so_items",
    (("so_item_id", "bigint"), ("so_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
     ("unit_price", "decimal(10,2)")),
    not_null=("so_item_id",),
    foreign_keys=(ForeignKey("so_id", "sales_orders", "so_id"),
                  ForeignKey("product_id", "products_inv", "product_id")),
)

# Parents come before children, so loading in this order checks links against loaded parents.
BANK_TABLES = (BANK_CUSTOMERS, ACCOUNT_TYPES, ACCOUNTS, LOANS, TRANSACTIONS)
INVENTORY_TABLES = (INV_CATEGORIES, SUPPLIERS, PRODUCTS_INV, PURCHASE_ORDERS, SALES_ORDERS, PO_ITEMS, SO_ITEMS)
ALL_TABLES = BANK_TABLES + INVENTORY_TABLES
SPECS = {t.name: t for t in ALL_TABLES}

# Log tables the batch jobs append to.
TRANSACTION_AUDIT = TableSpec(
    "transaction_audit",
    (("audit_id", "bigint"), ("account_no", "string"), ("old_balance", "decimal(12,2)"),
     ("new_balance", "decimal(12,2)"), ("changed_at", "timestamp_ntz")),
)
STOCK_MOVEMENTS = TableSpec(
    "stock_movements",
    (("movement_id", "bigint"), ("product_id", "bigint"), ("movement_type", "string"), ("quantity", "int"),
     ("reference_id", "bigint"), ("moved_at", "timestamp_ntz"), ("notes", "string")),
)
REORDER_LOG = TableSpec(
    "reorder_log",
    (("reorder_id", "bigint"), ("product_id", "bigint"), ("triggered_at", "timestamp_ntz"),
     ("stock_at_trigger", "int"), ("reorder_qty", "int")),
)
