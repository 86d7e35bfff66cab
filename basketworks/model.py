"""The data model: the shop's raw export and the 18 tables of the three warehouse layers.

These declarations are the single source of truth for the tables. They define the schemas used by
readers, the merge rules used by loads, and the constraints checked by audits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. If set, ``parent`` makes it a foreign key to the same-named column in that table."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: its columns, in storage order, and its keys."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


# Every dimension also records which load inserted a member and how many loads have updated it since.
AUDIT_FIELDS = (Field("first_load", "date"), Field("update_count", "bigint"))


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose members accumulate across loads and are never deleted.

    Later loads update a member's ``overwritten`` columns (SCD Type 1); if there are none, the
    dimension is insert-only. ``generated_id`` names the warehouse-generated surrogate key column.
    """

    generated_id: str | None = None
    overwritten: tuple[str, ...] = ()

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + AUDIT_FIELDS

    @property
    def match_key(self) -> list[str]:
        return list(self.natural_key or self.primary_key)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# Maps each header in the shop's order workbooks to its target column, in export order.
EXPORT_HEADERS = {
    "Nhà sản xuất": Field("manufacturer", "string"),
    "Khách hàng": Field("customer_name", "string"),
    "Email khách hàng": Field("customer_email", "string"),
    "Năm": Field("year_start", "timestamp_ntz"),
    "Tháng": Field("month_start", "timestamp_ntz"),
    "Ngày": Field("order_time", "timestamp_ntz"),
    "Nguồn lưu lượng (Traffic)": Field("traffic_source", "string"),
    "Tham số": Field("url_parameter", "string"),
    "Nguồn giới thiệu (Referral)": Field("referral", "string"),
    "UTM_campaign": Field("utm_campaign", "string"),
    "UTM_content": Field("utm_content", "string"),
    "UTM_medium": Field("utm_medium", "string"),
    "UTM_source": Field("utm_source", "string"),
    "UTM_term": Field("utm_term", "string"),
    "Chi nhánh": Field("branch", "string"),
    "Nhân viên tạo": Field("created_by", "string"),
    "Loại sản phẩm": Field("product_category", "string"),
    "Tỉnh thành": Field("province", "string"),
    "Trang": Field("page", "string"),
    "Kênh bán hàng": Field("sale_channel", "string"),
    "Đơn hàng": Field("order_id", "bigint"),
    "Sản phẩm": Field("product_name", "string"),
    "SKU": Field("sku", "string"),
    "Quận huyện vận chuyển": Field("district", "string"),
    "Phiên bản": Field("product_version", "string"),
    "T.trạng t.toán": Field("payment_status", "string"),
    "T.trạng đ.hàng": Field("order_status", "string"),
    "Phương thức thanh toán": Field("payment_method", "string"),
    "Số đơn hàng": Field("order_count", "int"),
    "Doanh thu": Field("revenue", "int"),
    "Tiền khuyến mãi": Field("discount_amount", "double"),
    "Doanh thu thuần": Field("net_revenue", "double"),
    "Tổng hóa đơn": Field("total_invoice", "double"),
    "Đã thu": Field("amount_received", "double"),
    "Số lượng": Field("quantity", "int"),
    "Vận chuyển": Field("shipping_fee", "int"),
}
ORDER_EXPORT = Table("order_export", tuple(EXPORT_HEADERS.values()))

_ORDER_ID = Field("order_id", "bigint", required=True)

BRONZE = _index_by_name(
    Table(
        "transactions",
        (
            Field("manufacturer", "string", 255),
            Field("customer_name", "string", 255),
            Field("customer_email", "string", 255),
            Field("order_date", "date"),
            Field("traffic_source", "string", 100),
            Field("branch", "string", 100),
            Field("product_category", "string", 100),
            Field("province", "string", 100),
            Field("order_id", "bigint"),
            Field("product_name", "string", 255),
            Field("district", "string", 100),
            Field("product_version", "string", 100),
            Field("order_status", "string", 100),
            Field("payment_method", "string", 100),
            Field("revenue", "int"),
            Field("discount_amount", "double"),
            Field("total_invoice", "double"),
            Field("amount_received", "double"),
            Field("quantity", "int"),
            Field("shipping_fee", "int"),
        ),
    ),
    Table("gifts", (_ORDER_ID, Field("gift_name", "string", 255, required=True))),
    Table("shipping", (_ORDER_ID, Field("shipping_fee", "int", required=True))),
)

MONEY_COLUMNS = (
    "revenue",
    "discount_amount",
    "total_invoice",
    "amount_received",
    "shipping_fee",
)
DATE_PART_COLUMNS = ("order_year", "order_month", "order_quarter")
LINE_KEY = ("order_id", "product_name")
PRODUCT_KEY = ("product_name", "product_version")
MEASURES = ("quantity", "revenue", "discount_amount", "amount_received")
ORDER_ATTRIBUTES = ("traffic_source", "order_status", "payment_method")


def _to_silver_table(table: Table, primary_key: tuple[str, ...] = ()) -> Table:
    """Derive a Silver table from a Bronze one: make money columns decimal and add date parts after order_date."""
    fields = []
    for field in table.fields:
        fields.append(
            replace(field, type=MONEY) if field.name in MONEY_COLUMNS else field
        )
        if field.name == "order_date":
            fields += [Field(part, "int") for part in DATE_PART_COLUMNS]
    return Table(table.name, tuple(fields), primary_key)


SILVER = _index_by_name(
    _to_silver_table(BRONZE["transactions"], LINE_KEY),
    _to_silver_table(BRONZE["gifts"]),
    _to_silver_table(BRONZE["shipping"]),
)


def _required_string(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length, required=True)


def _foreign_key(entity: str, required: bool = True) -> Field:
    return Field(f"{entity}_id", "bigint", required=required, parent=f"dim_{entity}")


def _surrogate_key_dimension(
    entity: str, *natural_key: Field, overwritten: tuple[Field, ...] = ()
) -> Dimension:
    """Define an entity's dimension with the given natural key and a generated surrogate key."""
    id_column = f"{entity}_id"
    return Dimension(
        f"dim_{entity}",
        (Field(id_column, "bigint", required=True), *natural_key, *overwritten),
        primary_key=(id_column,),
        natural_key=tuple(field.name for field in natural_key),
        generated_id=id_column,
        overwritten=tuple(field.name for field in overwritten),
    )


# In dependency order: parent tables precede the tables that reference them.
DIMENSIONS = _index_by_name(
    _surrogate_key_dimension("region", _required_string("region_name", 100)),
    _surrogate_key_dimension(
        "province", _required_string("province_name", 100), _foreign_key("region")
    ),
    _surrogate_key_dimension(
        "district", _required_string("district_name", 100), _foreign_key("province")
    ),
    _surrogate_key_dimension(
        "customer",
        _required_string("customer_email", 255),
        overwritten=(Field("customer_name", "string", 255),),
    ),
    _surrogate_key_dimension(
        "manufacturer", _required_string("manufacturer_name", 255)
    ),
    _surrogate_key_dimension("category", _required_string("category_name", 100)),
    Dimension(
        "dim_date",
        (
            Field("date_id", "int", required=True),
            Field("calendar_date", "date", required=True),
            Field("year", "int", required=True),
            Field("quarter", "int", required=True),
            _required_string("quarter_name", 5),
            Field("month", "int", required=True),
            _required_string("month_name", 20),
            Field("day", "int", required=True),
            Field("week_day", "int", required=True),
            _required_string("week_day_name", 20),
        ),
        primary_key=("date_id",),
        natural_key=("calendar_date",),
    ),
    _surrogate_key_dimension(
        "product",
        _required_string("product_name", 255),
        _required_string("product_version", 100),
        overwritten=(_foreign_key("category"), _foreign_key("manufacturer")),
    ),
    Dimension(
        "dim_order",
        (
            _ORDER_ID,
            Field("date_id", "int", required=True, parent="dim_date"),
            _foreign_key("customer", required=False),
            _foreign_key("district", required=False),
            *(Field(name, "string", 100) for name in ORDER_ATTRIBUTES),
        ),
        primary_key=("order_id",),
        overwritten=("date_id", "customer_id", "district_id", *ORDER_ATTRIBUTES),
    ),
    _surrogate_key_dimension("gift", _required_string("gift_name", 255)),
)

FACTS = _index_by_name(
    Table(
        "fact_order_line",
        (
            _foreign_key("order"),
            _foreign_key("product"),
            Field("quantity", "int", required=True),
            Field("revenue", MONEY, required=True),
            Field("discount_amount", MONEY, required=True),
            Field("amount_received", MONEY, required=True),
        ),
        primary_key=("order_id", "product_id"),
    ),
    Table(
        "fact_gift",
        (
            Field("fact_gift_id", "bigint", required=True),
            _foreign_key("order"),
            _foreign_key("gift"),
        ),
        primary_key=("fact_gift_id",),
    ),
)

GOLD = DIMENSIONS | FACTS
LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# Columns and tables that earlier versions of Gold stored and that are now computed on demand.
RETIRED_COLUMNS = {"dim_product": ("avg_price",)}
RETIRED_TABLES = ("order_products",)
