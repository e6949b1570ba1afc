"""Table contracts of the three warehouse layers.

Every column is nullable.  Bronze tables hold the source rows as typed but
untransformed values; silver tables add a load stamp; gold tables are the
published star schema.  String widths are the declared column widths that
loads enforce (the source systems declare code columns 10 characters wide
and every other text column 50).
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", I), ("sls_ship_dt", I), ("sls_due_dt", I),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Load order of the bronze tables: the three CRM tables, then the three ERP tables.
BRONZE_TABLES = list(BRONZE)

# Declared widths of code columns; every other string column is 50 wide.
CODE_WIDTH = 10
TEXT_WIDTH = 50
CODE_COLUMNS = {"cst_marital_status", "cst_gndr", "prd_line", "gen"}


def width_of(column: str) -> int:
    """Declared character width of a bronze string column."""
    return CODE_WIDTH if column in CODE_COLUMNS else TEXT_WIDTH


def string_columns(table: str) -> list[str]:
    """String columns of a bronze table, in declared order."""
    return [f.name for f in BRONZE[table].fields if isinstance(f.dataType, T.StringType)]


SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
        ("dwh_create_date", TS)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I), ("dwh_create_date", TS)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", TS)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), ("dwh_create_date", TS)),
    "erp_px_cat_g1v2": _schema(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", TS)),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S),
        ("first_name", S), ("last_name", S), ("country", S), ("maritial_status", S),
        ("gender", S), ("birthdate", D), ("create_date", D)),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
        ("cost", I), ("product_line", S), ("start_date", D)),
    "fact_sales": _schema(
        ("order_number", S), ("product_key", L), ("customer_key", L),
        ("order_date", D), ("shipping_date", D), ("due_date", D),
        ("sales_amount", I), ("quantity", I), ("price", I)),
}


def conform(df, table: str, layer: dict | None = None, on_violation: str = "fail"):
    """Give rows a table's column order and declared types, and police string widths.

    ``on_violation="fail"`` raises on the first string wider than its declared
    width (the load fails, as a typed insert would); ``"null"`` keeps the row
    with the value nulled.  Widths are checked in the same projection, so the
    check costs no extra pass.
    """
    schema = (layer or BRONZE)[table]
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            too_wide = F.char_length(c) > width_of(f.name)
            message = F.concat(F.lit(f"{table}.{f.name} wider than {width_of(f.name)}: "), c)
            c = (F.when(too_wide, F.raise_error(message)).otherwise(c) if on_violation == "fail"
                 else F.when(~too_wide | c.isNull(), c))
        cols.append(c.alias(f.name))
    return df.select(*cols)
