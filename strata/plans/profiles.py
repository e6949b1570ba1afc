"""Whole-warehouse profiles: coded values, NULLs, spaces, keys, widths, orphans.

Each profile covers every raw (or cleaned) table in one job; see
``strata.operators.profile`` for how a table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import join_key, key_product, strip_chars, strip_prefix
from strata.operators import profile
from strata.operators.profile import union_all
from strata.sources.schemas import string_columns, width_of

Tables = dict[str, DataFrame]

# Columns holding codes or labels, whose distinct values are worth listing.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Natural key of each raw table that has one.
NATURAL_KEYS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}


def value_domain_profile(bronze: Tables) -> DataFrame:
    return profile.value_counts({t: bronze[t] for t in CODED_COLUMNS}, CODED_COLUMNS)


def untrimmed_text_scan(bronze: Tables) -> DataFrame:
    return profile.untrimmed_scan(bronze, {t: string_columns(t) for t in bronze})


def key_violations_all(bronze: Tables) -> DataFrame:
    return profile.repeated_keys(bronze, NATURAL_KEYS)


def null_profile(bronze: Tables) -> DataFrame:
    return profile.null_profile(bronze)


def approx_distinct_profile(bronze: Tables) -> DataFrame:
    return profile.approx_distinct(bronze)


def conform_schema(bronze: Tables) -> DataFrame:
    """String values longer than their declared column width, with their row counts.

    Each table is scanned once: rows with any over-wide value are kept, their
    string columns unpivoted with each column's width, and the over-wide
    values counted.
    """
    frames = []
    for table, df in bronze.items():
        cols = string_columns(table)
        too_wide = None
        args = []
        for c in cols:
            cond = F.char_length(c) > width_of(c)
            too_wide = cond if too_wide is None else too_wide | cond
            args += [F.lit(c), F.col(c), F.lit(width_of(c))]
        long = df.where(too_wide).select(
            F.lit(table).alias("table_name"),
            F.stack(F.lit(len(cols)), *args).alias("column_name", "value", "width"))
        frames.append(long.where(F.char_length("value") > F.col("width")).drop("width"))
    return (union_all(frames).groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("table_name", "column_name", "value",
                    F.char_length("value").cast("int").alias("char_length"), "n_rows"))


# Relationships of the cleaned warehouse: name -> (child, child key, parent, parent key).
RELATIONSHIPS = {
    "demographics_customers": ("erp_cust_az12", "cid", "crm_cust_info", "cst_key"),
    "locations_customers": ("erp_loc_a101", "cid", "crm_cust_info", "cst_key"),
    "products_categories": ("crm_prd_info", "cat_id", "erp_px_cat_g1v2", "id"),
    "sales_products": ("crm_sales_details", "sls_prd_key", "crm_prd_info", "prd_key"),
    "sales_customers": ("crm_sales_details", "sls_cust_id", "crm_cust_info", "cst_id"),
}


def _key(df: DataFrame, column: str):
    is_string = isinstance(df.schema[column].dataType, T.StringType)
    return join_key(column) if is_string else F.col(column)


def orphan_keys_report(silver: Tables) -> DataFrame:
    """Unmatched rows in both directions for every relationship of the silver tables.

    Each table is read once: its rows are counted per key of every
    relationship it takes part in, combined map-side, and only these counts
    are compared.
    """
    columns: dict[str, set[str]] = {}
    for child, ck, parent, pk in RELATIONSHIPS.values():
        columns.setdefault(child, set()).add(ck)
        columns.setdefault(parent, set()).add(pk)
    counts = {}
    for table, keys in columns.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), _key(silver[table], c).cast("string").alias("key"))
                          for c in sorted(keys)])
        counts[table] = silver[table].select(F.inline(pairs)).groupBy("column", "key").agg(
            F.count(F.lit(1)).alias("n")).checkpoint()
    frames = []
    for name, (child, ck, parent, pk) in RELATIONSHIPS.items():
        c, p = counts[child].where(F.col("column") == ck), counts[parent].where(F.col("column") == pk)
        for direction, rows, others in (("child_orphans", c, p), ("parent_unused", p, c)):
            lost = rows.join(others.select("key"), "key", "left_anti").agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
            frames.append(lost.select(F.lit(name).alias("relationship"), F.lit(direction).alias("direction"), "n_rows"))
    return union_all(frames)


def key_normalization_collisions(bronze: Tables) -> DataFrame:
    """Normalised keys reached from several distinct raw keys (they multiply joined rows)."""
    sources = {
        "crm_prd_info": ("prd_key", key_product("prd_key")),
        "erp_cust_az12": ("cid", strip_prefix("cid", "NAS")),
        "erp_loc_a101": ("cid", strip_chars("cid", "-")),
    }
    frames = []
    for table, (raw, cleaned) in sources.items():
        rows = bronze[table].where(F.col(raw).isNotNull()).select(
            F.col(raw).alias("raw_key"), join_key(cleaned).alias("normalized_key"))
        grouped = (rows.groupBy("normalized_key")
                   .agg(F.count_distinct("raw_key").alias("n_raw_keys"),
                        F.count(F.lit(1)).alias("n_rows"))
                   .where(F.col("n_raw_keys") > 1))
        frames.append(grouped.select(F.lit(table).alias("table_name"), "normalized_key",
                                     "n_raw_keys", "n_rows"))
    return union_all(frames)
