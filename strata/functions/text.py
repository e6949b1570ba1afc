"""Column expressions for text cleansing and key preparation.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"Spaces" means the space character only: tabs, carriage returns and inner
spaces are data and are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Marital status codes of the CRM system.
MARITAL_CODES = {"S": "Single", "M": "Married"}
# Gender codes of the CRM system.
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
# Gender values of the ERP system, written as codes or words.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sale", "T": "Touring"}
# Country codes and spellings that map to one country name.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

_END = 2_147_483_647  # substring length meaning "to the end of the string"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(_col(c))


def is_untrimmed(c: str | Column, leading_only: bool = False) -> Column:
    """True when a value differs exactly from its space-trimmed form; NULL counts as trimmed.

    ``leading_only`` flags leading spaces only, as a comparison that ignores
    trailing spaces would.
    """
    x = _col(c)
    trimmed = F.ltrim(x) if leading_only else F.trim(x)
    return F.coalesce(x != trimmed, F.lit(False))


def join_key(c: str | Column) -> Column:
    """Canonical form for matching string keys: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map the upper-cased, space-trimmed code to its label; anything else (NULL too) to ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, F.lit(label)) if out is None
               else out.when(code == key, F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_aliases(c: str | Column, aliases: Mapping[str, str],
                      blank: str = NOT_AVAILABLE) -> Column:
    """Map known aliases (compared upper-cased and trimmed); blank or NULL gives ``blank``;
    other values are kept, trimmed, with their case."""
    x = _col(c)
    t = F.trim(x)
    out = F.when(x.isNull() | (t == ""), F.lit(blank))
    for key, name in aliases.items():
        out = out.when(F.upper(t) == key, F.lit(name))
    return out.otherwise(t)


def key_category(c: str | Column) -> Column:
    """Category id of a composite product key: characters 1-5 with '-' made '_'."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def key_product(c: str | Column) -> Column:
    """Product number of a composite product key: characters 7 onward (empty if shorter)."""
    return F.substring(_col(c), 7, _END)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; other values unchanged."""
    x = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(x, 1, n)) == prefix.upper(),
                  F.substring(x, n + 1, _END)).otherwise(x)


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def prefer(master: str | Column, fallback: str | Column,
           unknown: str = NOT_AVAILABLE) -> Column:
    """The master source's value unless unknown or NULL, then the fallback's, then ``unknown``."""
    return F.coalesce(F.nullif(_col(master), F.lit(unknown)), _col(fallback), F.lit(unknown))


def rename(columns: Mapping[str, str] | Iterable[tuple[str, str]]) -> list[Column]:
    """Projection list that selects, orders and renames columns: ``{source: business_name}``."""
    items = columns.items() if isinstance(columns, Mapping) else columns
    return [F.col(src).alias(dst) for src, dst in items]


def fill_default(c: str | Column, default) -> Column:
    """The value, or ``default`` when it is NULL (other values, negatives included, kept)."""
    return F.coalesce(_col(c), F.lit(default))
