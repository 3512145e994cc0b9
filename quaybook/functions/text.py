"""Cleaning of manually entered text and normalisation of join keys.

Nearly all values are already clean. A cheap check provides a fast path for those, so the replacements
only run on the rest.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_LONG_DASH_PATTERN = "[\N{EN DASH}\N{EM DASH}]"

_NAN_SPELLINGS = ["".join(letters) for letters in product("nN", "aA", "nN")]

_CLEAN_CASE_NO_PATTERN = r"\A0*+([A-Z1-9][A-Z0-9-]*+)\z"
_CLEAN_CODE_PATTERN = r"\A[A-Z0-9-]++\z"
_SAFE_FOLDER_NAME_PATTERN = r"\A[A-Za-z0-9 &-]{1,60}\z"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips ASCII spaces."""
    text = as_column(text)
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check for any non-whitespace character; a case number has a SKU if and only if this is true."""
    return as_column(text).rlike(_NON_WHITESPACE_PATTERN)


def is_missing_cell(trimmed: ColumnOrName) -> Column:
    """Check for null, '' or the 'nan' that spreadsheet exports write into empty cells."""
    return F.coalesce(as_column(trimmed).isin("", *_NAN_SPELLINGS), F.lit(True))


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check for a literal substring, ignoring case; return false for null."""
    return F.coalesce(F.lower(text).contains(substring.lower()), F.lit(False))


def sku_of(case_no: ColumnOrName) -> Column:
    """Normalise a case number to a SKU: ' 00ab 7' becomes 'AB7', '000' becomes '0' and blank becomes null."""
    compact = F.regexp_replace(F.upper(case_no), _WHITESPACE_PATTERN, "")
    hyphenated = F.regexp_replace(compact, _LONG_DASH_PATTERN, "-")
    return F.coalesce(
        empty_to_null(F.regexp_extract(case_no, _CLEAN_CASE_NO_PATTERN, 1)),
        F.when(
            is_not_blank(case_no), F.regexp_replace(hyphenated, r"\A0+(?=[A-Z0-9])", "")
        ),
    )


def is_clean_code(code: Column) -> Column:
    """Check whether a code is already clean: only uppercase letters, digits and single hyphens."""
    return code.rlike(_CLEAN_CODE_PATTERN) & ~code.contains("--")


def normalise_code(code: ColumnOrName) -> Column:
    """Uppercase a shipment code, remove whitespace and collapse repeated hyphens; blank becomes null."""
    code = as_column(code)
    compact = F.regexp_replace(
        F.upper(code), f"{_WHITESPACE_PATTERN}|-(?={_WHITESPACE_PATTERN}*+-)", ""
    )
    return F.when(is_clean_code(code), code).when(is_not_blank(code), compact)


def normalise_header(header: ColumnOrName) -> Column:
    """Trim and lowercase a sheet header, replacing each run of inner whitespace with '_'."""
    return F.regexp_replace(F.lower(trim(header)), f"{_WHITESPACE_PATTERN}+", "_")


def sanitize_folder_name(name: ColumnOrName) -> Column:
    """Return the name unchanged if it is filesystem-safe, otherwise a slug with a hash suffix."""
    name = as_column(name)
    slug = F.regexp_replace(F.substring(name, 1, 60), r"\W", "_")
    return F.when(name.rlike(_SAFE_FOLDER_NAME_PATTERN), name).otherwise(
        F.concat_ws("~", slug, F.hex(F.xxhash64(name)))
    )


def map_lookup(
    key: ColumnOrName, mapping: Mapping, value_type: str = "string"
) -> Column:
    """Look up `key` in a small mapping inlined into the query plan; unknown keys return null."""
    key = as_column(key)
    result = F.when(F.lit(False), None)
    for map_key, value in mapping.items():
        result = result.when(key == map_key, value)
    return result.cast(value_type)
