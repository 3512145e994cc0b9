"""Parsing of shipment codes: project, lot, vendor code, number and an optional suffix, separated by hyphens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column
from quaybook.functions.text import empty_to_null, is_clean_code

_NUMBER_WIDTH = 4
_FULL_CODE_PATTERN = r"\A([^-]+-[^-]+-[^-]+-)[0-9]+(-[A-Za-z0-9]+)?\z"
_NUMBER_AND_SUFFIX_PATTERN = r"\A0*([0-9]+)(-[A-Za-z0-9]+)?\z"


def clean_code(code: ColumnOrName) -> Column:
    """Uppercase a code, keeping only letters, digits, '_' and single hyphens; null becomes ''."""
    code = F.coalesce(code, F.lit(""))
    stripped = F.regexp_replace(F.upper(code), r"[^\p{L}\p{N}_-]", "")
    return F.when(is_clean_code(code), code).otherwise(
        F.regexp_replace(stripped, "--+", "-")
    )


def split_code(cleaned_code: ColumnOrName) -> Column:
    """Split a cleaned code on hyphens into an array of non-empty segments."""
    return F.array_remove(F.split(cleaned_code, "-"), "")


def trailing_number(segment: ColumnOrName) -> Column:
    """Extract a segment's trailing digits without leading zeros, or null if there are none."""
    return empty_to_null(F.regexp_extract(segment, r"(?<![0-9])0*([0-9]+)\z", 1))


def expand_shorthand(code: ColumnOrName) -> Column:
    """Expand an invoice code into an array of distinct full codes, starting with the first one listed.

    'A-B-C-0435, 38' expands to 'A-B-C-0435' and 'A-B-C-0038': a bare number inherits the first code's
    prefix, and also its suffix unless it has its own. Other tokens are left unchanged.
    """
    code = as_column(code)
    tokens = F.array_remove(F.split(F.replace(code, F.lit(" ")), ","), "")
    prefix = F.regexp_extract(F.get(tokens, 0), _FULL_CODE_PATTERN, 1)
    first_suffix = F.regexp_extract(F.get(tokens, 0), _FULL_CODE_PATTERN, 2)

    def expand_token(token: Column) -> Column:
        number = F.regexp_extract(token, _NUMBER_AND_SUFFIX_PATTERN, 1)
        suffix = F.coalesce(
            empty_to_null(F.regexp_extract(token, _NUMBER_AND_SUFFIX_PATTERN, 2)),
            first_suffix,
        )
        return F.when(
            (number != "") & (prefix != ""), F.concat(prefix, _zero_pad(number), suffix)
        ).otherwise(token)

    return F.when(
        code.contains(","), F.array_distinct(F.transform(tokens, expand_token))
    ).otherwise(F.array(code))


def is_case_digit_reference(code: ColumnOrName) -> Column:
    """Check whether an invoice references case number digits, such as '4169,24', instead of a shipment code."""
    return as_column(code).rlike(r"\A[0-9, ]+\z")


def quoted_short_codes(code: ColumnOrName) -> Column:
    """Extract the distinct short codes from a numeric invoice code; return null for other codes.

    '4169,24' yields 4169 and 4124: a two-digit token inherits the first two digits of the first code.
    A single digit after a comma is ambiguous and is dropped.
    """
    code = as_column(code)
    tokens = F.split(F.trim(code), " *, *")
    prefix = F.substring(F.get(tokens, 0), 1, 2)

    def expand_token(token: Column, index: Column) -> Column:
        return _zero_pad(
            F.when(index == 0, empty_to_null(token))
            .when(F.length(token) == 2, F.concat(prefix, token))
            .when(F.length(token) > 2, token)
        )

    short_codes = F.array_distinct(F.array_compact(F.transform(tokens, expand_token)))
    return F.when(is_case_digit_reference(code), short_codes)


def short_code_of(sku: ColumnOrName) -> Column:
    """Extract the first four consecutive digits that follow a letter in the SKU, or null if there is no match."""
    return empty_to_null(F.regexp_extract(sku, "[A-Z]([0-9]{4})", 1))


def _zero_pad(number: Column) -> Column:
    """Zero-pad to at least `_NUMBER_WIDTH` digits. A fixed width would make `lpad` truncate longer numbers."""
    return F.lpad(number, F.greatest(F.length(number), F.lit(_NUMBER_WIDTH)), "0")
