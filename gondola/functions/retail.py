"""Parse and validate retail values: price labels, pack sizes and barcodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from gondola.functions.binding import let
from gondola.functions.text import WHITE_SPACE

# Maps each pack size unit to (base unit, units per base unit).
UNIT_CONVERSIONS = {
    "g": ("kg", 1000),
    "gr": ("kg", 1000),
    "kg": ("kg", 1),
    "ml": ("l", 1000),
    "cc": ("l", 1000),
    "l": ("l", 1),
    "lt": ("l", 1),
    "un": ("un", 1),
}

# An amount in guaraníes, with a dot as the thousands separator and a comma as the decimal separator.
_PRICE_LABEL_PATTERN = (
    r"^(?:[Gg][Ss]\.?|₲)?((?:\d{1,15}|\d{1,3}(?:\.\d{3}){1,4})(?:,\d+)?)\z"
)

# Capture groups: multipack count, amount per item, unit.
_PACK_SIZE_PATTERN = (
    r"(?i)(?<!\d)(?:(?<!\d[.,])(\d+) *x *)?(\d+(?:[.,]\d+)?) *"
    rf"({'|'.join(UNIT_CONVERSIONS)})(?![\p{{L}}\p{{Nd}}])"
)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(column) if isinstance(column, str) else column
    return when(F.abs(value) < float("inf"), value)


def widen_price(price_col: str) -> Column:
    """Cast an integer price to decimal(20,0) so that small multiples stay exact and cannot overflow."""
    return col(price_col).cast("decimal(20,0)")


def parse_price(label: Column | str) -> Column:
    """Parse the amount from a price label such as "Gs. 18.500"; null if the label is not a plain amount."""
    amount = regexp_extract(
        regexp_replace(label, WHITE_SPACE, ""), _PRICE_LABEL_PATTERN, 1
    )
    return translate(amount, ",.", ".").try_cast("double")


def to_base_units(amount: Column, unit: Column) -> tuple[Column, Column]:
    """Convert an amount in ``unit`` to kilograms, litres or pieces, returning (quantity, base unit)."""
    entries = ", ".join(
        f"'{name}', named_struct('base', '{base}', 'per_base', {per_base})"
        for name, (base, per_base) in UNIT_CONVERSIONS.items()
    )
    conversion = expr(f"map({entries})")[lower(unit)]
    return amount / conversion["per_base"], conversion["base"]


def extract_pack_size(title: Column | str) -> Column:
    """Extract the last pack size in a title, such as "6 x 350 ml"; null if there is none."""
    return try_element_at(
        regexp_extract_all(title, lit(_PACK_SIZE_PATTERN), 0), lit(-1)
    )


def parse_pack_size(size_text: Column | str) -> tuple[Column, Column]:
    """Parse the output of ``extract_pack_size`` into (quantity, base unit), e.g. (2.1, "l") for "6 x 350 ml"."""
    pack_count, amount, unit = (
        regexp_extract(size_text, _PACK_SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    pack_count = coalesce(pack_count.try_cast("double"), lit(1.0))
    return to_base_units(
        pack_count * translate(amount, ",", ".").try_cast("double"), unit
    )


def looks_like_barcode(code: Column) -> Column:
    """Return whether a code has exactly 13 digits, and so identifies the same product across shops."""
    return code.rlike(r"^\d{13}\z")


def is_usable_barcode(code: Column) -> Column:
    """Return whether a code is an EAN-13 with a valid check digit, excluding the all-zero placeholder."""

    def is_valid_ean13(number: Column) -> Column:
        # Each quotient is congruent to its last digit modulo 10, so the digits need not be extracted.
        checksum = sum(
            floor(number / 10**position) * (3 if position % 2 else 1)
            for position in range(13)
        )
        return (number > 0) & (checksum % 10 == 0)

    return when(
        looks_like_barcode(code), let(code.try_cast("bigint"), is_valid_ean13)
    ).otherwise(False)
