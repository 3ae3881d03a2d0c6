"""String formatting, cleaning and labelling expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    concat,
    create_map,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_replace,
    transform,
    translate,
    try_element_at,
    when,
)

from pricewarden.functions.numeric import (
    ColumnOrName,
    finite_or_null,
    bind_once,
    round_to_scaled_units,
    null_to_zero,
)

# The characters with Unicode's White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Integers too large for a bigint are stored as 18-digit limbs; 18 limbs can hold any double.
_LIMB_DIGITS, _LIMBS = 18, 18
_LIMB_BASE = 10**_LIMB_DIGITS


def format_fixed(value: ColumnOrName, decimals: Column | int) -> Column:
    """Format a double like C's ``%.nf``, rounding its exact binary value half to even.

    Null and non-finite values are formatted as 'nan'. ``format_string`` would round the shortest
    decimal representation half up and format 2.675 as 2.68.
    """

    def format_finite(number: Column) -> Column:
        magnitude = F.abs(number)
        scale = lit(10**decimals).cast("long")
        # Read the sign from the string form, because comparisons cannot detect negative zero.
        sign = when(number.cast("string").startswith("-"), "-").otherwise("")

        def format_parts(scaled_fraction: Column) -> Column:
            with_carry = magnitude.cast("long") + (scaled_fraction == scale).cast(
                "long"
            )
            integer_part = when(
                magnitude < _LIMB_BASE, with_carry.cast("string")
            ).otherwise(_format_large_double(magnitude))
            fractional_part = lpad(
                (scaled_fraction % scale).cast("string"), decimals, "0"
            )
            return concat(sign, integer_part, lit("."), fractional_part)

        return bind_once(
            round_to_scaled_units(magnitude % 1, decimals).cast("long"), format_parts
        )

    return coalesce(bind_once(finite_or_null(value), format_finite), lit("nan"))


def _format_large_double(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double >= 10^18 by repeatedly doubling its mantissa."""

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return 2 * limb % _LIMB_BASE + null_to_zero(
                (2 * get(limbs, index + 1) >= _LIMB_BASE).cast("long")
            )

        return transform(limbs, double_with_carry)

    exponent = (floor(log2(magnitude)) - 53).cast("int")
    mantissa = (magnitude / F.pow(lit(2.0), exponent)).cast("long")
    initial = array_append(array_repeat(lit(0).cast("long"), _LIMBS - 1), mantissa)
    limbs = aggregate(array_repeat(lit(0), exponent), initial, double_limbs)
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0"))
    return ltrim(array_join(padded, ""), lit("0"))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def to_ascii(text: ColumnOrName) -> Column:
    """Replace every non-ASCII code point with a question mark."""
    return regexp_replace(text, r"[^\x00-\x7F]", "?")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, float | str]) -> Column:
    """Look up the key in the mapping by exact match; null if it is not found."""
    literal_map = create_map(
        *(lit(item) for entry in mapping.items() for item in entry)
    )
    return try_element_at(literal_map, key)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
