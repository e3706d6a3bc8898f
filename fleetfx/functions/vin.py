"""VIN checks as column expressions.

A well-formed VIN is 17 characters from 0-9 and A-Z without I, O and Q.  Its
ninth character is a check digit computed from the other sixteen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED = r"^[0-9A-HJ-NPR-Z]{17}\z"

# Transliteration of VIN letters to digits for the check-digit sum
# (I, O and Q never occur in a VIN).
VIN_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_LETTER_VALUES = "12345678123457923456789"

# Weight of each of the 17 positions; position 9, the check digit, weighs 0.
VIN_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]


def is_well_formed(vin: Column) -> Column:
    return F.coalesce(vin.rlike(WELL_FORMED), F.lit(False))


def expected_check_digit(vin: Column) -> Column:
    """The check character a well-formed VIN should carry: ``0``-``9`` or ``X`` for 10.

    Letters become digits by transliteration; the weighted sum is one
    ``aggregate`` over the 17 positions, a compact expression that compiles
    quickly.  Characters that are not digits after transliteration count as
    null, so the expression never fails on a malformed VIN.
    """
    digits = F.split(F.translate(vin, VIN_LETTERS, VIN_LETTER_VALUES), "")
    weights = F.array(*[F.lit(w) for w in VIN_WEIGHTS])
    products = F.zip_with(digits, weights, lambda d, w: d.try_cast("int") * w)
    total = F.aggregate(products, F.lit(0), lambda acc, x: acc + x)
    rem = total % F.lit(11)
    return F.when(rem == 10, F.lit("X")).otherwise(rem.cast("string"))


def vin_class(vin: Column) -> Column:
    """First defect of a VIN, in a fixed order, or ``ok``."""
    return (
        F.when(vin.isNull(), F.lit("null"))
        .when(vin.rlike(r"(?U)\s"), F.lit("whitespace"))
        .when(F.char_length(vin) != 17, F.lit("bad_length"))
        .when(vin.rlike("[a-z]"), F.lit("lower_case"))
        .when(vin.rlike("[^A-Z0-9]|[IOQ]"), F.lit("bad_char"))
        .when(vin.rlike(r"^(.)\1{16}$"), F.lit("placeholder"))
        .otherwise(F.lit("ok"))
    )


_LOWER = "abcdefghijklmnopqrstuvwxyz"


def canonical_vin(vin: Column) -> Column:
    """VIN with surrounding white space removed and ASCII letters upper-cased."""
    trimmed = F.regexp_replace(vin, r"(?U)^\s+|\s+\z", "")
    return F.translate(trimmed, _LOWER, _LOWER.upper())
