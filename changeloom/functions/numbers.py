"""Number formatting for cases where Spark's casts lose precision or add spurious digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeloom.functions.columns import let

_NUMBER_PATTERN = r"\A-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"

# Before version 19, Java formats some doubles in scientific notation with 16 or more digits even
# when fewer would round-trip, such as 2.0E23 as 1.9999999999999998E23.
_LONG_MANTISSA_PATTERN = r"[0-9]{15}E"


def format_wide_decimal(number: Column, precision: int, scale: int) -> Column:
    """Format a numeric string in plain notation, rounded half up to ``scale`` decimal places.

    Uses string operations to support precisions above Spark's limit of 38. Returns null if the
    input is not a number or needs more than ``precision`` digits.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("int"), F.lit(0)).cast("long") - F.length(
        fraction
    )
    parts = F.struct(
        digits.alias("digits"), (F.length(digits) + shift + scale).alias("kept")
    )

    def round_to_unscaled(parsed: Column) -> Column:
        num_digits = F.least(
            F.greatest(parsed.kept, F.lit(0)), F.lit(precision + 1)
        ).cast("int")
        truncated = F.concat(F.lit("0"), F.rpad(parsed.digits, num_digits, "0"))
        should_round_up = (parsed.kept >= 0) & (
            F.substring(parsed.digits, num_digits + 1, 1) >= "5"
        )
        return F.ltrim(
            F.when(should_round_up, let(truncated, _increment_digits)).otherwise(
                truncated
            ),
            F.lit("0"),
        )

    def format_unscaled(unscaled: Column) -> Column:
        padded = F.lpad(unscaled, F.greatest(F.length(unscaled), F.lit(scale + 1)), "0")
        text = (
            F.regexp_replace(padded, rf"(?=[0-9]{{{scale}}}\z)", ".")
            if scale
            else padded
        )
        sign = F.when(number.startswith("-") & (unscaled != ""), "-").otherwise("")
        return F.when(F.length(unscaled) <= precision, F.concat(sign, text))

    return F.when(
        number.rlike(_NUMBER_PATTERN),
        let(let(parts, round_to_unscaled), format_unscaled),
    )


def _increment_digits(digits: Column) -> Column:
    """Add one to a digit string, which must have a leading zero to absorb any carry."""
    prefix = F.rtrim(digits, F.lit("9"))
    incremented_digit = F.translate(
        F.substring(prefix, -1, 1), "012345678", "123456789"
    )
    return F.rpad(
        F.concat(F.left(prefix, F.length(prefix) - 1), incremented_digit),
        F.length(digits),
        "0",
    )


def format_shortest_doubles(array_text: Column) -> Column:
    """Rewrite each double in a JSON array using its shortest round-trip representation."""

    def shorten_token(token: Column) -> Column:
        number = token.try_cast("double")
        candidates = F.array(
            *[F.format_string(f"%.{places}E", number) for places in (14, 15, 16)]
        )
        shortest = F.get(
            F.filter(candidates, lambda text: text.try_cast("double") == number), 0
        )
        normalized = F.regexp_replace(
            shortest, r"(?<=[0-9])0*E\+?(-?)0*(?=[0-9])", "E$1"
        )
        return F.coalesce(
            F.when(token.rlike(_LONG_MANTISSA_PATTERN), normalized), token
        )

    tokens = F.split(array_text, r"(?<=[\[\],])|(?=[\[\],])")
    rewritten = F.array_join(F.transform(tokens, shorten_token), "")
    return F.when(array_text.rlike(_LONG_MANTISSA_PATTERN), rewritten).otherwise(
        array_text
    )
