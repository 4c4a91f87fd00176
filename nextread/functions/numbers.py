"""Python-compatible formatting of doubles. Book texts, and so all stored vectors, depend on the exact output."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_double(col_name: str) -> Column:
    """Return the shortest round-trip string: ``12500000.0`` and ``1.5e-05``, not ``1.25E7`` and ``1.5E-5``."""
    value = f"double(`{col_name}`)"
    magnitude = f"abs({value})"
    sign = f"if({value} < 0, '-', '')"
    return F.expr(
        f"""
        CASE WHEN {magnitude} = 0 OR {magnitude} >= 1e-3 AND {magnitude} < 1e7 THEN string({value})
             WHEN {magnitude} >= 1e-4 AND {magnitude} < 1e16
                 THEN regexp_replace(try_cast(string({value}) AS DECIMAL(38, 21)), '(?<=[0-9])0+$', '')
             WHEN isnan({value}) THEN 'nan'
             WHEN {magnitude} = double('inf') THEN {sign} || 'inf'
             WHEN {value} IS NOT NULL THEN {sign} || {_scientific_notation_sql(magnitude)} END"""
    )


def _scientific_notation_sql(magnitude: str) -> str:
    """Build SQL for the shortest scientific notation that round-trips, using 1 to 17 significant digits.

    At each precision, try the nearest decimal and then the next higher one, which may round-trip at a power of two.
    """
    digits, exponent = _digits_and_exponent_sql(magnitude)
    unit = "bigint(pow(10, 17 - attempt div 2))"
    rounded = f"(bigint(rpad({digits}, 18, '0')) + {unit} div (2 - attempt % 2)) div {unit} * {unit}"
    candidates = f"transform(sequence(0, 33), attempt -> struct({rounded} AS digits, {exponent} - 17 AS exponent))"
    matches = f"filter({candidates}, tried -> try_cast(concat(tried.digits, 'e', tried.exponent) AS DOUBLE) = {magnitude})"
    mantissa = "regexp_replace(regexp_replace(fit.digits, '^.', '$0.'), '[.]?0*$', '')"
    return f"transform({matches}, fit -> printf('%se%+03d', {mantissa}, fit.exponent + length(fit.digits) - 1))[0]"


def _digits_and_exponent_sql(magnitude: str) -> tuple[str, str]:
    """Build SQL for the decimal digits and exponent of a double.

    Java 17 formats the last digits of some large integers incorrectly, so those use decimal multiplication.
    """
    scale = f"pow(2, greatest(floor(log2({magnitude})) - 60, 0))"
    exact_digits = (
        f"string(CAST(bigint({magnitude} / {scale}) AS DECIMAL(19)) * bigint({scale}))"
    )
    formatted = f"printf('%.17e', {magnitude})"
    is_large = f"{magnitude} >= 1e16 AND {magnitude} < 1e36"
    return (
        f"if({is_large}, {exact_digits}, replace({formatted}, '.'))",
        f"if({is_large}, length({exact_digits}) - 1, int(substring_index({formatted}, 'e', -1)))",
    )
