"""Column expressions shared by the attribution operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small constant added to denominators by the attribution formulas.
EPS = 0.000001


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(num, den)


def change_rate(current: Column, history: Column) -> Column:
    """Relative change of ``current`` against ``history``: a/(b+1e-6) - 1."""
    return safe_div(current, history + F.lit(EPS)) - F.lit(1.0)


def direction(x: Column) -> Column:
    """'up' / 'down' / 'flat' with a dead band of 1e-6."""
    return (
        F.when(x > F.lit(EPS), F.lit("up"))
        .when(x < F.lit(-EPS), F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def js_term(p: Column, q: Column) -> Column:
    """Jensen-Shannon style divergence term of share p against share q.

    50 * (p*log10(2p/(p+q)) + q*log10(2q/(p+q))), where a share of exactly 0 is
    first replaced by 1e-6.
    """
    pp = F.when(p == 0, F.lit(EPS)).otherwise(p)
    qq = F.when(q == 0, F.lit(EPS)).otherwise(q)
    s = pp + qq
    return F.lit(50.0) * (
        pp * F.log10(F.lit(2.0) * pp / s) + qq * F.log10(F.lit(2.0) * qq / s)
    )


def trunc_to(x: Column, scale: float, divide_by: float) -> Column:
    """Truncate ``x * scale`` toward zero, then divide by ``divide_by``.

    Doubles of 9e15 and more have no fraction and may not fit a long, so they stay as they are.
    """
    scaled = x * F.lit(scale)
    return F.when(F.abs(scaled) < 9e15, scaled.cast("long").cast("double")).otherwise(scaled) / F.lit(divide_by)


def trunc4(x: Column) -> Column:
    """x truncated toward zero at 4 decimals."""
    return trunc_to(x, 10000.0, 10000.0)


def pct2(x: Column) -> Column:
    """A fraction as percent, truncated toward zero at 2 decimals."""
    return trunc_to(x, 10000.0, 100.0)


def round9(x: Column) -> Column:
    """Sums of products are rounded to 9 decimals before any gate or truncation,
    so the outcome does not depend on the order in which Spark adds them."""
    return F.round(x, 9)


def money_text(x: Column) -> Column:
    """Decimal money as text with its two decimals; null becomes 'None'."""
    return F.coalesce(x.cast("decimal(18,2)").cast("string"), F.lit("None"))


def number_text(x: Column) -> Column:
    """A double as short decimal text: '12.34', '-0.5', '3.0', '0.0001'.

    Used for the all-text export, where Java's default '1.0E-4' notation would
    be surprising.  Values carry at most 4 decimals (they are truncated first).
    """
    fixed = F.format_string("%.4f", x)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.regexp_replace(trimmed, r"\.$", ".0")
    )


def path_parent(key: Column) -> Column:
    """Key (or dims) without its last element; the empty array for length 1."""
    return F.slice(key, 1, F.greatest(F.size(key) - 1, F.lit(0)))


def _detail_fields(detail: Column):
    """``attended`` and ``lessons`` of a JSON object, null unless they are integers."""
    # A parser stops after the first value; only text that is one value in full can also stand in a list and in an object.
    listed = F.try_parse_json(F.concat(F.lit("["), detail, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"detail":'), detail, F.lit("}")))

    def field(name: str) -> Column:
        value = F.try_variant_get(named, f"$.detail.{name}", "variant")
        return F.when(listed.isNotNull() & (F.schema_of_variant(value) == "BIGINT"), F.try_variant_get(value, "$", "bigint"))

    return field("attended"), field("lessons")


def readable_detail(detail: Column) -> Column:
    """True when the learning-detail text is a JSON object with integer
    ``attended`` and ``lessons`` fields; false for null or malformed text."""
    att, les = _detail_fields(detail)
    return att.isNotNull() & les.isNotNull()


def attended_lessons(detail: Column) -> Column:
    """Lessons attended, null where the learning detail is unreadable."""
    return F.when(readable_detail(detail), _detail_fields(detail)[0])


def completed_lessons(detail: Column) -> Column:
    """True when the learning detail is readable with lessons > 0 and
    attended >= lessons."""
    att, les = _detail_fields(detail)
    done = (les > 0) & (att >= les)
    return F.when(readable_detail(detail), done).otherwise(F.lit(False))
