"""Column expressions used by the mapping specs and rules.

Every function returns a native Spark ``Column`` so it runs inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes from text extracts in practice:
# space, tab, newline, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, dtype: str) -> Column:
    """Cast that gives NULL instead of failing on values that do not convert."""
    return _c(c).try_cast(dtype)


def strip_ws(c: Column | str) -> Column:
    """Remove outer whitespace (spaces, tabs, newlines), unlike ``trim``."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str, default: Column | str | None = None) -> Column:
    """Empty text becomes NULL, then an optional default fills NULLs."""
    out = F.nullif(_c(c), F.lit(""))
    if default is not None:
        out = F.coalesce(out, F.lit(default) if isinstance(default, str) else default)
    return out


def clean_text(c: Column | str) -> Column:
    """Stripped text; empty after stripping gives NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after stripping outer whitespace. Never NULL itself."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def is_present(c: Column | str, text: bool = True) -> Column:
    """Non-NULL and, for text, non-empty after stripping whitespace."""
    if text:
        return ~is_blank(c)
    return _c(c).isNotNull()


def id_to_text(c: Column | str, pad: int | None = None) -> Column:
    """Number to plain digits: no '.0', truncated toward zero.

    Goes through ``decimal(38,10)`` and ``bigint`` so 11-digit ids never pass
    through a double. Empty text or an unparseable value gives NULL. Padding
    is opt-in and never truncates a longer value.
    """
    as_text = F.nullif(strip_ws(_c(c).cast("string")), F.lit(""))
    digits = try_cast(try_cast(as_text, "decimal(38,10)"), "bigint").cast("string")
    if pad:
        digits = F.when(F.length(digits) >= pad, digits).otherwise(F.lpad(digits, pad, "0"))
    return digits


def digits_only(c: Column | str) -> Column:
    """Text with every space removed (a normalised business key)."""
    return F.regexp_replace(_c(c).cast("string"), " ", "")


def normalize_key(c: Column | str, zero_is_null: bool = False) -> Column:
    """Key as text with spaces removed; optionally 0 is treated as NULL."""
    out = F.nullif(digits_only(c), F.lit(""))
    if zero_is_null:
        out = F.nullif(out, F.lit("0"))
    return out


def scrub_nonfinite(c: Column | str) -> Column:
    """NaN and both infinities become NULL."""
    col = _c(c)
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)


def iso_date(c: Column | str) -> Column:
    """Date, timestamp or text to ``yyyy-MM-dd``; unparseable gives NULL."""
    col = _c(c)
    return F.date_format(F.try_to_timestamp(col.cast("string")), "yyyy-MM-dd")


def to_measure(c: Column | str, kind: str) -> Column:
    """Days to a truncated integer, money to an exact decimal; NULL kept."""
    if kind == "days":
        return try_cast(try_cast(_c(c).cast("string"), "decimal(38,10)"), "bigint")
    if kind == "money":
        return try_cast(_c(c), "decimal(18,2)")
    raise ValueError(f"unknown measure kind {kind!r}")


def yn_to_bool(c: Column | str) -> Column:
    """Exactly 'Y' is true, exactly 'N' is false, anything else NULL."""
    col = _c(c)
    return F.when(col == "Y", F.lit(True)).when(col == "N", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def code_to_flag(c: Column | str) -> Column:
    """False for NULL or a trimmed '0', otherwise true; never NULL."""
    return F.coalesce(F.trim(_c(c)) != F.lit("0"), F.lit(False))


def differs_flag(a: Column | str, b: Column | str) -> Column:
    """True only when both values are present and differ."""
    return F.coalesce(_c(a) != _c(b), F.lit(False))


def recode(c: Column | str, mapping: dict, passthrough: bool = False) -> Column:
    """Fixed value map; unmapped values give NULL unless passed through."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), _c(c))
    return F.coalesce(mapped, _c(c)) if passthrough else mapped


def street_line(a: Column | str, b: Column | str, require_first: bool = False, strip: bool = True) -> Column:
    """Two street lines joined by one space; empty gives NULL.

    With ``require_first`` the result is NULL whenever the first line is NULL
    (contacts); otherwise a lone second line is kept (accounts).
    """
    joined = F.concat_ws(" ", _c(a), _c(b))
    joined = strip_ws(joined) if strip else F.trim(joined)
    out = F.nullif(joined, F.lit(""))
    if require_first:
        out = F.when(_c(a).isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", _c(a), _c(b)))
    return out


def full_address(street: Column | str, parts: list[Column | str]) -> Column:
    """Street line then each present part after ', '.

    A missing street leaves a leading ', '; all parts missing gives ''.
    """
    pieces = [F.coalesce(_c(street), F.lit(""))]
    for p in parts:
        pieces.append(F.when(_c(p).isNotNull(), F.concat(F.lit(", "), _c(p))).otherwise(F.lit("")))
    return F.concat(*pieces)


def display_name(first: Column | str, last: Column | str, sep: str = " ") -> Column:
    """NULL-tolerant join of two names, trimmed."""
    return F.trim(F.concat_ws(sep, _c(first), _c(last)))


def split_name(c: Column | str, fallback: str | None = None) -> tuple[Column, Column]:
    """Split at the first space: (first, rest). One word gives the fallback."""
    col = _c(c)
    parts = F.split(col, " ", 2)
    first = F.get(parts, 0)
    rest = F.get(parts, 1)
    if fallback is not None:
        rest = F.coalesce(rest, F.when(col.isNotNull(), F.lit(fallback)))
    return first, rest


def make_username(name: Column | str, domain: str, marker: str = " - o", suffix: Column | str | None = None) -> Column:
    """Lower-case, drop the marker, spaces to dots, then suffix and domain."""
    base = F.replace(F.replace(F.lower(_c(name)), F.lit(marker), F.lit("")), F.lit(" "), F.lit("."))
    if suffix is None:
        return F.concat(base, F.lit(domain))
    return F.concat(base, _c(suffix).cast("string") if not isinstance(suffix, str) else F.lit(suffix), F.lit(domain))


def make_alias(code: Column | str, hashed: bool = False, width: int = 8) -> Column:
    """First ``width`` characters; for long codes optionally 4 chars + 4 hash digits.

    The hash digits come from ``md5`` so that they are stable across runs.
    """
    col = _c(code)
    if not hashed:
        return F.substring(col, 1, width)
    digits = F.lpad((F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint") % 10000).cast("string"), 4, "0")
    return F.when(F.length(col) <= width, col).otherwise(F.concat(F.substring(col, 1, 4), digits))


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Child key as ``parent_child``; any NULL part gives NULL."""
    items = []
    for i, c in enumerate(cols):
        if i:
            items.append(F.lit(sep))
        items.append(_c(c).cast("string"))
    return F.concat(*items)


def period_year(c: Column | str) -> Column:
    return F.floor(_c(c) / 100).cast("int")


def period_month(c: Column | str) -> Column:
    return (_c(c) % 100).cast("int")


def classify_keywords(c: Column | str, rules: list[tuple[str, list[str]]], negative: dict[str, list[str]] | None = None, default: str | None = None) -> Column:
    """First matching keyword rule on lower-cased text.

    ``negative`` maps a label to words that, when present, decide that label
    before any positive rule is tried.
    """
    text = F.lower(_c(c))
    expr = None
    ordered = [(label, words) for label, words in (negative or {}).items()] + list(rules)
    for label, words in ordered:
        cond = None
        for w in words:
            hit = text.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def spell_status(end: Column | str) -> Column:
    return F.when(_c(end).isNull(), F.lit("Active")).otherwise(F.lit("Ended"))


def percent(n: Column | str, d: Column | str, scale: int = 2, on_zero: float | None = None) -> Column:
    """Rounded percentage; a zero or NULL divisor gives NULL (or ``on_zero``)."""
    out = F.round(F.try_divide(_c(n).cast("double") * 100.0, _c(d).cast("double")), scale)
    if on_zero is not None:
        out = F.coalesce(out, F.lit(float(on_zero)))
    return out


def type_label(dtype: Column | str, length: Column | str, precision: Column | str, scale: Column | str) -> Column:
    """Render a catalog row as ``NUMBER(p,s)``, ``VARCHAR2(n)`` or the bare type."""
    t = F.upper(_c(dtype))
    return (
        F.when(_c(precision).isNotNull() & _c(scale).isNotNull(),
               F.format_string("%s(%d,%d)", t, _c(precision), _c(scale)))
        .when(_c(precision).isNotNull(), F.format_string("%s(%d)", t, _c(precision)))
        .when(_c(length).isNotNull(), F.format_string("%s(%d)", t, _c(length)))
        .otherwise(t)
    )


def sparse_json(*cols: Column | str) -> Column:
    """Row as a JSON object without its NULL fields."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), {"ignoreNullFields": "true"})


def as_int_text(c: Column | str) -> Column:
    """Code text read as an integer ('04' and '4' agree); non-numeric gives NULL."""
    return try_cast(F.trim(_c(c)), "bigint")


def is_digits(c: Column | str) -> Column:
    """One or more decimal digits after stripping outer whitespace."""
    return F.coalesce(strip_ws(c).rlike(r"^[0-9]+$"), F.lit(False))
