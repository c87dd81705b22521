"""Dotted product versions: parsing, numeric form and inclusive bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION_RE = r"^[0-9]+(\.[0-9]+){0,3}$"
PART_NAMES = ("major", "minor", "build", "revision")


def version_parts(text: Column) -> Column:
    """Struct of four integer parts of a version string, missing parts 0; all NULL when unparsable.

    The text is trimmed; one to four dot-separated digit runs parse, anything else does not, nor
    does a part too large for an integer.
    """
    t = F.trim(text)
    parts = F.split(t, r"\.")
    ok = t.rlike(_VERSION_RE)
    fields = []
    for i, name in enumerate(PART_NAMES):
        raw = F.try_element_at(parts, F.lit(i + 1))
        fields.append(F.coalesce(raw.try_cast("int"), F.lit(0)).alias(name))
    struct = F.struct(*fields)
    overflow = None
    for i in range(4):
        raw = F.try_element_at(parts, F.lit(i + 1))
        bad = raw.isNotNull() & raw.try_cast("int").isNull()
        overflow = bad if overflow is None else (overflow | bad)
    null_struct = F.lit(None).cast("struct<major:int,minor:int,build:int,revision:int>")
    return F.when(ok & ~overflow, struct).otherwise(null_struct)


def parse_bound(text: str) -> tuple[int, int, int, int]:
    """A bound such as ``10.50`` padded with zeros to four integers."""
    parts = [int(p) for p in text.strip().split(".")]
    if not 1 <= len(parts) <= 4:
        raise ValueError(f"version bound must have one to four parts: {text!r}")
    padded = parts + [0] * (4 - len(parts))
    return padded[0], padded[1], padded[2], padded[3]


def _as_array(parts: Column) -> Column:
    return F.array(*[parts[n] for n in PART_NAMES])


def version_number(parts: Column) -> Column:
    """``major + minor/100 + build/1e6 + revision/1e8`` as an exact decimal(18,8).

    The sum is formed in integer hundred-millionths and scaled once, so no digit is lost to
    decimal division.
    """
    units = (
        parts["major"].cast("decimal(38,0)") * 100000000
        + parts["minor"].cast("decimal(38,0)") * 1000000
        + parts["build"].cast("decimal(38,0)") * 100
        + parts["revision"].cast("decimal(38,0)")
    )
    return (units.cast("decimal(28,0)") * F.lit("0.00000001").cast("decimal(9,8)")).try_cast("decimal(18,8)")


def skip_reason(parts: Column, minimum: str | None, maximum: str | None) -> Column:
    """NULL when the version lies within the inclusive bounds, else why the server is skipped."""
    arr = _as_array(parts)
    reason = F.when(parts.isNull(), F.lit("unknown version"))
    if minimum is not None:
        lo = F.array(*[F.lit(v) for v in parse_bound(minimum)])
        reason = reason.when(arr < lo, F.lit("below minimum"))
    if maximum is not None:
        hi = F.array(*[F.lit(v) for v in parse_bound(maximum)])
        reason = reason.when(arr > hi, F.lit("above maximum"))
    return reason
