"""ICD-9 code grouping as column expressions (codes stay strings, zeros kept)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _prefix(code: Column, n: Column | int) -> Column:
    return F.substring(code, 1, n) if isinstance(n, int) else code.substr(F.lit(1), n)


def diagnosis_short(code: Column) -> Column:
    """Group of a diagnosis code: 4 characters for V and E codes, else 3."""
    return F.when(code.startswith("V") | code.startswith("E"), _prefix(code, 4)).otherwise(_prefix(code, 3))


def diagnosis_long(code: Column) -> Column:
    """Finer group of a diagnosis code: 5 characters for V and E codes, else 4."""
    return F.when(code.startswith("V") | code.startswith("E"), _prefix(code, 5)).otherwise(_prefix(code, 4))


def procedure_short(code: Column) -> Column:
    """Group of a procedure code: its first 3 characters."""
    return _prefix(code, 3)


def procedure_long(code: Column) -> Column:
    """Finer group of a procedure code: its first 4 characters."""
    return _prefix(code, 4)


def short_code(code: Column, kind: str) -> Column:
    return diagnosis_short(code) if kind == "diagnosis" else procedure_short(code)


def long_code(code: Column, kind: str) -> Column:
    return diagnosis_long(code) if kind == "diagnosis" else procedure_long(code)


def is_three_digit(code: Column) -> Column:
    """An optional V or E followed by exactly three digits."""
    return code.rlike("^[VE]?[0-9]{3}$")
