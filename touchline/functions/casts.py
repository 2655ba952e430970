"""Typing of raw text columns.

Raw tables hold text only. Staging types them in one of two ways:

* **hard**: the text is cast as is, so ``''`` or malformed text fails the job
  (under ANSI mode, which :mod:`touchline.session` enables);
* **soft**: ``''`` becomes NULL first; other malformed text still fails.

Neither is ``try_cast``: bad data must stop the build, not turn into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

#: Unconstrained numeric of the source; nine fraction digits keep values like 25.7 exact.
DECIMAL = DecimalType(38, 9)


def _as(value: str, to: DataType | str, alias: str) -> str:
    return f"cast({value} as {to if isinstance(to, str) else to.simpleString()}) as `{alias}`"


def hard(name: str, to: DataType | str, alias: str | None = None) -> str:
    """SQL that casts text column ``name`` as is; ``''`` or bad text is an error."""
    return _as(f"`{name}`", to, alias or name)


def soft(name: str, to: DataType | str, alias: str | None = None) -> str:
    """SQL that casts text column ``name`` with ``''`` read as NULL; other bad text is an error."""
    return _as(f"nullif(`{name}`, '')", to, alias or name)


def text(name: str, alias: str | None = None) -> str:
    """SQL that copies a text column unchanged, optionally renamed."""
    return f"`{name}` as `{alias or name}`"


def blank_to_null(column: Column) -> Column:
    """``''`` as NULL, other values unchanged."""
    return F.nullif(column, F.lit(""))
