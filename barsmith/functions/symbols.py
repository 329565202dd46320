"""Symbol-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tradable name is ASCII letters and digits only; \z so a final newline fails.
ASCII_ALNUM = r"\A[A-Za-z0-9]+\z"


def is_ascii_alnum(c: Column) -> Column:
    return F.coalesce(c.rlike(ASCII_ALNUM), F.lit(False))


def is_usdt_perpetual(quote_asset: Column, status: Column, contract_type: Column, symbol: Column) -> Column:
    """A listing the service trades: USDT quote, TRADING, PERPETUAL, plain name."""
    return F.coalesce(
        (quote_asset == "USDT")
        & (status == "TRADING")
        & (contract_type == "PERPETUAL")
        & is_ascii_alnum(symbol),
        F.lit(False),
    )


def clean_name(c: Column) -> Column:
    """Trimmed and upper-cased; blanks become null."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)
