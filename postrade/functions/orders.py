"""Column expressions for reading orders and trades the way the fill step does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults applied to missing order fields, and the desk that books trades
# arriving without one.
DEFAULT_ORDER_TYPE = "MKT"
DEFAULT_SIDE = "BUY"
DEFAULT_DESK = "US_AGENCY"

# Commission schedule: a per-share rate with a minimum per trade.
COMMISSION_RATE = 0.0025
COMMISSION_MINIMUM = 1.0


def norm_order_type(c: Column | str = "order_type") -> Column:
    """Upper-cased order type, null read as a market order; blanks are kept."""
    return F.upper(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(DEFAULT_ORDER_TYPE)))


def norm_side(c: Column | str = "side") -> Column:
    """Upper-cased side, null read as a buy; blanks are kept."""
    return F.upper(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(DEFAULT_SIDE)))


def norm_qty(c: Column | str = "qty") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("bigint"))


def desk_or_default(c: Column | str = "desk_id") -> Column:
    """The booking desk, with trades lacking a desk booked to the default desk."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(DEFAULT_DESK))


def commission(
    qty: Column | str = "qty_exec",
    rate: float = COMMISSION_RATE,
    minimum: float = COMMISSION_MINIMUM,
) -> Column:
    """max(rate × qty, minimum); zero and negative quantities pay the minimum."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.greatest(q * F.lit(float(rate)), F.lit(float(minimum)))


def is_buy(side: Column | str = "side") -> Column:
    """The ledger's buy test: the exact text 'BUY'; anything else books as a sell."""
    s = F.col(side) if isinstance(side, str) else side
    return F.coalesce(s == F.lit("BUY"), F.lit(False))


def cash_flow(
    side: Column | str = "side",
    px: Column | str = "px_exec",
    qty: Column | str = "qty_exec",
    fee: Column | str = "fee",
) -> Column:
    """Cash effect of a trade: buys pay px × qty, any other side receives it; fees always paid."""
    p = F.col(px) if isinstance(px, str) else px
    q = F.col(qty) if isinstance(qty, str) else qty
    f = F.col(fee) if isinstance(fee, str) else fee
    notional = p * q
    return F.when(is_buy(side), -notional - f).otherwise(notional - f)


def signed_qty(side: Column | str = "side", qty: Column | str = "qty_exec") -> Column:
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(is_buy(side), q).otherwise(-q)


def no_negative_zero(c: Column) -> Column:
    """Adding 0.0 turns -0.0 into 0.0 and leaves every other double unchanged."""
    return c + F.lit(0.0)
