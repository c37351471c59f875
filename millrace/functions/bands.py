"""Band, category and flag rules of the warehouse and feature models.

Every chain is first match wins; the comment on each function gives the value for null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical display orders of the banded columns, lowest band first.
PRICE_TIERS = ["budget", "mid-range", "premium", "luxury"]
STOCK_STATUSES = ["out_of_stock", "low_stock", "normal_stock", "high_stock"]
TEMPERATURE_CATEGORIES = ["freezing", "cold", "comfortable", "warm", "hot"]
HUMIDITY_CATEGORIES = ["dry", "comfortable", "humid", "very_humid"]
AGE_CATEGORIES = ["new", "established", "aging"]
RISK_TIERS = ["low_risk", "medium_risk", "high_risk", "aging_risk"]
# The four known equipment types.
EQUIPMENT_TYPES = ["Centrifugal Pump", "Air Compressor", "Electric Motor", "HVAC System"]
# Severity label -> weight; anything else (or null) weighs 1.
SEVERITY_WEIGHTS = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}


def price_tier(price: Column) -> Column:
    """<50 budget, <200 mid-range, <500 premium, else luxury (null -> luxury)."""
    return (F.when(price < 50, "budget").when(price < 200, "mid-range")
            .when(price < 500, "premium").otherwise("luxury"))


def price_range(price: Column) -> Column:
    """Inventory price ranges: <20, <60, else premium (null -> premium)."""
    return (F.when(price < 20, "Budget (<$20)").when(price < 60, "Mid-range ($20-60)")
            .otherwise("Premium (>$60)"))


def stock_status(qty: Column) -> Column:
    """=0 out, <10 low, <50 normal, else high (null -> high_stock)."""
    return (F.when(qty == 0, "out_of_stock").when(qty < 10, "low_stock")
            .when(qty < 50, "normal_stock").otherwise("high_stock"))


def is_available(qty: Column) -> Column:
    """Stock above zero; false for null."""
    return F.coalesce(qty > 0, F.lit(False))


def temperature_category(t: Column) -> Column:
    """<0 freezing, <15 cold, <25 comfortable, <35 warm, else hot (null -> hot)."""
    return (F.when(t < 0, "freezing").when(t < 15, "cold").when(t < 25, "comfortable")
            .when(t < 35, "warm").otherwise("hot"))


def humidity_category(h: Column) -> Column:
    """<30 dry, <60 comfortable, <80 humid, else very_humid (null -> very_humid)."""
    return (F.when(h < 30, "dry").when(h < 60, "comfortable").when(h < 80, "humid")
            .otherwise("very_humid"))


def has_missing_data(t: Column, h: Column, p: Column) -> Column:
    return t.isNull() | h.isNull() | p.isNull()


def is_anomaly(t: Column, h: Column, p: Column) -> Column:
    """Any measure outside its physical band; a null measure is not tested."""
    return (F.coalesce((t < -50) | (t > 60), F.lit(False))
            | F.coalesce((h < 0) | (h > 100), F.lit(False))
            | F.coalesce((p < 900) | (p > 1100), F.lit(False)))


def age_category(age_days: Column) -> Column:
    """<365 new, <1095 established, else aging."""
    return F.when(age_days < 365, "new").when(age_days < 1095, "established").otherwise("aging")


def severity_weight(severity: Column) -> Column:
    """Exact, case-sensitive label weight; anything else or null weighs 1."""
    expr = F.when(F.lit(False), F.lit(None))
    for label, weight in SEVERITY_WEIGHTS.items():
        expr = expr.when(severity == label, F.lit(weight))
    return expr.otherwise(F.lit(1)).cast("int")


def risk_tier(failures_90d: Column, age_days: Column) -> Column:
    """>=2 failures high, 1 medium; else older than 1095 days aging; else low."""
    f = F.coalesce(failures_90d, F.lit(0))
    return (F.when(f >= 2, "high_risk").when(f == 1, "medium_risk")
            .when(age_days > 1095, "aging_risk").otherwise("low_risk"))


def order_of(values: list[str], col: Column) -> Column:
    """Position of ``col`` in ``values`` (for sorting by a band's natural order)."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)
