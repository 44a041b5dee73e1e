"""Scalar column expressions: names, payer codes, dates and money."""

from claimbook.functions.expressions import (
    ALL,
    ALL_CARRIERS,
    ALL_PLANS,
    PATIENT_LINE,
    PATIENT_PAID,
    PATIENT_RESPONSIBLE,
    ZERO_CHARGE,
    age_in_days,
    as_of_date,
    creator_name,
    display_name,
    money,
    money_sum,
    month_start,
    on_charge_line,
    ratio,
    responsible_party_type,
)

__all__ = [
    "ALL",
    "ALL_CARRIERS",
    "ALL_PLANS",
    "PATIENT_LINE",
    "PATIENT_PAID",
    "PATIENT_RESPONSIBLE",
    "ZERO_CHARGE",
    "age_in_days",
    "as_of_date",
    "creator_name",
    "display_name",
    "money",
    "money_sum",
    "month_start",
    "on_charge_line",
    "ratio",
    "responsible_party_type",
]
