"""Column expressions shared by the analyses: validity, money, months and ratios."""

from tillroll.functions.lines import (
    amount,
    as_instant,
    as_wall_clock,
    date_of,
    exact_ratio,
    is_cancellation,
    is_valid_sale,
    money,
    month_index,
    month_key,
    rounded_ratio,
    unrounded_money,
)

__all__ = [
    "amount",
    "as_instant",
    "as_wall_clock",
    "date_of",
    "exact_ratio",
    "is_cancellation",
    "is_valid_sale",
    "money",
    "month_index",
    "month_key",
    "rounded_ratio",
    "unrounded_money",
]
