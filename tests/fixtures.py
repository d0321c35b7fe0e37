"""Hand-built edge-case rows for the silver and gold models, and the rows they must give.

All names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

T = dt.datetime

USERS_SCHEMA = "user_id bigint, full_name string, email string, signup_date timestamp_ntz"
ORDERS_SCHEMA = ("order_id bigint, user_id bigint, order_status string, order_amount decimal(18,2), "
                 "created_at timestamp_ntz")

USERS = [
    (1, "Ada One", "ADA@Example.COM", T(2026, 1, 10, 9, 30)),
    (2, "Bo Two", "bo@example.com", T(2026, 2, 1, 23, 59, 59, 999999)),
    (3, "Cy Three", None, None),
    (4, "Di Four", " Di@Example.com", T(2026, 3, 1)),
    (5, "Ed Five", "ed@example.com", T(2026, 3, 2)),
    (6, "Flo Six", "flo@example.com", T(2026, 3, 3)),
    (7, "Gus Seven", "gus@example.com", T(2026, 3, 4)),
    (7, "Gus Seven", "gus@example.com", T(2026, 3, 4)),
    (None, "No Key", "none@example.com", T(2026, 3, 5)),
]

ORDERS = [
    (101, 1, "completed", D("199.70"), T(2026, 8, 1, 10)),
    (102, 1, "Completed", D("0.10"), T(2026, 8, 1, 23, 59, 59, 999999)),
    (103, 1, "COMPLETED", D("0.20"), T(2026, 8, 2)),
    (104, 2, "completed", D("199.99"), T(2026, 8, 2, 8)),
    (105, 2, " completed", D("50.00"), T(2026, 8, 2, 9)),
    (106, 3, "cancelled", D("80.00"), T(2026, 8, 3, 12)),
    (107, 3, "pending", D("20.00"), T(2026, 8, 3, 13)),
    (108, 3, "canceled", D("30.00"), T(2026, 8, 3, 14)),
    (109, 5, "completed", D("-10.00"), T(2026, 8, 2, 11)),
    (110, 6, "completed", D("150.00"), T(2026, 8, 4, 7)),
    (110, 6, "completed", D("150.00"), T(2026, 8, 4, 7)),
    (111, 7, "completed", None, T(2026, 8, 4, 8)),
    (112, 99, "completed", D("60.00"), T(2026, 8, 4, 9)),
    (113, None, None, D("5.00"), T(2026, 8, 1, 11)),
    (None, 2, "pending", D("7.00"), None),
]

d = dt.date
# user_id, email, signup_day, total_orders, completed_orders, lifetime_spend, first, last, segment
EXPECTED_DIM = [
    (1, "ada@example.com", d(2026, 1, 10), 3, 3, D("200.00"), T(2026, 8, 1, 10), T(2026, 8, 2), "VIP"),
    (2, "bo@example.com", d(2026, 2, 1), 2, 1, D("199.99"), T(2026, 8, 2, 8), T(2026, 8, 2, 9), "Active"),
    (3, None, None, 3, 0, D("0.00"), T(2026, 8, 3, 12), T(2026, 8, 3, 14), "Inactive"),
    (4, " di@example.com", d(2026, 3, 1), 0, 0, D("0.00"), None, None, "Inactive"),
    (5, "ed@example.com", d(2026, 3, 2), 1, 1, D("-10.00"), T(2026, 8, 2, 11), T(2026, 8, 2, 11), "Inactive"),
    (6, "flo@example.com", d(2026, 3, 3), 2, 2, D("300.00"), T(2026, 8, 4, 7), T(2026, 8, 4, 7), "VIP"),
    (7, "gus@example.com", d(2026, 3, 4), 1, 1, D("0.00"), T(2026, 8, 4, 8), T(2026, 8, 4, 8), "Inactive"),
    (7, "gus@example.com", d(2026, 3, 4), 1, 1, D("0.00"), T(2026, 8, 4, 8), T(2026, 8, 4, 8), "Inactive"),
    (None, "none@example.com", d(2026, 3, 5), 0, 0, D("0.00"), None, None, "Inactive"),
]

EXPECTED_FACT = [
    (d(2026, 8, 1), 2026, 8, 1, 3, 1, 2, 0, 0, D("199.80"), D("99.900000")),
    (d(2026, 8, 2), 2026, 8, 2, 4, 3, 3, 0, 0, D("190.19"), D("63.396667")),
    (d(2026, 8, 3), 2026, 8, 3, 3, 1, 0, 1, 1, D("0.00"), D("0.000000")),
    (d(2026, 8, 4), 2026, 8, 4, 3, 3, 4, 0, 0, D("360.00"), D("120.000000")),
    (None, None, None, None, 0, 1, 0, 0, 1, D("0.00"), D("0.000000")),
]
