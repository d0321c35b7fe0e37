"""Customer spend segments of the customer dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifetime completed spend from which a customer is 'VIP' (inclusive), and
# above which a customer is 'Active'; anything else is 'Inactive'.
VIP_FROM = 200
ACTIVE_ABOVE = 0


def customer_segment(spend: Column | str, vip_from=VIP_FROM, active_above=ACTIVE_ABOVE) -> Column:
    """'VIP' if spend >= vip_from, 'Active' if spend > active_above, else 'Inactive' (NULL spend is 0)."""
    s = F.coalesce(F.col(spend) if isinstance(spend, str) else spend, F.lit(0))
    return (
        F.when(s >= F.lit(vip_from), F.lit("VIP"))
        .when(s > F.lit(active_above), F.lit("Active"))
        .otherwise(F.lit("Inactive"))
    )
