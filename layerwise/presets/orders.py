"""Contract for already typed sales orders, with a string status code and real-valued price bands."""

import math

from layerwise.contract import Banding, Field, Kind, TableContract

ORDERS = TableContract(
    fields=(
        Field("o_custkey"),
        Field("o_orderstatus", Kind.UNCHANGED, allowed=("F", "O")),
        Field("o_totalprice", Kind.REAL, bounds=(0, 450_000)),
        Field("o_orderdate", Kind.UNCHANGED),
    ),
    derived=(
        Banding(
            "price_band",
            "o_totalprice",
            {"low": 100_000, "middle": 300_000, "high": math.inf},
        ),
    ),
)
