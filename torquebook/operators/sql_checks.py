"""Independent DuckDB statements of what the queries return.

Each ``<query>.sql`` file beside the operators states one query's result in
DuckDB SQL over the tables registered as views under their names
(``ev_sales``, ``sales_csv_landing``, ``sales_csv_next``, ``region_ref``).  Tests run them and
compare with the Spark results; they are never part of a Spark plan.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per ``.sql`` file in the operators package."""
    out = {}
    for entry in resources.files("torquebook.operators").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
