"""Reference SQL that states what a query returns, for testing it.

Each ``sql/<query>.sql`` file is DuckDB SQL over the shop and marketplace
tables registered as views under their file names (``shop_orders`` ...).
A ``{name}`` token in a file is replaced by the shared common table
expressions of ``sql/<name>.sql`` (the wide fact table and the features, the
standardised vectors, the all-pairs density classification, the first item
per order and return signals, the investigator labels).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = {
    "order_facts_cte": "order_facts_cte.sql",
    "standardized_features_cte": "standardized_features_cte.sql",
    "dbscan_all_pairs_cte": "dbscan_all_pairs_cte.sql",
    "first_items_cte": "first_items_cte.sql",
    "labels_cte": "labels_cte.sql",
}


def names() -> list[str]:
    shared = set(_SHARED.values())
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f not in shared)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(name: str) -> str:
    text = _read(f"{name}.sql")
    for key, file in _SHARED.items():
        token = "{" + key + "}"
        if token in text:
            text = text.replace(token, _read(file).strip())
    return text


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
