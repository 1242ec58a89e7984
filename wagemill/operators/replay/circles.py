"""Split a feed into connected components of employees that can be replayed independently.

Two employees are in the same component if a unique key connects them, such as a national id or a
payroll id that one holds or requests and the other also requests.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagemill.operators.entry import get_insert_values, get_unique_keys
from wagemill.operators.replay.payrolls import EDIT_TYPES
from wagemill.operators.requests import is_request_type
from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import semi_join, lookup, union_all
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import EMPLOYEES, Tables
from wagemill.sources.scratch import materialize

# Maps each add request whose rows can be deleted to all request types that reference its keys.
_REQUEST_TYPES_BY_KEY = {
    "add_employee": ("add_employee",),
    "add_contract": ("add_contract",),
    "add_payroll": ("add_payroll", "run_payroll", *EDIT_TYPES),
}


class ConnectedComponents(NamedTuple):
    """The component id (``circle``) of each ``request_seq`` and each affected ``employee_id``."""

    requests: DataFrame
    employees: DataFrame

    def around(self, requests_df: DataFrame) -> ConnectedComponents:
        """Return only the components that contain the given requests."""
        selected_df = materialize(
            semi_join(self.requests, requests_df, ["request_seq"])
        )
        return ConnectedComponents(
            *(
                materialize(semi_join(members_df, selected_df, ["circle"]))
                for members_df in self
            )
        )


def _node_id_expr(key_name: str, *values: str) -> str:
    """Hash a key to a node id, or null if any value is null. Collisions only merge components."""
    all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    return f"if({all_not_null}, xxhash64('{key_name}', {', '.join(values)}), NULL)"


def find_connected_components(
    tables: Tables, requests_df: DataFrame
) -> ConnectedComponents:
    """Find the connected components of employee, contract and payroll requests."""
    edge_dfs = [requests_df.select("employee_id")]
    for add_type, referencing_types in _REQUEST_TYPES_BY_KEY.items():
        table, insert_values = REQUEST_TYPES[add_type].table, get_insert_values(
            add_type
        )
        employee_column = EMPLOYEES.id if table is EMPLOYEES else "fk_employee_id"
        unique_keys = chain.from_iterable(get_unique_keys(table).values())
        for key in (key for key in unique_keys if employee_column not in key):
            requested_keys_df = requests_df.filter(
                is_request_type(*referencing_types)
            ).selectExpr(
                "employee_id",
                f"{_node_id_expr(key[-1], *(insert_values[column] for column in key))} AS key",
            )
            stored_keys_df = tables[table.name].selectExpr(
                f"{employee_column} AS employee_id",
                f"{_node_id_expr(key[-1], *key)} AS key",
            )
            edge_dfs += [
                requested_keys_df,
                semi_join(stored_keys_df, requested_keys_df, ["key"]),
            ]
    employee_node = _node_id_expr("employee", "employee_id")
    edges_df = materialize(
        union_all(edge_dfs).distinct().selectExpr("*", f"{employee_node} AS node")
    )
    roots_df = find_component_roots(edges_df.select("node", "key"))

    def assign_components(df: DataFrame, id_column: str) -> DataFrame:
        with_root_df = lookup(df.dropna(), roots_df, ["node"])
        return materialize(
            with_root_df.selectExpr(id_column, "coalesce(root, node) AS circle")
        )

    request_node = f"coalesce({employee_node}, {_node_id_expr('payroll_id', 'payroll_id')}) AS node"
    return ConnectedComponents(
        assign_components(
            requests_df.selectExpr("request_seq", request_node), "request_seq"
        ),
        assign_components(
            edges_df.select("employee_id", "node").distinct(), "employee_id"
        ),
    )
