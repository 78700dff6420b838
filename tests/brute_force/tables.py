"""Input tables as lists of dicts, and relational helpers for the brute-force implementations."""

from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq


class Row(dict):
    """A row whose columns can also be read as attributes."""

    __getattr__ = dict.__getitem__

    def values_of(self, columns):
        return tuple(self[column] for column in columns.split())

    def only(self, columns, /, **extra_columns):
        return Row(
            {column: self.get(column) for column in columns.split()}, **extra_columns
        )


@cache
def table(data_dir, name):
    return [Row(row) for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()]


def group_by(rows, columns):
    """Group rows by space-separated columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[row.values_of(columns) if " " in columns else row[columns]].append(row)
    return dict(groups)


def distinct(rows, columns):
    return [group[0].only(columns) for group in group_by(rows, columns).values()]


def nulls_first(columns):
    return lambda row: [(value is not None, value) for value in row.values_of(columns)]


def min_row_per_key(rows, key, order_by):
    return [
        min(group, key=nulls_first(order_by)) for group in group_by(rows, key).values()
    ]


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def find_connected_components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components
