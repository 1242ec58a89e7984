"""Read and overwrite one month partition of a fact table without scanning other partitions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit
from wagemill.sources.dataset import ATTEMPT_PREFIX, Dataset
from wagemill.sources.layout import MONTHLY_TABLES, month_partition_expr

_MONTH_FOLDER = re.compile(rf"/{ATTEMPT_PREFIX}\w+/\w+/\w+/month=(\d+)/[^/]+$")


class Period:
    """One month partition of a fact table, or its undated rows if year and month are both None.

    External files may contain any month, so they cannot be pruned and are always scanned.
    """

    def __init__(
        self, dataset: Dataset, name: str, year: int | None, month: int | None
    ):
        is_valid = year in range(1, 10_000) and month in range(1, 13)
        if name not in MONTHLY_TABLES or not (is_valid or year is month is None):
            raise ValueError(f"{name} has no period {month}/{year}")
        yyyymm = year * 100 + month if is_valid else 0
        self._dataset, self._name = dataset, name
        self._holds = f"{month_partition_expr(name)} = {yyyymm}"
        matches = {path: _MONTH_FOLDER.search(path) for path in dataset.paths(name)}
        self._own = [
            path for path, match in matches.items() if match and int(match[1]) == yyyymm
        ]
        self._mixed = [path for path, match in matches.items() if not match]

    def rows(self) -> DataFrame:
        return self._dataset.read(self._name, self._own + self._mixed).filter(
            self._holds
        )

    def replaced_by(self, df: DataFrame) -> tuple[Change, Dataset]:
        """Return a change overwriting this period with ``df``, and the dataset to publish it on."""
        if not df.filter(f"NOT {self._holds}").isEmpty():
            raise ValueError("some of the new rows belong to another period")
        paths = self._dataset.listing(self._dataset)
        paths[self._name] = sorted(set(paths[self._name]) - set(self._own))
        deletion = TableEdit(
            lambda existing: existing.filter(f"NOT {self._holds}"), where=self._holds
        )
        edits = {self._name: deletion} if self._mixed else {}
        return Change(edited=edits, appended={self._name: df}), self._dataset.relisted(
            paths
        )
