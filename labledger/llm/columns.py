"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class PassthroughColumns:
    """Expose ``df`` as ``rows``, with temporary aliases for all columns except ``input_cols``."""

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        self._names = df.columns
        self._aliases = [
            n if n in input_cols else f"carried{i}" for i, n in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def column(self, name: str) -> Column:
        """Return the column of ``rows`` whose original name is ``name``."""
        return col(self._aliases[self._names.index(name)])

    def restored(self, result: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, replacing any of the same name."""
        pairs = zip(self._aliases, self._names)
        original_cols = [
            col(alias).alias(name)
            for alias, name in pairs
            if name.lower() not in added_cols
        ]
        return result.select(*original_cols, *added_cols)
