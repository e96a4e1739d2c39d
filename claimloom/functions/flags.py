"""Helpers for encoding SQL conditions as 0/1 flag columns or as a bitmask."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_columns(conditions: Mapping[str, str]) -> dict[str, Column]:
    """Build a flag column per named condition: 1 if true, 0 if false or null."""
    return {
        name: F.expr(f"IF({condition}, 1, 0)") for name, condition in conditions.items()
    }


class FlagSet:
    """Named row conditions packed into one bitmask column to reduce shuffle size."""

    def __init__(self, column: str, conditions: Mapping[str, str]):
        if len(conditions) > 63:
            raise ValueError("a flag set holds at most 63 conditions")
        self.column = column
        self._conditions = dict(conditions)
        self._bits = {name: 1 << position for position, name in enumerate(conditions)}

    def on_any_row(
        self, where: str = "true", among: Iterable[str] | None = None
    ) -> Column:
        """Build an aggregate bitmask of the conditions that are true for any row in a group.

        If `among` is given, only those conditions are evaluated and the other bits stay 0.
        """
        mask_expr = " | ".join(
            f"IF({self._conditions[name]}, {self._bits[name]}L, 0L)"
            for name in among or self._conditions
        )
        return F.expr(f"bit_or(IF({where}, {mask_expr}, 0L)) AS {self.column}")

    def has(self, *names: str) -> str:
        """Return a SQL predicate testing that the aggregated bitmask has all the named flags."""
        mask = sum(self._bits[name] for name in names)
        return f"({self.column} & {mask}L) = {mask}L"

    def lacks(self, *names: str) -> str:
        """Return a SQL predicate testing that the aggregated bitmask has none of these flags."""
        return f"({self.column} & {sum(self._bits[name] for name in names)}L) = 0"
