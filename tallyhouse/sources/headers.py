"""Map source file headers to bronze table columns.

Header names and order can vary between files, so the mapping is data-driven: each header row
produces a *layout*, such as an array of ``positions``, used to select cells from the data rows below it.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    evaluate_once,
    string_array_literal,
    string_map_literal,
)
from tallyhouse.functions.text import replace_literal
from tallyhouse.operators.frames import collect_at_most

MAX_HEADER_ALIASES = 20_000

# Named expressions over the ``headers`` array; readers evaluate them per header row rather than per record.
Layout = Mapping[str, Column]

# Per-source normalization for headers that have no alias.
_FALLBACK_NORMALIZERS = {
    "results": lambda header: replace_literal(F.lower(header), " ", "_"),
    "affidavits": lambda header: header,
    "census": lambda header: F.lit(None),
}


@dataclass(frozen=True)
class HeaderRules:
    """The mapping from known headers to column names for one source."""

    source: str
    aliases: dict[str, str]

    def columns(self) -> Column:
        """Map each of the ``headers`` to its column name, or to null if it is dropped."""
        aliases = string_map_literal(self.aliases)
        fallback = _FALLBACK_NORMALIZERS[self.source]
        return F.transform(
            "headers",
            lambda header: F.coalesce(
                F.try_element_at(aliases, header), fallback(header)
            ),
        )

    def layout(self, target_columns: Iterable[str]) -> Layout:
        """Build ``positions``: the 1-based position of each target column's first header, or 0 if there is none."""

        def find_positions(columns: Column) -> Column:
            return F.transform(
                string_array_literal(target_columns),
                lambda name: _find_position(columns, name),
            )

        return {"positions": evaluate_once(self.columns(), find_positions)}


def _find_position(names: Column, name: Column) -> Column:
    return F.array_position(names, name).cast("int")


def load_header_rules(header_aliases: DataFrame) -> dict[str, HeaderRules]:
    """Load each source's header rules from a (source, header, column_name) table."""
    alias_rows = collect_at_most(header_aliases, MAX_HEADER_ALIASES, "header aliases")
    return {
        source: HeaderRules(
            source,
            {row.header: row.column_name for row in alias_rows if row.source == source},
        )
        for source in _FALLBACK_NORMALIZERS
    }


def with_selected_cells(records: DataFrame, target_columns: Iterable[str]) -> DataFrame:
    """Add each target column as a string, extracted from ``cells`` using its entry in ``positions``."""
    select_exprs = [
        f"get(cells, positions[{index}] - 1) AS {name}"
        for index, name in enumerate(target_columns)
    ]
    return records.selectExpr("*", *select_exprs)


def positions_by_name(names: Column, exclude: Iterable[str] = ()) -> Column:
    """Map each distinct name in the array to the 1-based position of its first occurrence."""

    def build_position_map(all_names: Column) -> Column:
        included = F.array_except(
            F.array_compact(all_names), string_array_literal(exclude)
        )
        return F.map_from_entries(
            F.transform(
                included, lambda name: F.struct(name, _find_position(all_names, name))
            )
        )

    return evaluate_once(names, build_position_map)


def cells_by_name(positions_column: str) -> Column:
    """Convert a name-to-position map into a name-to-value map by looking up each position in ``cells``."""
    return F.transform_values(
        positions_column, lambda _, position: F.get("cells", position - 1)
    )
