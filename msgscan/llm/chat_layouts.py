"""Normalise chat records with different layouts into canonical turns, using only DataFrame operations.

A record's fingerprint is a hash of its populated nested field paths, such as `messages[].role`. The fingerprint
selects a declarative `Layout`, so the layout can vary by row, as it does when Spark reads a directory of JSON files
with different schemas.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _make_turn(role: Column, text: Column) -> Column:
    role, text = (coalesce(value.cast("string"), lit("")) for value in (role, text))
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FieldTurn:
    """A fixed-role turn that joins the non-empty values at `paths` with blank lines. Omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, schema_paths: set[str]) -> Column:
        values = array(
            *(col(path).cast("string") for path in self.paths if path in schema_paths)
        )
        non_null = array_compact(values.cast("array<string>"))
        text = array_join(array_remove(non_null, ""), "\n\n")
        return when(
            size(non_null) > 0, array(_make_turn(lit(self.role), text))
        ).otherwise(array().cast(TURNS_SCHEMA))


@dataclass(frozen=True)
class TurnList:
    """Turns read from the array at `path`, optionally sorted by the `order` field (nulls last, ties by content)."""

    path: str
    role: str
    text: str
    order: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.path}[].{name}"
            for name in (self.role, self.text, self.order)
            if name
        )

    def turns(self, schema_paths: set[str]) -> Column:
        if self.order is None:
            return transform(self.path, lambda item: self._canonical(item))

        def with_sort_key(item: Column) -> Column:
            position = _get_nested_field(item, self.order)
            return struct(
                position.isNull().alias("last"),
                position.alias("place"),
                self._canonical(item).alias("turn"),
            )

        return sort_array(transform(self.path, with_sort_key))["turn"]

    def _canonical(self, item: Column) -> Column:
        role = raw_role = _get_nested_field(item, self.role)
        for name, canonical in self.role_names.items():
            role = when(raw_role == name, canonical).otherwise(role)
        return _make_turn(role, _get_nested_field(item, self.text))


@dataclass(frozen=True)
class Layout:
    """A mapping to turns for records that populate the paths in `parts`. Paths in `optional` may be missing."""

    name: str
    parts: tuple[FieldTurn | TurnList, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def turns(self, schema_paths: set[str]) -> Column:
        return concat(*(part.turns(schema_paths) for part in self.parts))

    def shapes(self, schema_paths: set[str]) -> list[set[str]]:
        """Return the sets of populated paths that match this layout and are possible under the table's schema."""
        omissions = (
            omitted
            for count in range(len(self.optional) + 1)
            for omitted in combinations(self.optional, count)
        )
        return [
            shape
            for omitted in omissions
            if (shape := self.paths - set(omitted)) <= schema_paths
        ]


_SYSTEM = FieldTurn("system", ("system",))
LAYOUTS = (
    Layout("messages", (_SYSTEM, TurnList("messages", "role", "content"))),
    Layout(
        "numbered_turns", (_SYSTEM, TurnList("turns", "role", "text", order="turn"))
    ),
    Layout(
        "speakers",
        (
            _SYSTEM,
            TurnList(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            FieldTurn("user", ("instruction", "input")),
            FieldTurn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "instruction_response",
        (
            _SYSTEM,
            FieldTurn("user", ("instruction", "context")),
            FieldTurn("assistant", ("response",)),
        ),
        optional=("system", "context"),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM,
            FieldTurn("user", ("prompt",)),
            FieldTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM,
            FieldTurn("user", ("prompt",)),
            FieldTurn("assistant", ("response",)),
        ),
    ),
)


def nest_turn_rows(turns_df: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into one record per conversation.

    Duplicate rows are preserved, and rows with a null id form one conversation. A conversation becomes a single
    training text, so like any other text it must fit in one column value.
    """
    return turns_df.groupBy(id_column).agg(
        collect_list(struct("turn", "role", "text")).alias("turns")
    )


def normalize_turns(
    records: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each record's `conv_id`, `fingerprint`, `layout` name and `turns` (structs of role and text).

    Fields that no layout references are ignored. A record that populates fields from several layouts uses the first
    layout whose own fields match. Unmatched records are kept with null layout and turns. A null role or text in a turn
    list becomes an empty string. Ids may be null or duplicated, and empty input returns no rows.
    """
    schema_paths = set(field_paths(records.schema))
    candidate_layouts = [layout for layout in layouts if layout.shapes(schema_paths)]

    def hash_populated_paths(paths: set[str]) -> Column:
        existing_paths = sorted(paths & schema_paths)
        return _fingerprint(
            [
                when(col(path.partition("[]")[0]).isNotNull(), path)
                for path in existing_paths
            ]
        )

    def match_layout(fingerprint: Column, layout: Layout) -> Column:
        layout_fingerprints = (
            _fingerprint(list(map(lit, sorted(shape))))
            for shape in layout.shapes(schema_paths)
        )
        return when(fingerprint.isin(*layout_fingerprints), layout.name)

    fingerprint = hash_populated_paths(
        {path for layout in layouts for path in layout.paths}
    )
    exact_matches = [match_layout(fingerprint, layout) for layout in candidate_layouts]
    partial_matches = [
        match_layout(hash_populated_paths(layout.paths), layout)
        for layout in candidate_layouts
    ]
    layout_name = coalesce(*exact_matches, *partial_matches, lit(None).cast("string"))
    layout_turns = (
        when(layout_name == layout.name, layout.turns(schema_paths))
        for layout in candidate_layouts
    )
    turns = coalesce(*layout_turns, lit(None).cast(TURNS_SCHEMA))
    return records.select(
        col(id_column).alias("conv_id"),
        fingerprint.alias("fingerprint"),
        layout_name.alias("layout"),
        turns.alias("turns"),
    )


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema."""
    match data_type:
        case StructType():
            for child in data_type.fields:
                yield from field_paths(
                    child.dataType, f"{path}.{child.name}" if path else child.name
                )
        case ArrayType():
            yield from field_paths(data_type.elementType, f"{path}[]")
        case _:
            yield path


def _fingerprint(paths: list[Column]) -> Column:
    return xxhash64(concat_ws("\n", *paths))


def _get_nested_field(column: Column, path: str) -> Column:
    for name in path.split("."):
        column = column[name]
    return column
