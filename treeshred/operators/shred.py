"""Turn a nested DataFrame into a flat table from a declarative spec.

A spec names a chain of arrays to explode (each element gets an alias, and
optionally its 0-based position) and the output columns as dotted paths from
those aliases; `root` stands for the input row. The plan is one `Generate`
per level with a narrow projection in between, so only the arrays and leaves
the table needs travel down the chain. Optional null-token cleaning and a
whole-row `distinct` (a partial + final hash aggregate) follow.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeshred.operators.clean import null_sentinels


@dataclass(frozen=True)
class Level:
    """One array to explode.

    path: `<alias>.<field>...`, where alias is `root` or the previous level's alias.
    alias: name under which later paths refer to the element.
    position: name of the element's 0-based position, if a column wants it.
    """

    path: str
    alias: str
    position: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A flat table: explode chain, ordered output columns and cleaning flags.

    A column source is a dotted path from an alias, the name of a level's
    position, or `size:<path>` for the number of elements of an array (null
    when the array is null).
    """

    name: str
    levels: tuple[Level, ...]
    columns: tuple[tuple[str, str], ...]
    clean_null_tokens: bool = False
    distinct: bool = True

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def with_columns(
        self,
        name: str,
        prefix: tuple[tuple[str, str], ...] = (),
        suffix: tuple[tuple[str, str], ...] = (),
    ) -> "TableSpec":
        """A copy under a new name with extra columns before and after.

        An extra column replaces an existing one of the same output name, so
        a key column can move to the front.
        """
        extra = {n for n, _ in prefix + suffix}
        kept = tuple(c for c in self.columns if c[0] not in extra)
        return replace(self, name=name, columns=prefix + kept + suffix)


def field_path(base: Column, dotted: str) -> Column:
    """`base.a.b.c` as chained struct field access; a null parent gives null."""
    column = base
    for part in dotted.split(".") if dotted else []:
        column = column.getField(part)
    return column


def shred(
    df: DataFrame,
    spec: TableSpec,
    null_tokens: tuple[str, ...] = ("none", "null"),
) -> DataFrame:
    """Flatten `df` into the table described by `spec`.

    A null or empty array at any level gives no rows (inner explode). When
    `spec.clean_null_tokens` is set, string columns whose lower-case value is
    a null token become null; when `spec.distinct` is set, whole-row
    duplicates are removed, nulls comparing equal.
    """
    positions = {lvl.position: lvl.alias for lvl in spec.levels if lvl.position}
    aliases = ["root"] + [lvl.alias for lvl in spec.levels]

    def split(source: str) -> tuple[bool, str, str]:
        is_size = source.startswith("size:")
        source = source.removeprefix("size:")
        if source in positions:
            return is_size, positions[source], source
        head, _, rest = source.partition(".")
        return is_size, head, rest

    for level, parent in zip(spec.levels, aliases):
        if split(level.path)[1] != parent:
            raise ValueError(f"{spec.name}: level {level.alias} must hang off {parent}")
    for name, source in spec.columns:
        if split(source)[1] not in aliases:
            raise ValueError(f"{spec.name}: column {name} has unknown source {source}")

    def at(alias: str, rest: str) -> Column:
        if alias == "root":
            top, _, deeper = rest.partition(".")
            return field_path(F.col(top), deeper)
        return field_path(F.col(f"__e_{alias}"), rest)

    frame = df
    carried: list[str] = []
    for depth, alias in enumerate(aliases):
        selected = [F.col(c) for c in carried]
        for k, (_, source) in enumerate(spec.columns):
            is_size, head, rest = split(source)
            if head != alias:
                continue
            if rest in positions and positions[rest] == alias:
                column = F.col(f"__p_{rest}").cast("long")
            else:
                column = at(alias, rest)
            if is_size:
                column = F.when(column.isNotNull(), F.size(column).cast("long"))
            selected.append(column.alias(f"__o{k}"))
            carried.append(f"__o{k}")
        if depth < len(spec.levels):
            level = spec.levels[depth]
            array = at(alias, split(level.path)[2])
            if level.position:
                selected.append(
                    F.posexplode(array).alias(f"__p_{level.position}", f"__e_{level.alias}")
                )
            else:
                selected.append(F.explode(array).alias(f"__e_{level.alias}"))
        frame = frame.select(*selected)

    result = frame.select(
        *[F.col(f"__o{k}").alias(name) for k, (name, _) in enumerate(spec.columns)]
    )
    if spec.clean_null_tokens:
        result = null_sentinels(result, null_tokens)
    if spec.distinct:
        result = result.distinct()
    return result


def required_paths(spec: TableSpec) -> list[tuple[str, ...]]:
    """Field paths from the input row that `spec` reads, arrays traversed implicitly.

    A path ending in `*` asks for an array without any particular element field.
    """
    positions = {lvl.position for lvl in spec.levels if lvl.position}
    absolute: dict[str, tuple[str, ...]] = {"root": ()}
    paths: list[tuple[str, ...]] = []
    for level in spec.levels:
        head, _, rest = level.path.partition(".")
        absolute[level.alias] = absolute[head] + tuple(rest.split("."))
        paths.append(absolute[level.alias] + ("*",))
    for _, source in spec.columns:
        is_size = source.startswith("size:")
        source = source.removeprefix("size:")
        if source in positions:
            continue
        head, _, rest = source.partition(".")
        path = absolute[head] + (tuple(rest.split(".")) if rest else ())
        paths.append(path + ("*",) if is_size else path)
    return paths


def prune_schema(schema, paths: list[tuple[str, ...]]):
    """The part of `schema` (a StructType) that `paths` reach.

    Reading Parquet with this schema makes the scan clip nested columns, which
    the optimizer does not do through a chain of explodes.
    """
    from pyspark.sql import types as T

    tree: dict = {}
    for path in paths:
        node = tree
        for part in path:
            if node is None:
                break
            if part == "*":
                node.setdefault("*", {})
                break
            if part not in node:
                node[part] = {}
            node = node[part]
        else:
            # The path ends on a field: keep it whole.
            parent = tree
            for part in path[:-1]:
                parent = parent[part]
                if parent is None:
                    break
            else:
                parent[path[-1]] = None

    def prune(dtype, node):
        if node is None:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(prune(dtype.elementType, node), dtype.containsNull)
        if isinstance(dtype, T.StructType):
            fields = [
                T.StructField(f.name, prune(f.dataType, node[f.name]), f.nullable)
                for f in dtype.fields
                if f.name in node
            ]
            if not fields:
                # Only the container is needed: keep one field, a small one if there is any.
                small = [f for f in dtype.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType))]
                fields = [*small, dtype.fields[0]][:1]
            return T.StructType(fields)
        return dtype

    return prune(schema, tree)
