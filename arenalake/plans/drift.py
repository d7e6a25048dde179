"""How often each field of the raw documents is filled, day by day.

A field the source renames or drops shows as one that vanishes while another
appears. Fields of structs are known from the table's schema; the keys of maps
are found in the data. Each table is reduced to one row per landing day (and one
per day and map key) before anything is compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake.functions.columns import snapshot_date_of

STORAGE_COLUMNS = ("file_tag", "year", "month", "day")


def _inner(structs: Column, field: str) -> Column:
    return F.transform(structs, lambda v: v.getField(field))


class _Fields:
    """Counts to take from every row: of fields by name, and of the keys of maps by the map's name."""

    def __init__(self):
        self.counts: dict[str, tuple[Column, Column]] = {}  # objects around the field, and those where it is filled
        self.maps: dict[str, tuple[Column, Column]] = {}  # maps, and their entries

    def add(self, name: str, kind: T.DataType, around: Column, values: Column) -> None:
        """A field with one value for each object around it, null where it is not filled."""
        filled = F.filter(values, lambda v: v.isNotNull())
        self.counts[name] = (around, F.size(filled))
        self.visit(name, kind, filled)

    def visit(self, name: str, kind: T.DataType, values: Column) -> None:
        """What lies inside values that are not null."""
        if isinstance(kind, T.ArrayType):
            self.visit(name, kind.elementType, F.filter(F.flatten(values), lambda v: v.isNotNull()))
        elif isinstance(kind, T.MapType):
            self.maps[name] = (F.size(values), F.flatten(F.transform(values, F.map_entries)))
        elif isinstance(kind, T.StructType):
            for field in kind.fields:
                self.add(f"{name}.{field.name}", field.dataType, F.size(values), _inner(values, field.name))


def field_fill(documents: DataFrame) -> DataFrame:
    """For each field and landing day of a raw table: objects that could hold it, and those that do.

    List elements count one by one. A map key counts on every day once any day has it.
    """
    fields = _Fields()
    for column in documents.schema.fields:
        if column.name not in STORAGE_COLUMNS:
            fields.add(column.name, column.dataType, F.lit(1), F.array(F.col(column.name)))
    dated = documents.withColumn("snapshot_date", snapshot_date_of())

    totals = [F.sum(c).alias(f"{i}:{part}") for i, pair in enumerate(fields.counts.values()) for part, c in enumerate(pair)]
    totals += [F.sum(maps).alias(f"map {name}") for name, (maps, _) in fields.maps.items()]
    by_day = dated.groupBy("snapshot_date").agg(*totals)
    known = [
        F.struct(F.lit(name).alias("field"), F.col(f"`{i}:0`").alias("objects"), F.col(f"`{i}:1`").alias("filled"))
        for i, name in enumerate(fields.counts)
    ]
    rows = by_day.select("snapshot_date", F.inline(F.array(*known)))
    if not fields.maps:
        return rows

    around = [F.struct(F.lit(name).alias("map"), F.col(f"`map {name}`").alias("objects")) for name in fields.maps]
    maps = by_day.select("snapshot_date", F.inline(F.array(*around)))
    entries = [
        dated.select("snapshot_date", F.lit(name).alias("map"), F.explode(entries).alias("entry"))
        .groupBy("snapshot_date", "map", F.col("entry.key").alias("key"))
        .agg(F.count("entry.value").alias("filled"))
        for name, (_, entries) in fields.maps.items()
    ]
    found = reduce(DataFrame.unionByName, entries)
    keys = found.select("map", "key").distinct()
    inside = maps.join(keys, "map").join(found, ["snapshot_date", "map", "key"], "left")
    return rows.unionByName(
        inside.select(
            "snapshot_date", F.concat_ws(".", "map", "key").alias("field"), "objects", F.coalesce("filled", F.lit(0)).alias("filled")
        )
    )


def raw_field_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Fill of every field of the given raw tables, with fields that vanish or appear from one landing day to the next."""
    filled = reduce(DataFrame.unionByName, (field_fill(t).withColumn("kind", F.lit(kind)) for kind, t in tables.items()))
    before = F.lag("filled").over(Window.partitionBy("kind", "field").orderBy("snapshot_date"))
    change = F.when((F.col("filled") == 0) & (before > 0), "vanished").when((F.col("filled") > 0) & (before == 0), "appeared")
    return filled.select("kind", "field", "snapshot_date", "objects", "filled", change.alias("change"))
