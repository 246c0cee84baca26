"""Export manifests (``model.json``): entity attributes, their Spark types, and validation.

A manifest declares ``entities[]``, each with a ``name`` and ordered ``attributes[]`` of
``name`` and ``dataType``. Files of an entity are headerless CSV whose fields follow that order,
so the manifest is the schema. Entity names are case-sensitive; type names are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

MANIFEST_SCHEMA = (
    "entities ARRAY<STRUCT<name: STRING, attributes: ARRAY<STRUCT<name: STRING, dataType: STRING>>>>"
)

# Export type names (lower-cased) and the Spark type each becomes. A missing, empty or unknown
# type name becomes string.
TYPE_MAP = {
    "guid": "string",
    "string": "string",
    "time": "string",
    "int64": "bigint",
    "int32": "int",
    "smallinteger": "smallint",
    "decimal": "decimal(18,6)",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "datetime": "timestamp",
    "datetimeoffset": "timestamp",
    "date": "date",
    "binary": "binary",
}


class UnknownEntityError(ValueError):
    """A requested entity is not declared by the manifest."""


def spark_type_of(data_type: Column) -> Column:
    """The Spark type name for an export type name (case-insensitive; default string)."""
    mapping = F.create_map(*[x for pair in TYPE_MAP.items() for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return F.coalesce(mapping[F.lower(data_type)], F.lit("string"))


def attribute_rows(manifests: DataFrame, id_column: str = "manifest_id") -> DataFrame:
    """One row per (manifest, entity, attribute): position, column name and Spark type."""
    parsed = manifests.select(id_column, F.from_json("body", MANIFEST_SCHEMA).alias("m"))
    entities = parsed.select(id_column, F.explode("m.entities").alias("e"))
    attrs = entities.select(
        id_column, F.col("e.name").alias("entity"), F.posexplode("e.attributes").alias("position", "a")
    )
    return attrs.select(
        F.col(id_column).cast("bigint").alias(id_column), "entity",
        F.col("position").cast("int").alias("position"),
        F.col("a.name").alias("column_name"),
        spark_type_of(F.col("a.dataType")).alias("spark_type"),
    )


def entity_names(manifests: DataFrame, id_column: str = "manifest_id") -> DataFrame:
    """Per manifest, the declared entity names in manifest order."""
    parsed = manifests.select(id_column, F.from_json("body", MANIFEST_SCHEMA).alias("m"))
    return parsed.select(id_column, F.transform("m.entities", lambda e: e.getField("name")).alias("available"))


def newest(manifests: DataFrame, id_column: str = "manifest_id") -> DataFrame:
    """The manifest with the largest id, as a one-row frame."""
    return manifests.agg(F.max_by("body", id_column).alias("body"), F.max(id_column).alias(id_column))


def read_manifest_file(spark: SparkSession, root: str) -> DataFrame:
    """The ``model.json`` of an export folder as a one-row frame ``(manifest_id, body)``."""
    text = spark.read.text(f"{root.rstrip('/')}/model.json", wholetext=True)
    return text.select(F.lit(0).cast("bigint").alias("manifest_id"), F.col("value").alias("body"))


def check_entities(manifest: DataFrame, requested: list[str]) -> DataFrame:
    """One row per distinct requested name: whether the newest manifest declares it, and the list.

    ``manifest`` may hold several versions; the one with the largest ``manifest_id`` counts.
    """
    names = entity_names(newest(manifest))
    wanted = list(dict.fromkeys(requested))
    req = F.explode(F.array(*[F.lit(n) for n in wanted])) if wanted else F.explode(F.array().cast("array<string>"))
    return names.select(req.alias("requested"), "available").select(
        "requested", F.array_contains("available", F.col("requested")).alias("found"), "available"
    )


def split_entity_list(text: str) -> list[str]:
    """Comma-separated entity names, each trimmed, empty items dropped, first occurrence kept."""
    return list(dict.fromkeys(item.strip() for item in text.split(",") if item.strip()))


def require_entities(manifest: DataFrame, requested: list[str]) -> list[str]:
    """Raise :class:`UnknownEntityError` unless every requested entity is declared.

    Returns the available names. Only the (few) entity names reach the driver.
    """
    rows = check_entities(manifest, requested).collect()
    available = list(rows[0]["available"]) if rows else []
    missing = [r["requested"] for r in rows if not r["found"]]
    if missing:
        raise UnknownEntityError(
            f"entities not in the manifest: {', '.join(missing)}; available: {', '.join(available)}"
        )
    return available


def entity_struct(manifest: DataFrame, entity: str) -> StructType:
    """The Spark schema of one entity in the newest manifest: names, order and types.

    Every column is nullable. Only the entity's attribute list reaches the driver.
    """
    attrs = attribute_rows(newest(manifest)).where(F.col("entity") == entity).orderBy("position")
    fields = [
        StructField(r["column_name"], DataType.fromDDL(r["spark_type"]), True)
        for r in attrs.collect()
    ]
    if not fields:
        raise UnknownEntityError(f"entity {entity} is not in the manifest")
    return StructType(fields)
