"""Read JSON exports for the initial load. Each file holds one array of an entity's records.

Files are loaded into a table of ``file_id``, ``entity`` and ``body``. A file that is not a complete
array of objects is rejected entirely, to avoid loading a partial export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.ordering import number_rows
from opslake.schema import ENTITIES, Entity
from opslake.sources.rows import string_record_type, parse_typed_columns

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A field present in every entity's schema.
_SENTINEL_FIELD = "updated_at"


def read_json_array(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read files that each hold one JSON array. The schema is inferred unless given."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read ``<entity>.json`` and ``<entity>/*.json`` under ``export_dir``, one row per file.

    File IDs are assigned in path order.
    """
    files_df = spark.read.text(
        export_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    ).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    feed_pattern = "|".join(entity.feed for entity in ENTITIES)
    return number_rows(files_df, ["path"]).select(
        F.col("position").alias("file_id"),
        F.regexp_extract("path", rf"/({feed_pattern})(/[^/]*)?\.json$", 1).alias(
            "entity"
        ),
        "body",
    )


def parse_export_records(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the exported records of ``entity`` into typed rows. ``seq`` is the index within the file.

    Missing fields and unparseable timestamps become null, and undeclared fields are dropped.
    """
    entity_files_df = files_df.filter(F.col("entity") == entity.feed)
    parsed_df = _with_parsed_records(entity_files_df, string_record_type(entity.table))
    records_df = parsed_df.select(
        "file_id", F.posexplode("records").alias("seq", "record")
    )
    flattened_df = records_df.select("file_id", "seq", "record.*")
    return flattened_df.select("file_id", "seq", *parse_typed_columns(entity.table))


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the invalid export files, each with its rejection ``reason``."""
    reason = (
        F.when(
            ~F.col("entity").isin([entity.feed for entity in ENTITIES]),
            "unknown_entity",
        )
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("records").isNull(), "not_an_array_of_objects")
    )
    parsed_df = _with_parsed_records(files_df, f"struct<{_SENTINEL_FIELD}: string>")
    return parsed_df.select("file_id", "entity", reason.alias("reason")).dropna(
        subset="reason"
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Report the fields and JSON types in each entity's files, and whether each field is declared."""
    records_df = _with_parsed_records(files_df, "map<string, variant>").select(
        "entity", "file_id", F.explode("records").alias("record")
    )
    fields_df = records_df.select(
        "*", F.posexplode("record").alias("place", "field_name", "value")
    )
    # Keep the last value of a duplicate JSON key, matching the behavior when records are landed.
    subsequent_keys = F.slice(
        F.map_keys("record"), F.col("place") + 2, F.size("record")
    )
    fields_df = fields_df.filter(
        ~F.array_contains(subsequent_keys, F.col("field_name"))
    )
    declared_fields = [
        f"{entity.feed}/{name}" for entity in ENTITIES for name in entity.table.columns
    ]
    return (
        fields_df.filter(F.col("value").isNotNull() & ~F.is_variant_null("value"))
        .groupBy("entity", "field_name", _json_type("value").alias("json_type"))
        .agg(F.count("*").alias("records"), F.count_distinct("file_id").alias("files"))
        .withColumn(
            "declared", F.concat_ws("/", "entity", "field_name").isin(declared_fields)
        )
    )


def _with_parsed_records(files_df: DataFrame, record_type: str) -> DataFrame:
    """Add a ``records`` column, which is null unless the body is one complete array of objects.

    Spark's parser accepts a single object as an array and ignores content after the first value.
    To detect both cases, the body is parsed as the first element of a two-element outer array.
    The second element is a sentinel holding the body's hash, so the body cannot spoof it.
    """
    body_hash = F.xxhash64("body").cast("string")
    wrapped_json = F.concat(
        F.lit("["),
        "body",
        F.lit(f',[{{"{_SENTINEL_FIELD}":"'),
        body_hash,
        F.lit('"}]]'),
    )
    parsed_json = F.from_json(
        wrapped_json, f"array<array<{record_type}>>", _STRICT_JSON
    )
    records = F.get("_parsed", 0)
    sentinel = F.get(F.get("_parsed", 1), 0)
    has_valid_sentinel = (F.size("_parsed") == 2) & (
        sentinel[_SENTINEL_FIELD].cast("string") == body_hash
    )
    is_complete = has_valid_sentinel & F.forall(records, F.isnotnull)
    # Use a generator so Spark does not reparse the JSON in every filter that references the result.
    parsed_df = files_df.withColumn("_parsed", F.explode_outer(F.array(parsed_json)))
    return parsed_df.withColumn("records", F.when(is_complete, records)).drop("_parsed")


def _json_type(column: str) -> Column:
    variant_type = F.schema_of_variant(column)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
