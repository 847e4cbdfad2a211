"""What producers really send: why lines are invalid, and which keys and types occur."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    map_entries,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from logsmelt.functions.payload import extract_key_types, normalize_json_structure
from logsmelt.log_format import AGENT_LOG_FORMAT, AGENT_LOG_RULES, PayloadFormat
from logsmelt.operators.parse import read_fields, with_column_once
from logsmelt.operators.quality import passes_rule, passes_all_rules

_JSON_TYPES = {
    IntegralType: "integer",
    FractionalType: "decimal",
    BooleanType: "boolean",
    ArrayType: "array",
    (StructType, MapType): "object",
}


def occurrence_aggregates() -> list[Column]:
    """Aggregates that say how often, in how many files and over which time something was seen."""
    return [
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    ]


def diagnose_defects(bronze: DataFrame) -> DataFrame:
    """Invalid lines per feed by their first cause, telling broken JSON from missing and from mistyped fields."""
    invalid = read_fields(bronze).filter(~passes_all_rules(AGENT_LOG_RULES))
    # Only the invalid lines are read a second time, without types, to see what the typed reading turned into null.
    reread = with_column_once(
        invalid, "entries", map_entries(from_json("raw_payload", "map<string, string>"))
    )
    durations = F.filter("entries", lambda entry: entry["key"] == "duration_ms")
    text = ltrim("raw_payload", lit(" \t\r\n"))
    cause = (
        when(text == "", "blank")
        .when(~text.startswith("{"), "not_object")
        .when(col("entries").isNull(), "broken_json")
        .when(col("agent_id").isNull(), "agent_missing")
        .when(~passes_rule(AGENT_LOG_RULES["agent_id_present"]), "agent_blank")
        .when(col("execution_status").isNull(), "status_missing")
        .when(~passes_rule(AGENT_LOG_RULES["status_in_vocabulary"]), "status_unknown")
        .when(try_element_at(durations, lit(-1))["value"].isNull(), "duration_missing")
        .when(col("duration_ms").isNull(), "duration_not_int")
        .otherwise("duration_negative")
    )
    return reread.groupBy("source_system", cause.alias("cause")).agg(
        *occurrence_aggregates()
    )


def schema_drift(
    bronze: DataFrame, payload_format: PayloadFormat = AGENT_LOG_FORMAT
) -> DataFrame:
    """Every top-level key and JSON type seen in lines that are objects, and whether the format declares it."""
    # Lines come in few skeletons, so they are counted by skeleton first and only those are parsed.
    skeletons = bronze.groupBy(
        normalize_json_structure(col("raw_payload")).alias("skeleton"), "source_file"
    ).agg(
        count("*").alias("row_count"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    last_of_each = F.filter(
        "keys",
        lambda key, i: ~key["key_name"].eqNullSafe(get("keys", i + 1)["key_name"]),
    )
    declared = [
        f"{_json_type(field.dataType)} {field.name}" for field in payload_format.schema
    ]
    return (
        with_column_once(skeletons, "keys", extract_key_types(col("skeleton")))
        .select("*", inline(last_of_each))
        .groupBy(
            "key_name",
            "value_type",
            concat_ws(" ", "value_type", "key_name").isin(declared).alias("declared"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _json_type(data_type: DataType) -> str:
    return next(
        (name for kind, name in _JSON_TYPES.items() if isinstance(data_type, kind)),
        "string",
    )
