"""Publish tables as views in the session catalog, so readers can query them without a path or version."""

from logsmelt.sources.location import Location, combine_glob_patterns, literal_pattern
from logsmelt.sources.table import Table


def quoted(*names: str) -> str:
    """Quote each name and join them into a multipart SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def publish_view(table: Table, schema: str, home: Location) -> None:
    """Atomically point the view named after the table in `schema` at the table's current version.

    The view reads only immutable files, so it returns a complete version, or no rows if the table does not exist. If
    `schema` has to be created, `home` becomes its location. No data is stored there, so dropping the schema is safe.
    """
    version = table.current()
    view_name = quoted(schema, table.folder.name)
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in version.schema
    ]
    selects = [f"SELECT {', '.join(null_columns)} WHERE false"]
    for pattern in combine_glob_patterns(
        literal_pattern(table.locate(part)) for part in version.parts
    ):
        relation = f"{quoted('parquet', pattern)} WITH (recursiveFileLookup = true)"
        condition = table.file_condition(version, version.parts) or "true"
        selects.append(
            f"SELECT {', '.join(map(quoted, version.schema.names))} FROM {relation} WHERE {condition}"
        )
    query = " UNION ALL ".join(selects)
    spark = table.spark
    if not spark.catalog.tableExists(view_name):
        escaped_location = home.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{escaped_location}'"
        )
        spark.sql(f"CREATE VIEW {view_name} AS {query}")
    elif (
        not spark.sql(f"SHOW CREATE TABLE {view_name}")
        .first()[0]
        .rstrip()
        .endswith(query)
    ):
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
