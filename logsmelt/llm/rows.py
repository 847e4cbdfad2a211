"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

ROW_KEY = "__row_key"

# A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed or carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key() -> Column:
    """Build the join key for per-document results from the document id and a hash of its text.

    Unlike the id alone, the key is never null and distinguishes rows that share an id. It sorts by id, nulls last.
    """
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Match the nullable fields of a materialized key, so joining against one needs no cast and no extra shuffle.
    return key.cast("struct<is_unnamed: boolean, doc_id: long, text_hash: long>").alias(
        ROW_KEY
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW_KEY, row_key())


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def sanitize_utf8_text(column: str = "text") -> Column:
    """Make text safe to decode: nulls become empty strings and invalid UTF-8 bytes become replacement characters."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def make_arrow_udf(
    return_type: str, func: Callable, *bound_args: object
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with `bound_args` followed by one Arrow array per input column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*bound_args, *arrays)

    return arrow_udf(process_batch, return_type)


def keeping_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Preserve input columns prefixed with `__` by aliasing them while the operator uses its own temporary columns."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        aliases: dict[str, str] = {}

        def alias_columns(value: object) -> object:
            if not isinstance(value, DataFrame):
                return value
            reserved = [name for name in value.columns if name.startswith("__")]
            return value.withColumnsRenamed(
                {name: aliases.setdefault(name, uuid.uuid4().hex) for name in reserved}
            )

        result = operator(
            *map(alias_columns, args),
            **{name: alias_columns(value) for name, value in kwargs.items()}
        )
        return result.withColumnsRenamed(
            {alias: name for name, alias in aliases.items()}
        )

    return wrapper


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows from the `n_rows` rows of `df`.

    Rows are filtered first, so no more than about twice `max_rows` are sorted.
    """
    sampled = df.filter(
        pmod(xxhash64(*df.columns), lit(max(n_rows // max_rows, 1))) == 0
    )
    return sampled.distinct().orderBy(xxhash64(*df.columns)).limit(max_rows)
