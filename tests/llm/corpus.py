"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Edge cases: null, blank, non-ASCII whitespace, control characters and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " two  words\n",
    "no break here \x00 \x1c\x85 🙂 É́",
]

HELPER_COLUMN_NAMES = [
    "__row_key",
    "__stretches",
    "__rate",
    "__first",
    "__matches",
    "__tld_urls",
    "__slices",
]

_SYLLABLES = "ba ke di lo mu ran tes vin po shu gal fe or ni wes tha".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 120) -> str:
    """Generate `count` synthetic words, grouped into sentences and lines."""
    words = random_words(seed, count)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a dotted column and columns that collide with helper columns, all set to 'mine'."""
    return docs.withColumns(
        {name: lit("mine") for name in (*names, "dotted.name", *HELPER_COLUMN_NAMES)}
    )


def read_table_rows(extract: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(extract / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
