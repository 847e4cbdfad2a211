"""Column expressions that normalise and compare short strings."""

import string
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    levenshtein,
    lit,
    pandas_udf,
    regexp_replace,
    struct,
    translate,
    trim,
)


def trim_and_lower_ascii(text: Column) -> Column:
    """Trim surrounding spaces and lowercase A-Z. Non-ASCII letters keep their case."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def find_closest_word(
    text: Column, vocabulary: Iterable[str], max_edits: int
) -> Column:
    """Return the closest word by edit distance, breaking ties alphabetically, or null if none is within `max_edits`."""
    candidates = array(
        *[
            struct(
                levenshtein(text, lit(word), max_edits).alias("edits"),
                lit(word).alias("word"),
            )
            for word in vocabulary
        ]
    )
    return array_min(F.filter(candidates, lambda candidate: candidate["edits"] >= 0))[
        "word"
    ]


def mask_digits(text: Column) -> Column:
    """Replace each sequence of ASCII digits with a single '#'."""
    return regexp_replace(text, "[0-9]+", "#")


def normalize_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, trim surrounding spaces and lowercase it.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names rather than to every run.
    """
    return pandas_udf(_normalize_names, "string")(name)


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFC", name).strip(" ").lower(),
        na_action="ignore",
    )
