"""Configuration for preparing the standard corpus, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame

from logsmelt.llm.mixing import Marginal, fit_mixture
from logsmelt.llm.topics import with_tokens_and_topic
from logsmelt.llm.urls import ALLOW, BLOCK, UrlRule

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHARD_BALANCE = "rows"

# Downweight large sources, languages and topics relative to small ones, most strongly for sources.
MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.7),
)
TOKEN_SHARE = 0.7

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def sample_standard_mixture(docs: DataFrame) -> DataFrame:
    """Sample the standard mixture without replacement. `docs` must have `source` and `lang` columns."""
    enriched = with_tokens_and_topic(docs)
    return fit_mixture(enriched, MARGINALS, "n_tokens", TOKEN_SHARE).sample(enriched)
