"""Evaluate document quality with weak supervision, using only built-in Spark functions.

Requiring every rule to pass would accumulate their false positives. Instead, a rule votes only when its metric is
clearly normal or clearly abnormal, a label model learns each vote's weight from the corpus, and documents are filtered
on the resulting probability. Two base checks act as hard filters: texts that are too short to evaluate or mostly
repetitive are rejected regardless of the votes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from logsmelt.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from logsmelt.llm.rows import (
    ROW_KEY,
    WORD_PATTERN,
    keeping_columns,
    row_key,
    text_or_empty,
    with_row_key,
    words,
)
from logsmelt.operators.lookup import join_unique
from logsmelt.sources.names import quoted
from logsmelt.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Matches letters, of which only the first may be uppercase, with optional surrounding prose punctuation.
_PLAIN_WORD = r"""[\p{Ps}\p{Pi}"'¿¡]?+\p{L}[a-z]*+[\p{Ll}\p{Lo}\p{M}'’-]*+[\p{Pe}\p{Pf}"']?+[.,;:!?]?+["']?+"""
# Consumes plain words through the next irregular one. Those are rare, and a match costs far more than a character scan.
_NEXT_IRREGULAR_WORD = rf"\G(?:[a-z]++ |\s*+{_PLAIN_WORD}(?!\S) ?+)*+\s*+\S++"
_SENTENCE_END = r"""[.!?…。！？؟।][\p{Pe}\p{Pf}"']?+\z"""
_WHITESPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """A labeling rule defined by two SQL predicates over the columns of `measure`. It abstains if neither is true."""

    name: str
    is_bad: str
    is_good: str

    @classmethod
    def at_most(cls, name: str, ratio: str, good: float, bad: float) -> "Rule":
        return cls(
            name, f"try_divide({ratio}) > {bad}", f"try_divide({ratio}) <= {good}"
        )

    @classmethod
    def at_least(cls, name: str, ratio: str, good: float, bad: float) -> "Rule":
        return cls(
            name, f"try_divide({ratio}) < {bad}", f"try_divide({ratio}) >= {good}"
        )

    def vote(self) -> Column:
        return expr(
            f"CASE WHEN {self.is_bad} THEN {BAD} WHEN {self.is_good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule.at_most("few_symbols", "n_symbols, n_words", good=0.03, bad=0.1),
    Rule.at_most("few_digits", "n_digits, word_chars", good=0.05, bad=0.25),
    Rule.at_most("few_capitals", "n_capitals, word_chars", good=0.1, bad=0.3),
    Rule.at_most("few_exclamations", "n_exclamations, n_words", good=0.03, bad=0.2),
    Rule.at_most("few_repeated_lines", "n_dup_lines, n_lines", good=0.1, bad=0.3),
    Rule.at_most("few_repeated_phrases", "n_repeat_words, n_words", good=0.15, bad=0.4),
    Rule.at_least("mostly_letters", "n_letters, word_chars", good=0.9, bad=0.8),
    Rule.at_least("mostly_plain_words", "n_plain_words, n_words", good=0.85, bad=0.7),
    Rule.at_least("lines_end_sentences", "n_ended_lines, n_lines", good=0.6, bad=0.2),
    Rule(
        "usual_word_length",
        is_bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        is_good="word_chars BETWEEN 3 * n_words AND 10 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """Per-document quality verdicts and the label model that produced them."""

    _keyed: DataFrame
    model: LabelModel

    @property
    def verdicts(self) -> DataFrame:
        """Return `doc_id`, the columns of `measure`, `base_failed`, `votes` (in rule order), `quality` and `kept`."""
        return self._keyed.select(col(ROW_KEY)["doc_id"].alias("doc_id"), "*").drop(
            ROW_KEY
        )

    @keeping_columns
    def apply(self, docs: DataFrame) -> DataFrame:
        """Drop the rejected rows from the evaluated corpus, preserving all columns."""
        rejected = self._keyed.filter("NOT kept").select(ROW_KEY).distinct()
        return join_unique(
            with_row_key(docs), materialize(rejected), ROW_KEY, "left_anti"
        ).drop(ROW_KEY)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> QualityResult:
    """Compute text metrics once, fit the label model on the rows that pass the base checks, and score every row.

    A row is kept if it has at least `MIN_WORDS` words, at most `MAX_REPEAT_PERCENT` of them in repeated trigrams, and
    a `quality` of at least `min_quality`. Null and blank texts have no words and are rejected. Each row is evaluated
    on its own text, even if its id is null or duplicated. An empty corpus yields no verdicts and the prior model.
    Other columns are ignored.
    """
    metrics = materialize(measure(docs.select(row_key(), "text")))
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    with_votes = metrics.withColumns(
        {"base_failed": base_failed, "votes": array(*[rule.vote() for rule in rules])}
    )
    model = fit_label_model(
        with_votes.filter("NOT base_failed"), col("votes"), len(rules)
    )
    scored = with_votes.withColumn("quality", model.posterior(col("votes")))
    return QualityResult(
        scored.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_quality)
        ),
        model,
    )


def filter_quality_docs(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return evaluate_quality(docs, rules, min_quality).apply(docs)


@keeping_columns
def measure(docs: DataFrame) -> DataFrame:
    """Replace `text` with counts computed over the full text. Needs no shuffle and takes O(n log n) for n words.

    `word_chars` counts the code points in words. `n_lines` counts lines that contain a word, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that repeats within the text.
    """
    text = col("text")
    lines = col("__lines")
    rare_chars = col("__rare")
    tokenized = docs.withColumn("text", text_or_empty()).withColumns(
        {
            "__words": words(text),
            "__lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Strip a-z and spaces: they make up most prose and match none of the character classes counted below.
            "__rare": regexp_replace(text, "[a-z ]++", ""),
        }
    )
    with_hashes = tokenized.withColumns(
        {
            "__hashes": _sorted_trigram_hashes(col("__words")),
            "word_chars": length(concat_ws("", "__words")),
        }
    )
    with_trigrams = with_hashes.withColumn(
        "__phrases", _find_candidate_trigrams(col("__hashes"), col("__words"))
    )
    counts = {
        "n_words": size("__words"),
        "word_chars": col("word_chars"),
        "n_symbols": _count_matches(rare_chars, SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("__phrases")),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, _ends_sentence)),
        "n_plain_words": size("__words") - _count_matches(text, _NEXT_IRREGULAR_WORD),
        "n_letters": col("word_chars") - _count_matches(rare_chars, r"[^\p{L}\p{M}\s]"),
        "n_capitals": _count_matches(rare_chars, r"\p{Lu}"),
        "n_digits": _count_matches(rare_chars, r"\p{Nd}"),
        "n_exclamations": _count_matches(rare_chars, "!"),
    }
    passthrough_cols = map(quoted, docs.drop("text", *counts).columns)
    return with_trigrams.select(
        *passthrough_cols,
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(line, lit(_WHITESPACE)), lit(2)).rlike(_SENTENCE_END)


def _sorted_trigram_hashes(word_list: Column) -> Column:
    """Return a sorted array with one long per word trigram: its hash in the high 32 bits, its position in the low."""

    def pack_trigram(pos: Column) -> Column:
        return shiftleft(
            F.hash(word_list[pos], word_list[pos + 1], word_list[pos + 2]).cast("long"),
            32,
        ).bitwiseOR(pos)

    positions = when(
        size(word_list) >= 3, sequence(lit(0), size(word_list) - 3)
    ).otherwise(array())
    return sort_array(transform(positions, pack_trigram))


def _find_candidate_trigrams(hashes: Column, word_list: Column) -> Column:
    """Return the few trigrams with a repeated hash and their positions, sorted by text so duplicates are adjacent."""

    def has_duplicate_hash(packed: Column, idx: Column) -> Column:
        prev_diff, next_diff = (
            shiftright(packed.bitwiseXOR(get(hashes, idx + step)), 32)
            for step in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *[word_list[pos + step] for step in range(3)]).alias(
                "words"
            ),
            pos.alias("at"),
        )

    return sort_array(transform(F.filter(hashes, has_duplicate_hash), unpack_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, idx: Column) -> Column:
        prev_words, next_words = (
            get(trigrams, idx + step)["words"] for step in (-1, 1)
        )
        return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

    spans = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
    )
    return size(array_distinct(flatten(spans)))
