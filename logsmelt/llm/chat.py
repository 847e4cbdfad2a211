"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. In texts and roles, `<`
followed by zero or more backslashes and `|` is escaped with an extra backslash. Escaping is reversible, leaves other
text unchanged and reserves `<|` for the template, so user input cannot inject a turn. Only built-in Spark functions
are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    left,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from logsmelt.llm.rows import text_or_empty
from logsmelt.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A newline terminates the role, so newlines within a role are replaced with this token.
_ROLE_LINE_FEED = "<|lf|>"


def expand_prefixes(
    conversations_df: DataFrame,
    target_role: str = "assistant",
    *,
    keep_tail: bool = True,
    examples_per_task: int = 0,
    mark_last: bool = False,
) -> DataFrame:
    """Build one example per `target_role` turn in `conversations_df` (`conv_id`, `turn`, `role`, `text`).

    The result has `conv_id`, a zero-based `example_no`, `n_turns`, `text` and the loss mask: `loss_length` code points
    from the zero-based `loss_start`. The mask covers only the text of the example's last turn, so each reply is trained
    on once. With `keep_tail`, a conversation that does not end in a reply gets a final example with all its turns and
    `has_target` false, so no turn is dropped. `mark_last` adds `is_last`, which flags each conversation's last example.

    Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows count as separate turns. A null text
    or role is treated as empty. Rows with a null `conv_id` are dropped. Other columns are ignored.

    Each turn is shuffled and formatted once; an example is a prefix of its conversation's text. A conversation, like
    its longest example, must fit in a row. Output size is quadratic in conversation length, so for very long ones set
    `examples_per_task`: a second shuffle then distributes each conversation in chunks of that many examples.
    """
    transcripts_df = _build_transcripts(conversations_df, target_role)
    if keep_tail:
        tail_example = _build_example_struct(
            col("n_turns"), F.length("text"), F.length("text"), lit(0), has_target=False
        )
        ends_with_target = try_element_at("examples", lit(-1))["n_turns"] == col(
            "n_turns"
        )
        examples = when(ends_with_target, col("examples")).otherwise(
            concat("examples", array(tail_example))
        )
        transcripts_df = transcripts_df.withColumn("examples", examples)
    transcripts_df = transcripts_df.withColumn("last", size("examples") - 1)
    chunks_df = (
        _repartition_transcripts(transcripts_df, examples_per_task)
        if examples_per_task
        else transcripts_df.withColumn("skip", lit(0))
    )
    example_no = col("skip") + col("place")
    return chunks_df.select(
        "conv_id",
        "text",
        "skip",
        "last",
        posexplode("examples").alias("place", "example"),
    ).select(
        "conv_id",
        example_no.alias("example_no"),
        "example.n_turns",
        left("text", col("example.length")).alias("text"),
        "example.loss_start",
        "example.loss_length",
        "example.has_target",
        *([(example_no == col("last")).alias("is_last")] if mark_last else []),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted transcript into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        role = replace(role, lit(_ROLE_LINE_FEED), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(
        F.filter(split(text, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse_turn,
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _build_transcripts(conversations_df: DataFrame, target_role: str) -> DataFrame:
    """Aggregate each conversation into its formatted `text`, `n_turns` and `examples` (end offsets and loss masks)."""
    turns_df = conversations_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("said"),
    )
    # Repartition before formatting, so that only one copy of each text is shuffled.
    turns_df = turns_df.repartition("conv_id")
    role = replace(escape(col("role")), lit("\n"), lit(_ROLE_LINE_FEED))
    formatted_df = turns_df.withColumn("body", escape(col("said"))).withColumn(
        "text", concat(lit(TURN_START), role, lit("\n"), "body", lit(TURN_END))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "said"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = formatted_df.withColumns(
        {
            "number": row_number().over(running_window),
            "end": F.sum(F.length("text")).over(running_window).cast("int"),
        }
    )
    end, body_length = col("end"), F.length("body")
    example = _build_example_struct(
        col("number"),
        end,
        end - len(TURN_END) - body_length,
        body_length,
        has_target=True,
    )
    return numbered_df.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("number", "text")))["text"], ""
        ).alias("text"),
        F.max("number").alias("n_turns"),
        sort_array(collect_list(when(col("role") == target_role, example))).alias(
            "examples"
        ),
    )


def _build_example_struct(
    n_turns: Column,
    length: Column,
    loss_start: Column,
    loss_length: Column,
    has_target: bool,
) -> Column:
    fields = {
        "n_turns": n_turns,
        "length": length,
        "loss_start": loss_start,
        "loss_length": loss_length,
    }
    return struct(
        *[field.alias(name) for name, field in fields.items()],
        lit(has_target).alias("has_target"),
    )


def _repartition_transcripts(transcripts_df: DataFrame, chunk_size: int) -> DataFrame:
    chunk_offsets = sequence(
        lit(0), greatest(size("examples") - 1, lit(0)), lit(chunk_size)
    )
    chunks_df = transcripts_df.withColumn("skip", explode(chunk_offsets))
    chunks_df = chunks_df.withColumn(
        "examples", F.slice("examples", col("skip") + 1, lit(chunk_size))
    )
    # Truncate each chunk's text to its longest example to reduce the shuffle size.
    chunks_df = chunks_df.withColumn(
        "text", left("text", try_element_at("examples", lit(-1))["length"])
    )
    return chunks_df.repartition(
        get_shuffle_partitions(transcripts_df.sparkSession), "conv_id", "skip"
    )
