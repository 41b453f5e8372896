"""Reconstruct clean conversations from threads with quoted replies, using only DataFrame functions.

Each line is assigned a quote level, consecutive lines at the same level are joined into blocks, and blocks
are split into sentences. Sentences are hashed ignoring case, whitespace and punctuation, so a quote still
matches after being trimmed or rewrapped. Quoted sentences are then joined to the earlier messages they came from.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from opsloom.llm.arrays import let, running
from opsloom.llm.corpus import repartition_if_small, text_or_empty
from opsloom.llm.threads import compute_reading_order
from opsloom.operators.joins import join_null_safe, mark_existing
from opsloom.operators.ordered import Ordering
from opsloom.session import stage_to_parquet

# Matches the end of an email client's attribution line ("... wrote:") in English, German, French and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?iu)(\bwrote|\bwrites|\bschrieb\b[^:]{0,200}|\ba écrit|\bescribió)\s?:\s*+$"
)

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKER_PATTERN = r"^(?:[ \t]*+>)++"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"


def link_conversations(
    messages: DataFrame, *, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Strip quoted text from messages (`conv_id`, `turn`, `role`, `text`) and order them by reply structure.

    A message's parent is the earlier message in its conversation that it quotes at the shallowest level. Ties go
    to the most heavily quoted message, then the latest. If no quote matches, the parent is the previous message.
    Returns one row per message: `conv_id`, `position` in reading order (each message followed by its replies),
    `turn`, `role`, `parent_turn`, `depth`, `linked_by` (`quotation`, `sequence`, or null for the first message),
    the unquoted `text`, and `formatted` (role and text rendered with `template`). Fenced code is never a quote.

    Identical rows are deduplicated. Distinct messages with the same turn are ordered by hash, and null turns sort
    last. Rows with a null `conv_id` form one conversation. Null text is treated as empty, a null role is formatted
    as `unknown`, other columns are ignored, and empty input returns an empty result.
    """
    message_id = struct(
        xxhash64("conv_id", isnull("conv_id")).alias("thread"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("rank"),
        xxhash64("role", isnull("role"), "text").alias("tie"),
    )
    df = repartition_if_small(
        messages.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    ).withColumn("id", message_id)
    lines = _parse_lines(col("text"))

    numbered_df = stage_to_parquet(
        _number_messages(stage_to_parquet(df.select("id", "turn").distinct()))
    )
    replies_df = _find_reply_parents(
        df.select("id", inline(let(lines, _split_sentences)))
    )
    sources_df = numbered_df.selectExpr("id AS source", "number AS quoted")
    linked_df = stage_to_parquet(
        numbered_df.join(
            join_null_safe(replies_df, sources_df, ["source"], "inner"), "id", "left"
        ).selectExpr(
            "id",
            "id.thread",
            "number",
            "coalesce(quoted, nullif(number - 1, 0)) AS parent",
            "CASE WHEN quoted IS NOT NULL THEN 'quotation' WHEN number > 1 THEN 'sequence' END AS linked_by",
        )
    )
    parents_df = numbered_df.selectExpr(
        "id.thread", "number AS parent", "turn AS parent_turn"
    )
    positions_df = linked_df.join(
        compute_reading_order(linked_df), ["thread", "number"]
    ).join(parents_df, ["thread", "parent"], "left")

    formatted = format_string(template, coalesce("role", lit("unknown")), "text")
    return (
        df.withColumn("text", let(lines, _unquoted_text))
        .dropDuplicates(["id"])
        .join(positions_df, "id")
        .select(
            "conv_id",
            "position",
            "turn",
            "role",
            "parent_turn",
            "depth",
            "linked_by",
            "text",
        )
        .withColumn("formatted", formatted)
    )


def _parse_lines(text: Column) -> Column:
    """Parse text into one struct of quote `level` and `content` per line. Attribution lines are blanked."""

    def parse_line(line: Column, fence_count: Column) -> Column:
        markers = when(
            fence_count % 2 == 0, regexp_extract(line, _QUOTE_MARKER_PATTERN, 0)
        ).otherwise("")
        return struct(
            regexp_count(markers, lit(">")).alias("level"),
            substr(line, length(markers) + 1).alias("content"),
        )

    def parse_all(raw_lines: Column) -> Column:
        fence_counts = running(
            transform(raw_lines, lambda line: line.startswith("```").cast("int")),
            operator.add,
        )
        return zip_with(raw_lines, fence_counts, parse_line)

    def blank_attributions(lines: Column) -> Column:
        def blank_if_attribution(line: Column, i: Column) -> Column:
            next_line = get(lines, i + 1)
            next_content_line = when(
                trim(next_line.content) == "", get(lines, i + 2)
            ).otherwise(next_line)
            is_attribution = (
                next_content_line.level > line.level
            ) & line.content.rlike(ATTRIBUTION_PATTERN)
            return when(is_attribution, line.withField("content", lit(""))).otherwise(
                line
            )

        return transform(lines, blank_if_attribution)

    return let(let(split(text, r"\r?\n"), parse_all), blank_attributions)


def _unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, collapsing each quote between them into one empty line."""

    def is_quoted_or_empty(line: Column) -> Column:
        return (line.level > 0) | (line.content == "")

    def should_keep(line: Column, i: Column) -> Column:
        return ~is_quoted_or_empty(line) | ~is_quoted_or_empty(get(lines, i - 1))

    output_lines = transform(
        F.filter(lines, should_keep),
        lambda line: when(line.level == 0, line.content).otherwise(""),
    )
    return btrim(array_join(output_lines, "\n"), lit("\n"))


def _split_sentences(lines: Column) -> Column:
    """Split lines into sentence structs of quote `level`, `passage` (hash) and `weight` (alphanumeric length).

    `marked` flags sentences that still start with a quote marker, which can happen inside fenced code.
    """

    def prefix_block_start(line: Column, i: Column) -> Column:
        continues_block = get(lines, i - 1).level.eqNullSafe(line.level) & (
            trim(line.content) != ""
        )
        return concat(
            when(continues_block, " ").otherwise(format_string("\n%d ", line.level)),
            line.content,
        )

    def split_block(parts: Column) -> Column:
        def build_sentence(sentence: Column, normalized: Column) -> Column:
            level = parts[0].cast("int").alias("level")
            marked = sentence.rlike(r"^[\s`]*+>").alias("marked")
            return struct(
                level,
                xxhash64(normalized).alias("passage"),
                length(normalized).alias("weight"),
                marked,
            )

        def parse_sentences(delimited_text: Column) -> Column:
            normalized_text = regexp_replace(delimited_text, r"[^\p{L}\p{N}\n]+", "")
            return zip_with(
                split(delimited_text, "\n"),
                split(normalized_text, "\n"),
                build_sentence,
            )

        sentences = let(
            regexp_replace(lower(parts[1]), _SENTENCE_BREAK_PATTERN, "\n"),
            parse_sentences,
        )
        return F.filter(sentences, lambda sentence: sentence.weight > 0)

    blocks = array_remove(
        split(array_join(transform(lines, prefix_block_start), ""), "\n"), ""
    )
    return flatten(
        transform(blocks, lambda block: let(split(block, " ", 2), split_block))
    )


def _number_messages(messages_df: DataFrame) -> DataFrame:
    df = messages_df.select("id", "turn", "id.*")
    ordering = Ordering.fit(df, ["thread"], ["rank", "tie"])
    return ordering.running(df, "number", "sum", lit(1)).select("id", "turn", "number")


def _find_reply_parents(sentences_df: DataFrame) -> DataFrame:
    """Return the parent message, as `source`, for each message `id` with a matched quote.

    Equivalent to scoring every earlier message, but a reply is only joined to candidates that contain one of
    its `decisive` sentences. Common sentences, such as a shared footer, are looked up for those candidates only.
    """
    sentences_df = stage_to_parquet(
        _drop_pasted_quotes(stage_to_parquet(sentences_df)).distinct()
    ).select("*", "id.*")
    authored_df = sentences_df.where("level = 0").selectExpr(
        "thread", "passage", "id AS source"
    )
    quoted_df = stage_to_parquet(
        _with_pruning_bounds(_match_quoted_sentences(sentences_df), authored_df)
    )

    decisive_df = quoted_df.where("decisive").select(
        "id", "id.thread", "passage", "weight"
    )
    candidates_df = stage_to_parquet(
        join_null_safe(
            decisive_df,
            authored_df,
            ["thread", "passage"],
            "inner",
            expr("source < id"),
        )
        .groupBy("id", "source")
        .agg(F.sum("weight").alias("weight"))
    )
    non_decisive_df = candidates_df.drop("weight").join(
        quoted_df.where("NOT decisive").select("id", "passage", "weight"), "id"
    )
    extra_matches_df = join_null_safe(
        non_decisive_df, authored_df, ["source", "passage"], "left_semi"
    ).drop("passage")
    return (
        candidates_df.unionByName(extra_matches_df)
        .groupBy("id", "source")
        .agg(F.sum("weight").alias("weight"))
        .unionByName(quoted_df.select("id", "to_beat.*"))
        .groupBy("id")
        .agg(expr("max(struct(weight, source)).source AS source"))
    )


def _drop_pasted_quotes(sentences_df: DataFrame) -> DataFrame:
    """Drop quotes of earlier messages pasted inside fenced code, so they do not count as original text."""
    df = sentences_df.withColumn("thread", col("id.thread"))
    is_fenced_quote = expr("level = 0 AND marked")
    first_sources_df = (
        df.where("level = 0 AND NOT marked")
        .groupBy("thread", "passage")
        .agg(F.min("id").alias("source"))
    )
    unmatched_df = join_null_safe(
        df.where(is_fenced_quote),
        first_sources_df,
        ["thread", "passage"],
        "left_anti",
        expr("source < id"),
    )
    return df.where(~is_fenced_quote).unionByName(unmatched_df).drop("thread", "marked")


def _match_quoted_sentences(sentences_df: DataFrame) -> DataFrame:
    """Return quoted sentences with the count (`authors`) and most recent (`latest`) of their earlier source messages.

    Sentences with no earlier source are dropped. Of the rest, only each message's shallowest quote level is kept.
    """
    # Sort quotes before the message's own sentences so that a message never matches itself.
    df = sentences_df.withColumn("own", (col("level") == 0).cast("int"))
    ordering = Ordering.fit(df, ["thread", "passage"], ["rank", "tie", "own"])
    df = ordering.running(df, "latest", "max", when(col("own") == 1, col("id")))
    df = ordering.running(df, "authors", "sum", col("own"))
    return (
        df.where("level > 0 AND authors > 0")
        .withColumn("shallowest", F.min("level").over(Window.partitionBy("id")))
        .where("level = shallowest")
        .select("id", "passage", "weight", "authors", "latest")
    )


def _with_pruning_bounds(quoted_df: DataFrame, authored_df: DataFrame) -> DataFrame:
    """Add `to_beat`, a lower bound on the best (`weight`, `source`) score, and flag the `decisive` sentences.

    A message with no decisive sentence cannot exceed the bound, even on the recency tie-break (MaxScore;
    Turtle and Flood, 1995). The most frequent sentences are pruned first.
    """

    def make_score(weight: Column, source: Column) -> Column:
        return struct(weight.alias("weight"), source.alias("source"))

    reply_window = Window.partitionBy("id")
    frequency_window = reply_window.orderBy(desc("authors"), "passage").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # No later message can contain the entire quote, so this is the most likely source.
    likely_source_df = quoted_df.withColumn(
        "source", F.min("latest").over(reply_window)
    )
    likely_source_score = make_score(
        F.sum(when(col("held"), col("weight"))).over(reply_window), col("source")
    )
    latest_source_score = make_score(
        F.sum("weight").over(Window.partitionBy("id", "latest")), col("latest")
    )
    upper_bound = make_score(
        F.sum("weight").over(frequency_window), F.min("latest").over(frequency_window)
    )
    return (
        mark_existing(likely_source_df, authored_df, ["source", "passage"], "held")
        .withColumn("reached", greatest(likely_source_score, latest_source_score))
        .withColumn("to_beat", F.max("reached").over(reply_window))
        .select(
            "id",
            "passage",
            "weight",
            "to_beat",
            (upper_bound > col("to_beat")).alias("decisive"),
        )
    )
