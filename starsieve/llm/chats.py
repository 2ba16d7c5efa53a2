"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.expressions import evaluate_once
from starsieve.operators.joins import join_lookup
from starsieve.operators.ordering import add_row_numbers
from starsieve.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens for a chat format such as ``<s>[INST]user[/INST]Hi[MORE]Anyone?</s>``.

    A control token inside a role or text is escaped by inserting a backslash after its first
    character. If backslashes are already there, one more is added. Other text is unchanged.
    """

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    next_turn: str = "[MORE]"
    end: str = "</s>"

    def __post_init__(self):
        tokens = astuple(self)
        reserved_chars = {"\\", *(token[:1] for token in tokens)}
        if (
            any(len(token) < 2 or token[0] == "\\" for token in tokens)
            or any(reserved_chars & set(token[1:]) for token in tokens)
            or any(token.startswith(other) for token, other in permutations(tokens, 2))
        ):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlap."
            )

    def _pattern(self, escape_pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(token[0])}){escape_pattern}(?=\\*+{re.escape(token[1:])})"
            for token in astuple(self)
        )

    def escape(self, text: Column) -> Column:
        """Escape every control token in the text."""
        return F.regexp_replace(text, self._pattern(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, rf"(?=\\)(?:{self._pattern(r'\\')})", "")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Render the rows (``turn``, ``role``, ``text``) of each ``conv_id`` as ``formatted`` text.

    Consecutive turns with the same role are merged into one message, separated by ``next_turn``.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each
    assistant text. To bound group size, a conversation yields one row per ``segment`` of
    ``segment_turns`` turns, regardless of turn numbering, so only very long ones are split.

    Null roles and texts are treated as empty, null turn numbers sort first, and ties are broken by
    role, then text. Duplicate rows count as separate turns, and rows with a null id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    segments_df = _assign_segments(
        turns_df.select("conv_id", "turn", role, text), segment_turns
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    chats_df = segments_df.groupBy("conv_id", "segment").agg(
        sorted_turns.alias("turns")
    )

    def get_role(index: Column) -> Column:
        return F.get("turns", index)["role"]

    def merge_turns(start: Column, stop: Column) -> Column:
        message_turns = F.slice("turns", start + 1, stop - start)
        name = template.escape(get_role(start))
        return F.struct(
            F.concat(F.lit(template.role_open), name, F.lit(template.role_close)).alias(
                "header"
            ),
            F.transform(
                message_turns, lambda turn: template.escape(turn["text"])
            ).alias("texts"),
            (get_role(start) == "assistant").alias("learnt"),
        )

    def add_delimiters(message: Column) -> Column:
        """Return each turn of a message with its prefix and suffix."""
        last_index = F.size(message["texts"]) - 1
        return F.transform(
            message["texts"],
            lambda body, index: F.struct(
                F.when(index == 0, message["header"])
                .otherwise(template.next_turn)
                .alias("before"),
                body.alias("body"),
                F.when(index == last_index, template.end).otherwise("").alias("after"),
                message["learnt"].alias("learnt"),
            ),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["before"], turn["body"], turn["after"])

    def build_loss_span(turn: Column, offset: Column) -> Column:
        start = offset + len(template.begin) + F.length(turn["before"])
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        return F.when(turn["learnt"], span)

    indices = F.sequence(F.lit(0), F.size("turns"))
    bounds = F.filter(
        indices, lambda index: ~get_role(index).eqNullSafe(get_role(index - 1))
    )
    count = F.size("bounds") - 1
    messages = F.zip_with(
        F.slice("bounds", 1, count), F.slice("bounds", 2, count), merge_turns
    )
    chats_df = chats_df.withColumn("bounds", bounds)
    chats_df = chats_df.withColumn(
        "pieces", F.flatten(F.transform(messages, add_delimiters))
    )
    offsets = _prefix_sums(
        F.transform("pieces", lambda turn: F.length(render_turn(turn)))
    )
    messages_text = F.array_join(F.transform("pieces", render_turn), "")
    return chats_df.select(
        "conv_id",
        "segment",
        F.concat(F.lit(template.begin), messages_text).alias("formatted"),
        F.array_compact(F.zip_with("pieces", offsets, build_loss_span)).alias(
            "loss_spans"
        ),
        count.alias("n_messages"),
    )


def parse_turns(
    text_col: str = "formatted", template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text back into an ordered array of (``role``, ``text``) turns."""

    def parse_message(message: Column) -> Column:
        def build_turns(parts: Column) -> Column:
            role = template.unescape(
                F.substring_index(parts[0], template.role_open, -1)
            )
            return F.transform(
                F.split(parts[1], re.escape(template.next_turn)),
                lambda text: F.struct(
                    role.alias("role"), template.unescape(text).alias("text")
                ),
            )

        return evaluate_once(
            F.split(message, re.escape(template.role_close)), build_turns
        )

    messages = F.array_remove(F.split(text_col, re.escape(template.end)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(
    text_col: str = "formatted",
    spans_col: str = "loss_spans",
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning up to it.
    def extract(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
        return template.unescape(
            F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), span_bytes), "UTF-32")
        )

    return evaluate_once(
        F.encode(text_col, "UTF-32"),
        lambda utf32: F.transform(spans_col, lambda span: extract(utf32, span)),
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums to reconcile against the source.

    Returns, per ``conv_id``, the turn count, the SHA-256 of the newline-terminated roles and texts,
    the length and SHA-256 of the text in the loss spans, and the formatted length.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(extract_loss_texts(template=template), "")
    segments_df = formatted_df.withColumn(
        "turns", parse_turns(template=template)
    ).select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        loss_text.alias("learnt"),
    )

    def concat_ordered(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        )

    # Only multi-segment conversations need to be aggregated before hashing.
    split_ids_df = materialize(
        formatted_df.where("segment > 0").select("conv_id").distinct()
    )
    single_segment_df, multi_segment_df = (
        join_lookup(
            segments_df, split_ids_df, "conv_id", how, null_safe=True, stored=True
        )
        for how in ("anti", "semi")
    )
    merged_df = multi_segment_df.groupBy("conv_id").agg(
        F.sum("n_turns"),
        F.sum("formatted_chars"),
        concat_ordered("lines"),
        concat_ordered("learnt"),
    )
    conversations_df = single_segment_df.drop("segment").union(merged_df)
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` column, ranking only oversized conversations with a distributed sort."""
    counts_df = turns_df.groupBy("conv_id").count()
    oversized_df = materialize(
        counts_df.where(F.col("count") > segment_turns).select("conv_id")
    )
    first_segment = F.lit(0).cast("long")
    if oversized_df.isEmpty():
        return turns_df.withColumn("segment", first_segment)

    short_df, long_df = (
        join_lookup(turns_df, oversized_df, "conv_id", how, null_safe=True, stored=True)
        for how in ("anti", "semi")
    )
    # Use the source partition id as the last sort key so duplicates can span range partitions.
    long_df = long_df.withColumn("origin", F.spark_partition_id())
    ranked_df = add_row_numbers(long_df, "rank", long_df.columns)
    start_ranks_df = ranked_df.groupBy("conv_id").agg(F.min("rank").alias("start"))
    segmented_df = join_lookup(
        ranked_df, start_ranks_df, "conv_id", null_safe=True
    ).select(
        *turns_df.columns,
        F.expr(f"(rank - start) DIV {segment_turns}").alias("segment"),
    )
    return short_df.withColumn("segment", first_segment).unionByName(segmented_df)


def _prefix_sums(sizes: Column) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""

    def append_sum(acc: Column, size: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + size)

    return F.aggregate(sizes, F.array(F.lit(0)), append_sum)
