"""Chat formatting by prefix-target expansion, in built-in functions only.

A turn is written as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Inside a text, every ``<|`` gets a
backslash in the middle, as does every such pair that already has some, so no text can forge a
marker and every text can be restored. Roles are percent-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from gaugehouse.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
REPLY_ROLE = "assistant"

_PART_KEYS = ("conv_id", "part", "n_parts")


def escape_markers(text: Column) -> Column:
    """The text with nothing left in it that could start a marker."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """The inverse of `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(
    turns: DataFrame, *, keep_unanswered: bool = False, task_chars: int = 2**26
) -> DataFrame:
    """One training example per assistant turn: all turns up to it, with only its text trainable.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``n_turns``, the formatted ``text``, the loss mask as the code points
    from ``loss_start`` up to ``loss_end``, counted from 0, and whether the example ``is_longest``
    in its conversation. With ``keep_unanswered``, a conversation that does not end on a reply is
    also given whole, with an empty mask.

    A null role or text is empty, null turn numbers come last, and ties go by role and text. A
    repeated row is a turn of its own. Rows without an id form one conversation, and no rows give no
    examples. Nothing is truncated, so a conversation must fit in one string, its last example.
    Its examples grow with the square of its length, so they are made in ``n_parts`` tasks of about
    ``task_chars`` each; ``part`` tells in which.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *(coalesce(col(name), lit("")).alias(name) for name in ("role", "text")),
    )
    order = Window.partitionBy(*_PART_KEYS).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_reply = col("role") == REPLY_ROLE
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    written = concat(header, "escaped", lit(TURN_END))
    placed = (
        _replicate_to_parts(rows, task_chars)
        .repartition(*_PART_KEYS)
        .withColumn("escaped", escape_markers(col("text")))
        .withColumns(
            {
                "n_turns": row_number().over(order),
                "n_replies": count_if(is_reply).over(so_far),
                "loss_end": F.sum(length(written)).over(so_far) - len(TURN_END),
                "is_last": lead("role").over(order).isNull(),
                "all_replies": count_if(is_reply).over(whole),
            }
        )
    )
    is_last_reply = is_reply & (col("n_replies") == col("all_replies"))
    is_longest = col("is_last") if keep_unanswered else is_last_reply
    is_target = (is_reply | is_longest) & (
        col("n_replies") % col("n_parts") == col("part")
    )
    loss_start = col("loss_end") - when(is_reply, length("escaped")).otherwise(0)
    target = struct(
        "n_turns",
        loss_start.alias("loss_start"),
        "loss_end",
        is_longest.alias("is_longest"),
    )
    transcripts = placed.groupBy(*_PART_KEYS).agg(
        _joined(collect_list(struct("n_turns", written.alias("piece")))).alias(
            "transcript"
        ),
        collect_list(when(is_target, target)).alias("targets"),
    )
    return transcripts.select(*_PART_KEYS, "transcript", inline("targets")).select(
        "conv_id",
        col("n_turns").cast("long"),
        left("transcript", (col("loss_end") + len(TURN_END)).cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        "is_longest",
        "part",
        "n_parts",
    )


def _replicate_to_parts(rows: DataFrame, task_chars: int) -> DataFrame:
    """Add ``n_parts`` and ``part``; only a long conversation has several parts."""
    n_replies = count_if(col("role") == REPLY_ROLE)
    n_chars = F.sum(octet_length("text") + len(TURN_START + TURN_END))
    n_parts = least(n_replies, ceil(n_chars / (2 * task_chars) * n_replies))
    # As a struct, a null id is a key like any other.
    rows = rows.withColumn("conversation", struct("conv_id"))
    long = (
        rows.groupBy("conversation").agg(n_parts.alias("n_parts")).filter("n_parts > 1")
    )
    sized = lookup_join(rows, long, ["conversation"], "left", spread=["turn"])
    parts = sequence(lit(0), col("n_parts") - 1)
    return sized.fillna({"n_parts": 1}).withColumn("part", explode(parts))


def _joined(numbered_pieces: Column | str) -> Column:
    return array_join(sort_array(numbered_pieces)["piece"], "")


def parse_turns(text: Column) -> Column:
    """The original ``role`` and ``text`` of each turn in a formatted text."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(turn, length(role) + 2)
        return struct(
            url_decode(role).alias("role"), unescape_markers(body).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(text, lit(pattern)), parse)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples really hold, to compare with the source before training.

    ``n_turns`` and ``turns_sha256`` describe the turns parsed from its longest example,
    ``loss_chars`` and ``loss_sha256`` the text under all its loss masks, in order, and
    ``formatted_chars`` is the length of all its examples.
    """
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    parsed = examples.select(
        *_PART_KEYS,
        length("text").alias("formatted_chars"),
        unescape_markers(substr("text", start + 1, end - start)).alias("piece"),
        when(col("is_longest"), parse_turns(col("text"))).alias("turns"),
    )
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    described = parsed.withColumns(
        {
            "n_turns": array_size("turns").cast("long"),
            "turns_sha256": sha2(array_join(lines, ""), 256),
            "loss_chars": length("piece"),
            "n_examples": lit(1),
        }
    )
    figures = [
        *(F.max(name).alias(name) for name in ("n_turns", "turns_sha256")),
        *(
            F.sum(name).alias(name)
            for name in ("loss_chars", "formatted_chars", "n_examples")
        ),
    ]
    pieces = collect_list(struct("formatted_chars", "piece"))
    # A conversation of one part is digested where it was formatted; only others move their replies.
    parts = described.groupBy(*_PART_KEYS).agg(
        *figures,
        when(col("n_parts") == 1, sha2(_joined(pieces), 256)).alias("digest"),
        when(col("n_parts") > 1, pieces).alias("pieces"),
    )
    digest = coalesce(
        F.max("digest"), sha2(_joined(flatten(collect_list("pieces"))), 256)
    )
    return parts.groupBy("conv_id").agg(
        *figures[:3], digest.alias("loss_sha256"), *figures[3:]
    )
