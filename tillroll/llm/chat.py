"""Convert a chat event log to training samples by folding events into messages and applying a chat template.

The log has one row per event: `conv_id`, `seq` (sequence number within the conversation), `turn` (index of the
message it applies to), `kind`, `role` and `text`. Only built-in Spark functions are used.

The log is partitioned by conversation, and long conversations are split further into parts of consecutive turns.
Each part is folded and rendered independently, so task and row sizes do not grow with conversation length.
"""

import codecs
import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import materialize_and_release

MESSAGE = "message"  # starts a turn with its role and initial text
DELTA = "delta"  # appends streamed text to the turn
EDIT = "edit"  # replaces the turn's text without affecting other turns
REGENERATE = "regenerate"  # restarts the turn and discards the later turns that followed the old version
DELETE = "delete"  # removes the turn until another event restarts it
EVENT_KINDS = (MESSAGE, REGENERATE, DELTA, EDIT, DELETE)

# Default number of turns per conversation part.
MAX_TURNS = 256

_PART_KEYS = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as `start`, role, `separator`, text and `end`.

    These markers and the `reserved` tokenizer strings are escaped to prevent special token injection: a backslash is
    inserted after the token's first character, even if it is already escaped. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        tokens = self._controls()
        special_chars = {"\\", *(token[:1] for token in tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or special_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "control strings need an opening character that, like the backslash, occurs nowhere else"
            )
        if sum(token.startswith(prefix) for token in tokens for prefix in tokens) > len(
            tokens
        ):
            raise ValueError("no control string may be the beginning of another")

    def escape(self, text: Column) -> Column:
        """Escape special tokens in `text`.

        Most texts contain no token's first character, so a cheap byte search is used to skip the regex.
        """
        may_contain_token = reduce(
            operator.or_,
            map(text.contains, sorted({token[0] for token in self._controls()})),
        )
        return F.when(
            may_contain_token, F.regexp_replace(text, self._opening(r"\\*+"), r"$0\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = F.regexp_replace(text, "(" + self._opening(r"\\++") + r")\\", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of `(role, text)` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = F.substr(header, F.lit(len(self.start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _opening(self, escape_pattern: str) -> str:
        """Build a regex matching a special token's first character when `escape_pattern` and the rest follow it."""
        token_parts = (
            (re.escape(token[0]), re.escape(token[1:])) for token in self._controls()
        )
        return "|".join(
            f"{first}(?={escape_pattern}{rest})" for first, rest in token_parts
        )


def format_log(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_end: bool = False,
    max_turns: int | None = MAX_TURNS,
) -> DataFrame:
    """Return the same rows as `render(fold_events(events_df))`, shuffling the text once instead of twice."""
    return _render_parts(
        _fold_parts(events_df, max_turns), template, trained_role, train_on_end
    )


def fold_events(events_df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Reduce an event log to its final messages (`conv_id`, `turn`, `role`, `text`), regardless of arrival order.

    Duplicate events are applied once. Ties on `seq` are broken by turn, `EVENT_KINDS` order, role and text, and a
    null `seq` sorts last. A null `conv_id` or `turn` is a regular key, and null text is treated as empty.
    Each turn takes the last non-null role among its events, or null if there is none. Unknown event kinds are ignored.
    `max_turns` controls how many turns are processed together and does not affect the result.
    """
    return _fold_parts(events_df, max_turns).drop("part")


def render(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_end: bool = False,
    max_turns: int | None = MAX_TURNS,
) -> DataFrame:
    """Render messages into one row per conversation part: `conv_id`, `part`, `formatted` and `loss_spans`.

    Messages are assigned to part `turn // max_turns`; those with a null turn go to a final null part. Concatenating
    the parts in order gives the full conversation. `max_turns=None` puts it all in part 0, with no limit on row size.

    Each span holds the zero-based `start` and the `length`, in code points, of one `trained_role` message's text,
    including its end marker if `train_on_end` is set. Messages are ordered by `turn` (nulls last), then role and
    text. A null role or text is rendered as an empty string.
    """
    return _render_parts(
        messages_df.withColumn("part", _part_index(max_turns)),
        template,
        trained_role,
        train_on_end,
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the concatenated, unescaped text covered by the loss spans of a `render` output row.

    The sample is encoded once as fixed-width UTF-32, so each span can be located without scanning the preceding text.
    """

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = F.substring(encoded, 4 * span["start"] + 1, 4 * span["length"])
            return template.unescape(
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return F.array_join(F.transform("loss_spans", decode_span), "")

    return F.transform(F.array(F.encode("formatted", "UTF-32")), extract_spans)[0]


def _part_index(max_turns: int | None) -> Column:
    if max_turns is None:
        return F.lit(0).cast("long")
    if max_turns < 1:
        raise ValueError(f"a part must hold at least one turn, got {max_turns}")
    turn = F.col("turn")
    return F.call_function("div", turn, F.lit(max_turns)) - (turn % max_turns < 0).cast(
        "long"
    )


def _event_order_key() -> Column:
    """Return a sort key that orders events by `seq`, nulls last."""
    return F.struct(F.isnull("seq").alias("unnumbered"), "seq")


def _earlier_regenerations(log_df: DataFrame) -> DataFrame:
    """Return each part's cutoff: the `_event_order_key` of the latest regenerate event in any earlier part.

    Events before the cutoff are invalidated. This is the only dependency between parts. Parts with no earlier
    regeneration, including single-part conversations, are omitted.
    """
    latest_regeneration = F.max(F.when(F.col("kind") == REGENERATE, _event_order_key()))
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("part"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = log_df.groupBy(*_PART_KEYS).agg(latest_regeneration.alias("latest"))
    cutoffs_df = parts_df.select(
        F.struct(*_PART_KEYS).alias("cut_part"),
        F.max("latest").over(preceding_window).alias("cut"),
    )
    return materialize_and_release(
        cutoffs_df.where(F.isnotnull("cut")), "regenerations"
    )


def _fold_parts(events_df: DataFrame, max_turns: int | None) -> DataFrame:
    kind = F.col("kind")
    turn_order = F.asc_nulls_last("turn")
    position = F.col("position")
    log_df = events_df.select(
        "conv_id",
        _part_index(max_turns).alias("part"),
        "seq",
        "turn",
        "kind",
        "role",
        "text",
    )
    log_df = log_df.where(kind.isin(*EVENT_KINDS))
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), kind)
    event_window = Window.partitionBy(*_PART_KEYS).orderBy(
        F.asc_nulls_last("seq"), turn_order, precedence, "role", "text"
    )
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(turn_order)
    last_restart = F.max(F.when(kind != DELTA, position)).over(
        Window.partitionBy(*_PART_KEYS, "turn")
    )
    is_current = (position >= F.zeroifnull("restart")) & ~F.col("void")
    text_chunks = F.sort_array(
        F.collect_list(F.when(is_current, F.struct(position, "text")))
    )
    return (
        log_df.join(
            _earlier_regenerations(log_df),
            F.struct(*_PART_KEYS) == F.col("cut_part"),
            "left",
        )
        .select(
            *log_df.columns,
            (F.isnotnull("cut") & (_event_order_key() < F.col("cut"))).alias("void"),
        )
        .withColumn("position", F.dense_rank().over(event_window))
        .dropDuplicates([*_PART_KEYS, "position"])
        .withColumn(
            "branch", F.max(F.when(kind == REGENERATE, position)).over(turn_window)
        )
        .where((position >= F.zeroifnull("branch")) | F.isnotnull("role"))
        .withColumn("restart", F.greatest(last_restart, "branch"))
        .groupBy(*_PART_KEYS, "turn")
        .agg(
            F.max_by("role", F.when(F.isnotnull("role"), position)).alias("role"),
            F.array_join(text_chunks["text"], "").alias("text"),
            (F.bool_or(is_current) & ~F.bool_or(is_current & (kind == DELETE))).alias(
                "stands"
            ),
        )
        .where("stands")
        .drop("stands")
    )


def _render_parts(
    messages_df: DataFrame,
    template: ChatTemplate,
    trained_role: str,
    train_on_end: bool,
) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(
        F.lit(template.start), template.escape(role), F.lit(template.separator)
    )
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    rendered_length = F.sum(F.length("header") + F.length("body") + len(template.end))
    span = F.struct(
        (F.col("ends_at") - len(template.end) - F.length("body"))
        .cast("int")
        .alias("start"),
        (F.length("body") + len(template.end) * train_on_end).alias("length"),
    )
    turn = F.concat("header", "body", F.lit(template.end)).alias("turn")
    formatted = F.array_join(
        F.sort_array(F.collect_list(F.struct("ends_at", turn)))["turn"], ""
    )
    return (
        messages_df.withColumns({"header": header, "body": template.escape(text)})
        .withColumn(
            "ends_at",
            rendered_length.over(
                turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn("span", F.when(F.col("role") == trained_role, span))
        .groupBy(*_PART_KEYS)
        .agg(
            formatted.alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
