"""Chat transcripts rebuilt from event logs and rendered for training.

A chat service logs what happened, not what the conversation looks like in the
end: answers arrive in deltas, users edit what they wrote, answers are
generated again. The log is partitioned by conversation, sorted by sequence and
folded into final messages, which are then rendered with turn markers.

The markers are ``<|im_start|>role``, a line break, the text, and
``<|im_end|>``. Texts cannot imitate them: inside roles and texts every ``<|``
is escaped, and ``unescape`` restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: The character that begins an escape, and what follows it for each escaped thing.
ESCAPE = "␛"
SELF, SPLIT, LINE = ESCAPE + "0", ESCAPE + "1", ESCAPE + "2"

#: Events that replace what their message said before; any other event adds to it.
REPLACING = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` without ``<|``, so that it holds no marker."""
    return F.replace(F.replace(text, F.lit(ESCAPE), F.lit(SELF)), F.lit("<|"), F.lit(f"<{SPLIT}|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit(SPLIT), F.lit("")), F.lit(SELF), F.lit(ESCAPE))


def final_messages(events: DataFrame) -> DataFrame:
    """Folds events (conversation, sequence, message, kind, role, text) into messages.

    An ``edit`` or ``regenerate`` event discards what its message held before;
    every other kind adds its text. Texts join in sequence order. A message
    stands where its first event stands and has the role of its first event
    that names one. Null texts and roles count as empty, events without a
    sequence come last, and ties sort by role and text.

    Returns (conversation, place, role, text).
    """
    place = F.struct(F.col("sequence").isNull().alias("late"), "sequence")
    replaces = F.col("kind").isin(*REPLACING)
    text = F.coalesce("text", F.lit(""))
    folded = events.groupBy("conversation", "message").agg(
        F.min(place).alias("place"),
        F.max(F.when(replaces, place)).alias("reset"),
        F.min_by("role", F.when(F.col("role").isNotNull(), place)).alias("role"),
        F.array_sort(F.collect_list(F.struct(place.alias("place"), text.alias("text")))).alias("parts"),
    )
    kept = F.filter("parts", lambda part: F.col("reset").isNull() | (part.place >= F.col("reset")))
    said = F.array_join(F.transform(kept, lambda part: part.text), "")
    return folded.select("conversation", "place", F.coalesce("role", F.lit("")).alias("role"), said.alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its transcript in ``segments`` (text, loss).

    The transcript is the segments' texts put together. The loss mask covers the
    segments with ``loss`` set: the escaped texts of ``trained_role``, without
    markers. A transcript is one value, so a conversation must fit into one
    (2 GB); conversations themselves spread over all tasks.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    grouped = messages.groupBy("conversation").agg(turns.alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(escape(turn.role), F.lit("\n"), F.lit(LINE))
        parts = [
            (F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            (escape(turn.text), turn.role == trained_role),
            (F.lit(END), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return grouped.select("conversation", F.flatten(F.transform("turns", segments)).alias("segments"))


def transcript(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda part: part.text), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda part: part.loss), lambda part: part.text), ""))


def read_turns(formatted: Column) -> Column:
    """Parses a transcript back into its turns: an array of (role, text)."""
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda body: body != "")

    def turn(body: Column) -> Column:
        head = F.substring_index(body, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE), F.lit("\n"))
        text = F.substr(body, F.length(head) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)
