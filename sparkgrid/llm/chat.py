"""Bring chat records of many layouts into turns, and format them for training.

The nested field paths that a record fills are hashed to a fingerprint, and the
fingerprint selects a declared mapping to canonical (role, text) turns.  Only built-in
functions are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: the paths it fills, those it may fill, and SQL for its turns."""

    name: str
    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()

    def variants(self) -> Iterator[tuple[str, ...]]:
        for n in range(len(self.optional) + 1):
            for more in combinations(self.optional, n):
                yield tuple(sorted(self.paths + more))


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


def _list(column: str, role: str, text: str) -> str:
    return f"transform({column}, m -> named_struct('role', m.{role}, 'text', m.{text}))"


LAYOUTS = (
    Layout("turn", (), "array(named_struct('role', role, 'text', text))", ("role", "text")),
    Layout("prompt", ("prompt", "completion"), _pair("prompt", "completion")),
    Layout("response", ("prompt", "response"), _pair("prompt", "response")),
    Layout("question", ("question", "answer"), _pair("question", "answer")),
    Layout("instruction", ("instruction", "output"), _pair("instruction", "output")),
    Layout(
        "instruction with input",
        ("instruction", "input", "output"),
        _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output"),
    ),
    Layout("messages", ("messages[].role", "messages[].content"), _list("messages", "role", "content")),
    Layout("from and value", ("conversations[].from", "conversations[].value"), _list("conversations", "from", "value")),
)
#: Names that some layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks a step into an array."""
    found = []
    for f in schema.fields:
        path, kind = prefix + f.name, f.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        found += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return found


def _fingerprint(paths: Sequence[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(paths)))


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The turns of a record, or null where it fits no layout.

    Columns that no layout names don't count.  Rows of one table may differ in layout, as
    after a union by name: only the columns that a row fills enter its fingerprint.
    """
    there = set(field_paths(records.schema))
    usable = [x for x in layouts if there.issuperset(x.paths + x.optional)]
    known = sorted({p for x in usable for p in x.paths + x.optional})
    top = {p: p.split(".")[0].removesuffix("[]") for p in known}
    filled = F.concat_ws("\n", *(F.when(F.col(f"`{top[p]}`").isNotNull(), F.lit(p)) for p in known))
    mark, turns = F.xxhash64(filled), F.lit(None).cast(TURNS)
    for x in reversed(usable):
        fits = mark.isin(*(_fingerprint(v) for v in x.variants()))
        turns = F.when(fits, F.expr(x.turns).cast(TURNS)).otherwise(turns)
    return turns


def gather_turns(records: DataFrame, key: str, order: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row (key, turns) for each conversation whose rows hold its turns.

    Rows go by ``order``, nulls first, ties by role and text; repeated rows stay.  Rows
    with a null key are one conversation.  Rows of no known layout add no turn.
    """
    rows = records.select(F.col(key), F.col(order).alias("_at"), canonical_turns(records, layouts).alias("_turns"))
    parts = F.sort_array(F.collect_list(F.struct("_at", "_turns")))
    return rows.groupBy(key).agg(
        F.flatten(F.filter(F.transform(parts, lambda p: p["_turns"]), lambda t: t.isNotNull())).alias("turns")
    )


START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|`` and so on: no control string is left."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def segments(turns: Column) -> Column:
    """The formatted conversation in pieces (text, loss); only assistant texts bear loss.

    Null roles and texts count as empty; a conversation without turns has no pieces.
    """

    def pieces(turn: Column) -> Column:
        role = turn["role"]
        for name, canonical in ROLES.items():
            role = F.when(turn["role"] == name, F.lit(canonical)).otherwise(role)
        return F.array(
            F.struct(F.concat(F.lit(START), escape(role), F.lit(ROLE_END)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), F.coalesce(role == "assistant", F.lit(False)).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, pieces))


def join_texts(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parse(formatted: Column) -> Column:
    """Read the turns back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")

    def turn(block: Column) -> Column:
        at = F.instr(block, ROLE_END)
        return F.struct(
            unescape(F.substring(block, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
            unescape(F.substring(block, at + len(ROLE_END), F.length(block))).alias("text"),
        )

    return F.transform(blocks, turn)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` (text, loss) and their joined text ``formatted`` to rows with ``turns``."""
    parts = conversations.withColumn("segments", segments(F.col("turns")))
    return parts.withColumn("formatted", join_texts(F.col("segments")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the turns of each ``conv_id`` and digest what the formatted text gives back."""
    chats = format_chats(gather_turns(conversations, "conv_id", "turn")).select(
        "conv_id",
        "formatted",
        parse(F.col("formatted")).alias("back"),
        F.filter("segments", lambda s: s["loss"]).alias("learned"),
    )
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("learned", lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
