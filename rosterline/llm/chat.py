"""Chat records of any known layout, formatted for training.

A record's nested field paths are hashed, and the hash selects a declarative
mapping to canonical turns.  The template marks where turns begin and end,
rewrites control strings inside texts so that they can be told apart and restored,
and notes which characters a model should learn to produce.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

TURN, END = "<|turn|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

#: Rewritten signs: the escape sign itself, then openings of control strings of common chat templates.
_ESCAPES = (("\\", "\\e", r"\\"), ("<", "\\l", r"<(?=\||/?s>|<?/?SYS>)"), ("[", "\\b", r"\[(?=/?(?:INST|AVAILABLE_TOOLS|TOOL_CALLS)\])"))


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout, and where its turns are.

    ``turns`` is the path of a list whose elements have a role and a text field,
    ``fields`` pairs roles with the paths of single texts.  In a layout with both, a
    single text comes before the list unless the list repeats it.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        listed = [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else []
        return sorted(listed + [p for _, p in self.fields])


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt with system", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("system and messages", turns="messages", role="role", text="content", fields=(("system", "system"),)),
    Layout("system and conversations", turns="conversations", role="from", text="value", fields=(("system", "system"),)),
    Layout("prompt and messages", turns="messages", role="role", text="content", fields=(("user", "prompt"),)),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Longer JSON texts must be readable: the parser refuses very long strings, which must not pass for an empty chat.
LENIENT_CHARS = 10_000_000
#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Sorted paths of a variant's fields, of those that some layout names."""
    lists = sorted({(x.turns, part) for x in layouts if x.turns for part in (x.role, x.text)})
    paths = {f"{one}[].{part}": f"$.{one}[0].{part}" for one, part in lists} | {p: f"$.{p}" for x in layouts for _, p in x.fields}
    return F.array_compact(F.array(*[
        F.when(F.try_variant_get(record, place, "variant").isNotNull(), F.lit(path)) for path, place in sorted(paths.items())]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(record: Column, layout: Layout) -> Column:
    """Canonical turns of a record of the given layout."""
    single = [_turn(F.lit(role), F.try_variant_get(record, f"$.{path}", "string")) for role, path in layout.fields]
    if not layout.turns:
        return F.array(*single)
    listed = F.try_variant_get(record, f"$.{layout.turns}", f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    turns = F.transform(listed, lambda t: _turn(F.coalesce(F.try_element_at(names, F.coalesce(t[layout.role], F.lit(""))), t[layout.role]), t[layout.text]))
    if not single:
        return turns
    return F.concat(F.filter(F.array(*single), lambda t: ~F.array_contains(turns, t)), turns)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add fingerprint, layout and turns (array of role and text) to records with a column named record.

    A record is a variant or a JSON text.  Texts inside a variant may be of any length
    that a variant holds; JSON over LENIENT_CHARS that cannot be read is an error.

    The fingerprint is the hash of the record's field paths; fields that no layout
    names do not count.  Records of an unknown layout, broken JSON and nulls get a
    null layout and no turns.  Null roles and texts become empty.
    """
    record = F.col("record")
    if not isinstance(records.schema["record"].dataType, VariantType):
        record = F.when(F.length(record) > LENIENT_CHARS, F.parse_json(record)).otherwise(F.try_parse_json(record))
    prints = records.withColumn("_parsed", record).withColumn("fingerprint", F.xxhash64(F.array_join(field_paths(F.col("_parsed"), layouts), "\n")))
    known = [(F.col("fingerprint") == F.xxhash64(F.lit("\n".join(x.paths()))), x) for x in layouts]
    choose = lambda value, rest: reduce(lambda chosen, one: F.when(one[0], value(one[1])).otherwise(chosen), reversed(known), rest)
    none = F.array().cast("array<struct<role: string, text: string>>")
    return (prints.withColumn("layout", choose(lambda x: F.lit(x.name), F.lit(None).cast("string")))
            .withColumn("turns", F.coalesce(choose(lambda x: _mapped(F.col("_parsed"), x), none), none)).drop("_parsed"))


def escaped(text: Column) -> Column:
    """The text without any control string; restored() gives it back."""
    for _, new, pattern in _ESCAPES:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(new.replace("\\", "\\\\")))
    return text


def restored(text: Column) -> Column:
    """The text that escaped() was given."""
    for sign, new, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(new), F.lit(sign))
    return text


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN), F.replace(escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))


def format_turns(chats: DataFrame) -> DataFrame:
    """Add formatted and loss_mask to chats with a column turns.

    loss_mask lists the stretches of formatted (start and end in code points, end
    exclusive) that hold what the assistant says, one for each of its turns.  Chats
    without turns have an empty text and mask.
    """
    pieces = F.transform("turns", lambda t: F.struct(_header(t["role"]).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == LEARNED_ROLE).alias("learned")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def advance(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct((end + len(END)).cast("long").alias("at"), F.when(piece["learned"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return (chats.withColumn("_pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""))
            .withColumn("loss_mask", F.aggregate("_pieces", start, advance, lambda seen: seen["spans"])).drop("_pieces"))


def read_turns(formatted: Column) -> Column:
    """Turns (role and text) of a formatted chat."""
    parts = F.filter(F.split(formatted, re.escape(END).replace("\\\n", "\n")), lambda p: p != "")
    head = lambda p: F.substring_index(p, "\n", 1)
    role: Callable[[Column], Column] = lambda p: restored(F.replace(F.substr(head(p), F.lit(len(TURN) + 1)), F.lit("\\n"), F.lit("\n")))
    return F.transform(parts, lambda p: F.struct(role(p).alias("role"), restored(F.substr(p, F.length(head(p)) + 2)).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask of a formatted chat, in order."""
    return F.array_join(F.transform(loss_mask, lambda s: restored(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format records (conv_id and record) and describe each result by what can be read back from it."""
    chats = format_turns(canonical_turns(records))
    turns = F.col("read")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("read"),
                         read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "layout"))
