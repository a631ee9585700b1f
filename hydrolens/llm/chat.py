"""Chat records of different layouts as one training format, with a loss mask.

Only Spark's own functions are used.  A record's nested field paths are hashed;
the hash picks the declared mapping that turns the record into canonical turns
of role and text.  Turns are then written with control strings between them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"

# The JSON reader's own limit is 20 million characters in a text.
JSON_OPTIONS = {"maxStringLen": str(2 ** 31 - 1)}
START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Field paths that a record has, the type to read it with and its turns in SQL, as ``r``."""

    paths: tuple[str, ...]
    schema: str
    turns: str

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()


def _pair(user: str, assistant: str) -> str:
    return (f"array(named_struct('role', 'user', 'text', {user}), "
            f"named_struct('role', 'assistant', 'text', {assistant}))")


_SPEAKER = "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END"
_TASK = "concat_ws('\n\n', r.instruction, nullif(r.input, ''))"

LAYOUTS = [
    Layout(("messages[].content", "messages[].role"), "messages array<struct<role:string,content:string>>",
           "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "conversations array<struct<`from`:string,value:string>>",
           f"transform(r.conversations, m -> named_struct('role', {_SPEAKER}, 'text', m.value))"),
    Layout(("prompt", "completion"), "prompt string, completion string", _pair("r.prompt", "r.completion")),
    Layout(("prompt", "response"), "prompt string, response string", _pair("r.prompt", "r.response")),
    Layout(("instruction", "output"), "instruction string, output string", _pair("r.instruction", "r.output")),
    Layout(("instruction", "input", "output"), "instruction string, input string, output string",
           _pair(_TASK, "r.output")),
]


def fingerprint(record: Column) -> Column:
    """SHA-256 of the nested field paths that a JSON record has, among those that layouts know.

    A list's paths are those of all its elements together, so a field that is
    missing from some of them still counts; fields that no layout knows do not.
    """
    fields = F.from_json(record, "map<string,string>", JSON_OPTIONS)

    def paths(fields: Column) -> Column:
        found = []
        for path in sorted({path for layout in LAYOUTS for path in layout.paths}):
            outer, _, field = path.partition("[].")
            has = F.array_contains(F.map_keys(fields), outer)
            if field:
                elements = F.from_json(fields[outer], "array<map<string,string>>", JSON_OPTIONS)
                has = has & F.exists(elements, lambda e: F.array_contains(F.map_keys(e), field))
            found.append(F.when(has, F.lit(path)))
        return F.sha2(F.concat_ws("\n", *found), 256)
    return F.transform(F.array(fields), paths)[0]


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add the column ``turns``: role and text of every turn of a JSON record, in order.

    Missing roles and texts become empty.  Records that are null, are not valid
    JSON or have no known layout get null turns.  A column ``turns`` is replaced.
    """
    turns, options = F.lit(None).cast(TURNS), ", ".join(f"'{name}', '{value}'" for name, value in JSON_OPTIONS.items())
    for layout in LAYOUTS:
        read = F.expr(f"transform(array(from_json(`{record}`, '{layout.schema}', map({options}))), r -> {layout.turns})[0]")
        turns = F.when(F.col("_layout") == layout.fingerprint, read).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("_layout", fingerprint(F.col(record))).withColumn("turns", filled).drop("_layout")


def escaped(text: Column) -> Column:
    """A backslash more in every ``<|``, ``<\\|`` and so on, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``segments`` for ``turns``: pieces of output text, each with whether it counts for the loss.

    The pieces joined are the formatted conversation.  Only the texts of
    assistant turns count.  Control strings inside roles and texts are escaped,
    as are line ends in roles.  Null turns give no segments.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(F.replace(escaped(turn["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            (escaped(turn["text"]), turn["role"] == "assistant"), (F.lit(END), F.lit(False)))])
    return records.withColumn("segments", F.coalesce(
        F.flatten(F.transform("turns", pieces)), F.array().cast("array<struct<text:string,loss:boolean>>")))


def formatted(segments: Column | str) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns that a formatted conversation was made of."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.substring(head, F.lit(len(START) + 1), F.length(head))
        return F.struct(
            unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))).alias("role"),
            unescaped(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"))
    pieces = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format JSON records with ``conv_id`` and ``record``, and sum up what can be read back from the output.

    Per record: conv_id, n_turns, SHA-256 of the turns read from the formatted
    text (role, line end, text, line end), length and SHA-256 of the text that
    counts for the loss, and the length of the formatted text.
    """
    done = format_turns(canonical_turns(records)).select("conv_id", "segments", formatted("segments").alias("text"))
    done = done.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
