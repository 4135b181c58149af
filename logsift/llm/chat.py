"""Chat formatting: conversations to training text with a loss mask, by a declarative template."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles bear loss, and in which order roles may follow each other.

    ``order`` maps a state, which is the role of the turn before or ``start``,
    to the roles that may come next.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )


CHATML = ChatTemplate()


def escape_markers(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` ..., so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """The inverse of :func:`escape_markers`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _follows_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine; true if it never gets stuck."""
    steps = [F.lit(f"{state}>{role}") for state, after in template.order.items() for role in after]
    start, stuck = F.lit("start"), F.lit("")
    end = F.aggregate(roles, start, lambda state, role: F.when(F.array_contains(F.array(*steps), F.concat(state, F.lit(">"), role)), role).otherwise(stuck))
    return end != stuck


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted``, ``segments`` and ``valid``.

    ``segments`` cuts ``formatted`` into pieces of ``text`` with a ``loss``
    flag; only the texts of the template's loss roles bear loss, not the marks
    around them. Marks inside a text are escaped, and roles are URL-encoded, so
    :func:`read_chats` gets every turn back. ``valid`` tells whether the roles
    follow the template's order; other conversations are formatted all the same.

    Turns are ordered by turn number, nulls first, then by role and text. A null
    role or text counts as empty, and a null id is a conversation like any other.
    """
    rows = turns.select(
        F.col(id_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
        ).alias("entry"),
    )
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("turns"))

    def segments(entry: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.url_encode(entry["role"]), F.lit("\n"))
        bears_loss = entry["role"].isin(*template.loss_roles)
        pieces = ((head, F.lit(False)), (escape_markers(entry["text"]), bears_loss), (F.lit(template.turn_end), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces])

    cut = chats.select("conv_id", "turns", F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", "segments.text").alias("formatted"),
        "segments",
        _follows_order(F.col("turns.role"), template).alias("valid"),
    )


def read_chats(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Add ``turns``, the role and text of each turn read back from ``formatted``, and ``loss_text``.

    ``loss_text`` is all text under the loss mask, unescaped, with nothing between.
    """
    blocks = F.split("formatted", f"\\Q{template.turn_end}\\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(template.turn_start) + 1))
        line_end = F.instr(body, "\n")
        role = F.url_decode(F.substr(body, F.lit(1), line_end - 1))
        return F.struct(role.alias("role"), unescape_markers(F.substr(body, line_end + 1)).alias("text"))

    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_markers(s["text"]))
    return formatted.withColumns({"turns": F.transform(blocks, turn), "loss_text": F.array_join(masked, "")})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return its sizes and digests by ``conv_id``."""
    chats = read_chats(format_chats(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
