"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm import spans

TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped to prevent turn injection. Backslashes are doubled, and a backslash
    is inserted after the first character of each control string (the three delimiters and the
    ``reserved`` strings): ``</s>`` becomes ``<\/s>``.
    """

    turn_start: str = "<s>"
    text_start: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls()}
        tail_chars = {char for control in self._controls() for char in control[1:]}
        if (
            min(map(len, self._controls())) < 2
            or "\\" in first_chars | tail_chars
            or first_chars & tail_chars
        ):
            raise ValueError(
                "A control string needs two characters or more, none of them a backslash, and its"
                " first must not occur later in any control string."
            )

    def format(self, chats_df: DataFrame) -> DataFrame:
        """Render ``turns`` and return ``conv_id``, the ``formatted`` text and its ``loss_spans``.

        Spans use code point offsets and cover the escaped text of each assistant turn. Null roles
        and texts become empty strings. Empty ``turns`` yield empty text; null ``turns`` yield nulls.
        """

        def build_turn_part(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start), self.escape(turn.role), F.lit(self.text_start)
            )
            return F.struct(
                header.alias("head"),
                self.escape(turn.text).alias("body"),
                turn.role.eqNullSafe(TRAINED_ROLE).alias("trained"),
            )

        def build_loss_span(part: Column, end_offset: Column) -> Column:
            body_end = end_offset - len(self.turn_end)
            return F.when(
                part.trained, spans.span(body_end - F.length(part.body), body_end)
            )

        rendered_turns = F.transform(
            "parts", lambda p: F.concat(p.head, p.body, F.lit(self.turn_end))
        )
        end_offsets = spans.cumulative_sum(
            F.transform(rendered_turns, lambda turn: F.length(turn))
        )
        loss_spans = F.filter(
            F.zip_with("parts", end_offsets, build_loss_span),
            lambda span: span.isNotNull(),
        )
        parts = spans.eval_once(F.transform("turns", build_turn_part))
        return chats_df.select("conv_id", parts.alias("parts")).select(
            "conv_id",
            F.array_join(rendered_turns, "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )

    def digests(self, formatted_df: DataFrame) -> DataFrame:
        """Parse the output of :meth:`format` and compute sizes and SHA-256 digests of its content.

        ``turns_sha256`` hashes every role and text, each followed by a newline.
        """
        text = F.col("formatted")
        parsed_df = formatted_df.select(
            "conv_id",
            self.parse(text).alias("turns"),
            self.loss_text(text, F.col("loss_spans")).alias("loss"),
            F.length(text).cast("long").alias("formatted_chars"),
        )
        lines = F.transform(
            "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
        )
        return parsed_df.select(
            "conv_id",
            F.array_size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns."""

        def parse_turn(fields: Column) -> Column:
            role = self.unescape(F.substr(fields[0], F.lit(len(self.turn_start) + 1)))
            return F.struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        rendered_turns = F.filter(
            F.split(formatted, re.escape(self.turn_end)), lambda part: part != ""
        )
        fields = F.transform(
            rendered_turns, lambda part: F.split(part, re.escape(self.text_start))
        )
        return F.transform(fields, parse_turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by ``loss_spans``, concatenated without separators."""
        return self.unescape(F.array_join(spans.text_slices(formatted, loss_spans), ""))

    def escape(self, text: Column) -> Column:
        """A text without control strings, from which :meth:`unescape` gives this one back."""
        text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
        for control in self._controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Replace each backslash-escaped character with the character itself."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)


def turns_from_rows(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ordered ``turns`` per ``conv_id``.

    Each row becomes a turn, including duplicates. Null roles and texts become empty strings. Turns
    are sorted by turn number (nulls last), with ties broken by role and then text. Rows with a null
    ``conv_id`` are grouped into one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sort_key = F.struct(F.isnull("turn").alias("last"), "turn", role, text)
    sorted_rows = F.sort_array(F.collect_list(sort_key))
    turns = F.transform(sorted_rows, lambda row: row.dropFields("last", "turn"))
    return df.groupBy("conv_id").agg(turns.alias("turns"))
