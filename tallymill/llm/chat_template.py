"""A chat template with lossless escaping that prevents special token injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Within a role or text, these delimiters and the tokenizer's other special tokens (``reserved``)
    are escaped by inserting a backslash after their first character. Already escaped tokens get an
    extra backslash, which keeps the escaping reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")

    def __post_init__(self) -> None:
        special_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(t) < 2 or t[0] == "\\" or special_chars & set(t[1:])
            for t in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more, no backslash, and a first character"
                " that stands later in none of them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The special tokens that are always escaped within a role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        pattern = "|".join(rf"{first}(?=\\*{rest})" for first, rest in self._halves())
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        pattern = "|".join(
            rf"(?<={first}\\)(?=\\*{rest})" for first, rest in self._halves()
        )
        return F.regexp_replace(text, rf"\\(?:{pattern})", "")

    def heading(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into a struct of ``role`` and ``text`` per turn."""

        def parse(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = F.substr(header, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span. ``spans`` use UTF-8 byte offsets."""

        def extract_spans(data: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = F.substr(
                    data, span["start"] + 1, span["end"] - span["start"]
                )
                return self.unescape(span_bytes.cast("string"))

            return F.transform(spans, extract_span)

        # Bind the bytes as a lambda argument so the cast runs once instead of once per span.
        return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]

    def _halves(self) -> list[tuple[str, str]]:
        return [(re.escape(token[0]), re.escape(token[1:])) for token in self.controls]
