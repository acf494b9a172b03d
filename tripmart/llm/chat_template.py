"""Chat template for formatting and parsing conversations, including turn markers and escaping."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `opening`, role, `separator`, text, `closing`.

    When a marker or `reserved` string occurs in a role or text, its first character is escaped as a numeric
    character reference, so `</s>` becomes `&#60;/s>` and content cannot end its turn or inject another. The `&`
    of a literal `&#` is escaped in the same way, which makes escaping reversible. All other text is unchanged.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(self._controls) or re.search(r"[&#;\d]", "".join(self._controls)):
            raise ValueError(
                "control strings must not be empty or hold digits, '&', '#' or ';'"
            )
        if any(
            first_char in token[1:]
            for first_char in self._leads
            for token in self._controls
        ):
            raise ValueError(
                "a character that starts a control string must not occur inside one"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    @property
    def _leads(self) -> list[str]:
        return sorted({token[0] for token in self._controls})

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        text = F.replace(text, F.lit("&#"), F.lit(_numeric_char_reference("&") + "#"))
        for token in self._controls:
            text = F.replace(
                text, F.lit(token), F.lit(_numeric_char_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for character in (*self._leads, "&"):
            text = F.replace(
                text, F.lit(_numeric_char_reference(character)), F.lit(character)
            )
        return text

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: str | Column) -> Column:
        """Parse a formatted conversation into an array of turns with `role` and `text` fields."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substr(
                F.substring_index(raw_turn, self.separator, 1),
                F.lit(len(self.opening) + 1),
            )
            text = F.substring_index(raw_turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def masked_texts(self, formatted: str | Column, spans: str | Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask.

        Spark locates a code point by scanning from the start of the string. To avoid a cost quadratic in the
        number of turns, the text is split into fixed-size pages once and each span reads only the pages it overlaps.
        """

        def extract_span(span: Column, pages: Column) -> Column:
            first_page, last_page = (
                F.floor(span[bound] / _PAGE_CHARS).cast("int")
                for bound in ("start", "end")
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return self.unescape(
                F.substr(
                    page_text,
                    span["start"] % _PAGE_CHARS + 1,
                    span["end"] - span["start"],
                )
            )

        # Bind the pages to a lambda argument so that they are not recomputed for each span.
        wrapped_pages = F.array(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        )
        return F.transform(
            wrapped_pages,
            lambda pages: F.transform(spans, lambda span: extract_span(span, pages)),
        )[0]


def _numeric_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
