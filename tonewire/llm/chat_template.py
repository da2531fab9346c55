"""Chat template rendering and parsing as Spark SQL expressions, based on this grammar:

    conversation = turn*
    turn         = turn_start field role_end field turn_end line-feed
    field        = (escape special | any character at which no marker begins)*

The special characters are the escape character and the first character of each marker. Before any
other character the escape is treated as a literal, so code and formulas are mostly left unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn's role and text, and their escape character."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            m[:1] in ("", self.escape) for m in self._role_markers
        ):
            raise ValueError(
                "the escape is one character, and markers must begin with another"
            )

    def header(self, escaped_role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end))

    def render(self, escaped: Column) -> Column:
        """Render a turn from its escaped ``role`` and ``text``."""
        return F.concat(
            self.header(escaped["role"]), escaped["text"], F.lit(f"{self.turn_end}\n")
        )

    def parse(self, rendered: Column) -> Column:
        """Parse text into (``role``, ``text``) structs, stopping at the first malformed turn."""
        start, role_end, end = map(re.escape, self._role_markers)
        role_pattern = self._field(self._role_markers)
        text_pattern = self._field(self._text_markers)
        turn_pattern = F.lit(
            rf"(?s)\G{start}({role_pattern}){role_end}({text_pattern}){end}\n"
        )
        return F.zip_with(
            F.regexp_extract_all(rendered, turn_pattern, 1),
            F.regexp_extract_all(rendered, turn_pattern, 2),
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )

    def unescape(self, field: Column) -> Column:
        return F.regexp_replace(
            field, f"{re.escape(self.escape)}([{self._specials}])", "$1"
        )

    def escaped(self, role: Column, text: Column) -> Column:
        """Return ``role`` and ``text`` with the minimal escaping needed to round-trip exactly.

        Tries three strategies in order: no escaping, escaping markers and ambiguous escapes, and
        escaping every special character, which is always unambiguous. The second fails only when
        the end of a field and the following marker combine to form another marker.
        """
        special_pattern = f"[{self._specials}]"
        escape_pattern = re.escape(self.escape)
        conflict_patterns = (
            rf"{_alternation_pattern(markers)}|{escape_pattern}(?:{special_pattern}|\z)"
            for markers in (self._role_markers, self._text_markers)
        )
        candidates = [
            _turn_struct(role, text),
            _turn_struct(*map(self._escape_before, (role, text), conflict_patterns)),
            _turn_struct(
                *map(
                    self._escape_before,
                    (role, text),
                    (special_pattern, special_pattern),
                )
            ),
        ]

        def keep_if_round_trips(fields: Column) -> Column:
            return F.when(
                self.parse(self.render(fields)) == F.array(_turn_struct(role, text)),
                fields,
            )

        failure = F.raise_error("a turn cannot be recovered from its rendering")
        return F.coalesce(
            *(let(fields, keep_if_round_trips) for fields in candidates), failure
        )

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def _text_markers(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end

    @property
    def _specials(self) -> str:
        return re.escape(
            self.escape + "".join(marker[0] for marker in self._role_markers)
        )

    def _field(self, markers: tuple[str, ...]) -> str:
        """Build the regex for a field delimited by ``markers``.

        Possessive quantifiers prevent backtracking and avoid stack growth on long texts.
        """
        escape_sequence = f"{re.escape(self.escape)}[{self._specials}]"
        return f"(?:[^{self._specials}]++|{escape_sequence}|(?!{_alternation_pattern(markers)}).)*+"

    def _escape_before(self, field: Column, pattern: str) -> Column:
        return F.regexp_replace(field, f"(?={pattern})", f"\\{self.escape}")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _alternation_pattern(markers: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, markers))
