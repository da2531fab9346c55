"""Date pseudonymization: supported layouts and the day indexing used to permute dates.

A date maps to the same pseudonym in every layout, with one exception. Slash-separated dates are
parsed month-first where possible. The rest, such as ``25/12/1980``, are permuted within a separate
domain, because a pseudonym like ``07/04/1976`` would be parsed as a different date.
"""

import datetime
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import collection_literal, let
from tonewire.llm.pii_formats import PiiFormat, Permutation

_FIRST_DAY = datetime.date(1900, 1, 1)
_DAYS_PER_MONTH = 365.2425 / 12
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Layout field -> (regex, printf format). The printf arguments are year, month, day and month name.
_FIELDS = {
    "yyyy": ("(?:19|20|21)[0-9]{2}", "%1$d"),
    "M": ("[0-9]{1,2}", "%2$d"),
    "MM": ("[0-9]{2}", "%2$02d"),
    "d": ("[0-9]{1,2}", "%3$d"),
    "dd": ("[0-9]{2}", "%3$02d"),
    "MMM": ("|".join(name[:3] for name in _MONTHS), "%4$.3s"),
    "MMMM": ("|".join(_MONTHS), "%4$s"),
}


class _DateLayout:
    """A date layout such as ``d MMMM yyyy``.

    Spark's built-in datetime patterns are avoided as they depend on time zone and parser policy.
    """

    def __init__(self, layout: str) -> None:
        self.pattern = re.sub(
            r"\w+", lambda match: f"({_FIELDS[match[0]][0]})", re.escape(layout)
        )
        self.format = re.sub(r"\w+", lambda match: _FIELDS[match[0]][1], layout)
        field_order = re.findall(r"\b\w", layout)
        self.year_month_day = ";".join(
            f"${field_order.index(field) + 1}" for field in "yMd"
        )


class _DateDomain(NamedTuple):
    """Zero-indexed dates from 1900 onward, excluding the first ``skipped`` days of each month.

    An index is encoded as two digits with radices ``high`` and ``low``, which determine the last
    date in the domain.
    """

    skipped: int
    high: int
    low: int

    def contains(self, date: Column) -> Column:
        return let(date, self._number).between(0, self.high * self.low - 1)

    def permuted(self, date: Column, permute: Permutation) -> Column:
        index = let(date, self._number)
        digits = let(index, lambda n: F.array(F.floor(n / self.low), n % self.low))
        digits = permute(digits, F.lit([self.high, self.low]))
        return let(
            digits,
            lambda new_digits: self._day(new_digits[0] * self.low + new_digits[1]),
        )

    def _number(self, date: Column) -> Column:
        month_ordinal = (F.year(date) - _FIRST_DAY.year) * 12 + F.month(date)
        index = (
            F.date_diff(date, F.lit(_FIRST_DAY.isoformat()))
            - self.skipped * month_ordinal
        )
        return F.when(F.dayofmonth(date) > self.skipped, index)

    def _day(self, index: Column) -> Column:
        """Convert an index to its date. The mean month length locates the month to within one."""
        elapsed_months = (index / (_DAYS_PER_MONTH - self.skipped)).cast("int")
        candidates = F.transform(
            F.sequence(elapsed_months, elapsed_months + 2),
            lambda month_ordinal: F.date_add(
                F.lit(_FIRST_DAY.isoformat()), index + self.skipped * month_ordinal
            ),
        )
        return F.filter(candidates, lambda date: self._number(date) == index)[0]


def _read(layouts: Sequence[_DateLayout], value: Column) -> Column:
    """Parse ``value`` as a date, returning null if it is not a valid calendar date."""

    def parts_to_date(parts: Column) -> Column:
        month_names = F.lit(",".join(name[:3] for name in _MONTHS))
        month = F.coalesce(
            parts[1].try_cast("int"), F.find_in_set(parts[1].substr(1, 3), month_names)
        )
        return F.concat_ws("-", parts[0], month, parts[2]).try_cast("date")

    for layout in layouts:
        value = F.regexp_replace(value, f"^{layout.pattern}$", layout.year_month_day)
    return let(F.split(value, ";"), parts_to_date)


def _format_like_original(
    layouts: Sequence[_DateLayout], value: Column, date: Column
) -> Column:
    format_cases = (
        F.when(value.rlike(f"^{layout.pattern}$"), layout.format) for layout in layouts
    )
    month_name = F.element_at(
        collection_literal(_MONTHS, "array<string>"), F.month(date)
    )
    return F.printf(
        F.coalesce(*format_cases),
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        month_name,
    )


def _date_format(domain: _DateDomain, layouts: Sequence[str]) -> PiiFormat:
    """Build a date ``PiiFormat`` whose pseudonyms preserve the first matching layout."""
    compiled_layouts = list(map(_DateLayout, layouts))

    def pseudonymize_date(value: Column, permute: Permutation) -> Column:
        permuted_date = domain.permuted(_read(compiled_layouts, value), permute)
        return let(
            permuted_date,
            lambda date: _format_like_original(compiled_layouts, value, date),
        )

    # The lookahead rejects most words without trying every layout.
    pattern = rf"(?=[0-9A-Z])(?:{'|'.join(layout.pattern for layout in compiled_layouts)})(?!\.?[0-9])"
    return PiiFormat(
        "date",
        pattern,
        pseudonymize_date,
        lambda value: domain.contains(_read(compiled_layouts, value)),
    )


# Both date domains end in spring 2100.
DATE_FORMATS = (
    _date_format(
        _DateDomain(skipped=0, high=270, low=271),
        [
            *("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy"),
            *("dd.MM.yyyy", "d.M.yyyy", "MM/dd/yyyy", "M/d/yyyy"),
            *("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy"),
        ],
    ),
    _date_format(
        _DateDomain(skipped=12, high=210, low=211), ["dd/MM/yyyy", "d/M/yyyy"]
    ),
)
