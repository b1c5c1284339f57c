"""Parse and validate the arguments of a single history request."""

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class HistoryRequest:
    """The MRN or name to search for, the date range, and the limit on latest visits per person."""

    mrn: int | None
    name: str | None
    date_from: date | None
    date_to: date | None
    last_n: int | None

    @classmethod
    def checked(
        cls,
        mrn: int | str | None = None,
        name: str | None = None,
        date_from: date | str | None = None,
        date_to: date | str | None = None,
        last_n: int | None = None,
    ) -> "HistoryRequest":
        """Build a validated request, treating blank arguments and a ``last_n`` of 0 as unset."""
        mrn = _parse_record_number(mrn)
        name = (name or "").strip(" ") or None
        if mrn is None and name is None:
            raise ValueError(
                "give an mrn or a name; the whole hospital is what an extract is for"
            )
        if last_n is not None and last_n < 0:
            raise ValueError(f"last_n must not be negative, not {last_n}")
        return cls(
            mrn, name, _parse_date(date_from), _parse_date(date_to), last_n or None
        )


def _parse_record_number(value: int | str | None) -> int | None:
    text = "" if value is None else str(value).strip(" ")
    if text and not re.fullmatch("0*[1-9][0-9]*", text):
        raise ValueError(f"an mrn is a positive whole number, not {value!r}")
    return int(text) if text else None


def _parse_date(value: date | str | None) -> date | None:
    if not value:
        return None
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"a date must read yyyy-MM-dd, not {value!r}")
    return date.fromisoformat(str(value))
