"""Reference codes and sentinel values used in the hospital tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Maps catalog type names, as sent by callers, to their gc_item_type codes.
ITEM_TYPES = {
    "pelayanan": "X001^001",
    "obat": "X001^002",
    "alkes": "X001^003",
    "lab": "X001^004",
    "radiologi": "X001^005",
    "penunjang_medis": "X001^006",
    "mcu": "X001^007",
    "non_medis": "X001^008",
    "gizi": "X001^009",
}


@dataclass(frozen=True)
class Codes:
    """Default reference codes; pass a custom instance to ``Hospital`` to override them per site."""

    cancelled_visit: str = "X020^006"
    subjective_note: str = "X011^007"
    physician: str = "X019^001"
    early_diagnosis: str = "X029^000"
    main_diagnosis: str = "X029^001"
    value_with_unit: str = "X103^001"
    called_off_appointments: tuple[str, ...] = ("0278^001", "0278^004")
    state_insurer_name: str = "BPJS KESEHATAN"
    state_insurer_type: str = "BPJS"
    normal_result: str = "N"
    numeric_result: str = "NUMERIC"
    inpatient: str = "INPATIENT"
    unidentified_mrn: int = 99999
    unknown_birth_date: date = date(1900, 1, 1)
    item_types: Mapping[str, str] = field(default_factory=ITEM_TYPES.copy, hash=False)
