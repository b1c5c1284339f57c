"""Rendering configuration shared by all section builders."""

from dataclasses import dataclass

from chartspark.codes import Codes
from chartspark.profiles import Profile
from chartspark.sources.hospital import Hospital
from chartspark.wording import Wording

# Flag column that builders set on sections that keep the source record's mrn, even if it differs
# from the visit's. All other sections take the visit's mrn.
KEEPS_MRN = "keeps_mrn"


@dataclass(frozen=True)
class Style:
    """A site's codes and text templates, and the output profile to render."""

    codes: Codes
    wording: Wording
    profile: Profile

    @classmethod
    def of(cls, hospital: Hospital, profile: Profile) -> "Style":
        return cls(hospital.codes, hospital.wording, profile)
