"""Report configuration: fixed business constants and per-run parameters."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# USD per AED is fixed by the currency peg; AED amounts are divided by it instead of using a rate.
AED_PEG = 3.6725

# Customer group spellings that mark a cargo deal (exact, case and spaces matter).
CARGO_DEAL_GROUPS = ("Cargo deals", "Cargo Deals", "Cargo deal", "Cargo Deal")

# The in-house customer group of the trading house in the shipped data.
IN_HOUSE_GROUP = "Meridian House"

# The aging date used when a caller gives none; a fixed date keeps every run reproducible.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the reports.

    ``as_of`` is the aging date. ``profile`` is ``"standard"`` or ``"export"``: the export profile
    uses the plain delivery date and the document's own credit terms. ``fix_defects`` switches the
    known arithmetic slips of the legacy reports to their corrected form; by default the reports
    reproduce the figures users already know.
    """

    as_of: _dt.date = DEFAULT_AS_OF
    aed_peg: float = AED_PEG
    in_house_group: str = IN_HOUSE_GROUP
    cargo_deal_groups: tuple[str, ...] = field(default=CARGO_DEAL_GROUPS)
    profile: str = "standard"
    fix_defects: bool = False
    whole_group_fill: bool = False

    def export(self) -> "ReportConfig":
        return ReportConfig(
            as_of=self.as_of,
            aed_peg=self.aed_peg,
            in_house_group=self.in_house_group,
            cargo_deal_groups=self.cargo_deal_groups,
            profile="export",
            fix_defects=self.fix_defects,
            whole_group_fill=self.whole_group_fill,
        )
