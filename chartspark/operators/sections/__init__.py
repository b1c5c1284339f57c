"""Render clinical records as text sections: one row per record, with one schema for all domains."""

from chartspark.operators.sections.assemble import (
    SECTION_SCHEMA,
    candidate_sections,
    drop_blank_sections,
    on_visits,
    render_sections,
    stack_sections,
)
from chartspark.operators.sections.style import Style

__all__ = [
    "SECTION_SCHEMA",
    "Style",
    "candidate_sections",
    "drop_blank_sections",
    "on_visits",
    "render_sections",
    "stack_sections",
]
