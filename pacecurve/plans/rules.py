"""Publishing rules of the report, as data.

The defaults are the rules for the stored feeds: which aggregate is left
out, which entities get fixed display names, how the count feed spells one
country, which labels are not published and which long names are shortened.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportRules:
    # Progress entities dropped before anything is computed.
    excluded_entities: tuple = ("Northern Compact",)
    # Fixed Spanish display names by entity, ahead of the code list.
    label_overrides: dict = field(default_factory=lambda: {
        "World": "Mundo",
        "Norland": "Norlandia",
        "Sudmark": "Sudmarca",
        "Westreach": "Alcance del Oeste",
        "Isle of Carran": "Isla de Carran",
        "Eastmere": "Eastmere",
        "Port Halvek": "Port Halvek",
    })
    # Literal rewrites of the count feeds' country names.
    feed_rewrites: tuple = (("UV", "United Veranthia"),)
    # Labels of sub-national entities that are not published.
    excluded_labels: tuple = ("Norlandia", "Sudmarca", "Alcance del Oeste", "Isla de Carran",
                              "Eastmere", "Port Halvek")
    # Long official names shortened for display.
    label_rewrites: tuple = (("Reino Unido de Veranthia y las Islas del Septentrión", "Veranthia"),)
    # Labels dropped after shortening.
    dropped_labels: tuple = ("República de Ostravel",)
    # Name of the synthetic total entity of the count feeds.
    total_label: str = "World"
    # Language of the date text.
    month_language: str = "es"
    # Forecast parameters: observations used, target share, days per week.
    last_n: int = 7
    target: float = 100.0
    period: int = 7
    # Weekly test: minimum daily rows per entity and week, series pooled.
    min_week_rows: int = 6


DEFAULT_RULES = ReportRules()
