"""Collect and render stage reports, which hold scalar metrics and small tables."""

from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

Report = dict[str, Any]


def collect_as_dict(df: DataFrame) -> Report:
    """Collect a single-row DataFrame as a dict."""
    return df.first().asDict()


def collect_as_dicts(df: DataFrame) -> list[Report]:
    """Collect rows as dicts. Use only when the row count is bounded, e.g. one row per segment."""
    return [row.asDict() for row in df.collect()]


def render(title: str, report: Report) -> str:
    """Format a report as text, leaving null table cells blank."""
    lines = [f"== {title} =="]
    for name, value in report.items():
        if isinstance(value, list) and value:
            table = pd.DataFrame(value, dtype=object)
            lines += [f"{name}:", table.where(table.notna(), "").to_string(index=False)]
        else:
            lines.append(f"{name}: {value}")
    return "\n".join(lines)
