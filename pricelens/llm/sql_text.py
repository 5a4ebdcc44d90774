"""Plain SQL stating what an operator returns over the stored tables, used to test it with another engine."""

from __future__ import annotations

from importlib import resources


def operator_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside the operator's module."""
    return resources.files("pricelens.llm").joinpath(f"{name}.sql").read_text()
