"""Plain SQL stating what each stored-table job returns, used to test the jobs with another engine.

Each ``sql/<name>.sql`` file states in plain SQL what one job returns, over
views named after the stored tables (``daily_prices``, ``price_feed`` ...).
``{name}`` inside a text stands for the query of ``sql/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def job_sql(name: str) -> str:
    """The text of ``sql/<name>.sql`` with the queries that it names filled in."""
    text = resources.files("pricelens.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda named: f"({job_sql(named[1])})", text)
