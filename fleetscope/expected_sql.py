"""DuckDB statements of what a query returns, used to test it.

Each statement lives in a ``.sql`` file beside the code of the query it checks
and reads the tables as views named after them (``vehicle_events``,
``event_messages``, ``parking_messages``).
"""

from __future__ import annotations

from importlib import resources


def read(package: str, name: str) -> str:
    """The SQL text of ``<package>/<name>.sql`` inside fleetscope."""
    return resources.files(f"fleetscope.{package}").joinpath(f"{name}.sql").read_text()
