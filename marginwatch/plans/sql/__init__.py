"""Reference SQL of the analyses, for DuckDB over the raw tables registered as views.

``common.sql`` holds the shared definitions as one ``WITH`` clause: cleaned lines,
kept lines, typed and deduplicated notices, merged closes, prices with volatility,
margin_var, the market model and the refit.  Each ``<analysis>.sql`` is the final
``SELECT`` of one analysis over those definitions.  The tests run both sides and
compare; the SQL states results, the Spark jobs compute them at scale.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Analyses that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "common.sql"
    )


def reference_sql(name: str) -> str:
    """The full DuckDB statement of analysis ``name``."""
    return _text("common.sql") + "\n" + _text(f"{name}.sql")
