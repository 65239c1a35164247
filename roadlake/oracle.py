"""DuckDB SQL stating the expected result of queries, for cross-checking the Spark jobs.

Each ``roadlake/operators/<query>.sql`` file holds the query's own common
table expressions (if any) and its final SELECT over the lake tables of
``lake_tables.sql``, which in turn read the raw feed tables by name.  The
composed statement runs on DuckDB with the feeds registered as views.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"

# Approximate results are checked against bounds, not equality, so they have no exact statement.
APPROXIMATE = ("approx_distinct_stations_per_day", "approx_volume_quantiles", "approx_hotspot_heavy_hitters")


def _body(path: Path) -> str:
    lines = [ln for ln in path.read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(name: str) -> str:
    """The full DuckDB statement for one query."""
    chain = _body(SQL_DIR / "lake_tables.sql")
    body = _body(SQL_DIR / f"{name}.sql")
    glue = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return f"WITH {chain}{glue}{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "lake_tables")


def oracle_queries(include_approximate: bool = False) -> dict[str, str]:
    """Query name to DuckDB SQL for every query whose result SQL can state exactly."""
    return {n: compose(n) for n in available() if include_approximate or n not in APPROXIMATE}
