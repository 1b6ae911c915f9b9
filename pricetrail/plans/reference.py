"""Reference SQL of the queries whose result SQL can state exactly.

Each `sql/<name>.sql` file is DuckDB SQL over the survey tables registered as views under
their table names; it says what the job of the same name returns and serves as an
independent check of the Spark plan. Some jobs share one statement.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")

# Jobs whose result is stated by another job's statement.
SHARED = {
    "streaming_weekly_avg_price": "weekly_avg_price",
    "streaming_station_upsert": "station_dimension",
    "publish_stations_warehouse": "station_dimension",
}


def statement(name: str) -> str:
    return (_FOLDER / f"{SHARED.get(name, name)}.sql").read_text()


def names() -> list[str]:
    own = sorted(p.stem for p in _FOLDER.glob("*.sql"))
    return sorted(own + list(SHARED))


def reference_sql() -> dict[str, str]:
    return {name: statement(name) for name in names()}
