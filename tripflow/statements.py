"""Reference SQL statements, run on DuckDB to verify job results in tests.

Each statement lives in the ``sql`` directory next to its job's code. A leading ``-- with: a, b`` directive
includes other statements as CTEs.
"""

from pathlib import Path

INCLUDE_DIRECTIVE = "-- with:"

# Jobs that share a reference statement because they compute the same result with a different implementation.
STATEMENT_ALIASES = {
    "route_stats_refresh": "route_stats_history",
    "stream_route_stats": "route_stats_history",
    "stream_borough_flows": "borough_flows",
    "fare_rule_enrichment_salted": "fare_rule_enrichment",
    "export_trips_csv_parts": "exported_trips",
    "export_trips_csv_single_file": "exported_trips",
}


def statement_files() -> dict[str, Path]:
    """Map each statement name and alias to its SQL file."""
    files = {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    return files | {job: files[name] for job, name in STATEMENT_ALIASES.items()}


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining its dependencies as CTEs."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    if not sql.startswith(INCLUDE_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        part.strip() for part in header.removeprefix(INCLUDE_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
