"""Reference SQL (DuckDB dialect) stating what each query returns, kept in
``.sql`` files beside the operators; the tests compare each query with it."""

from pathlib import Path

SQL_DIRS = [Path(__file__).resolve().parent.parent / "operators" / "sql"]


def oracle_queries() -> dict[str, str]:
    out = {}
    for d in SQL_DIRS:
        if d.is_dir():
            for f in sorted(d.glob("*.sql")):
                out[f.stem] = f.read_text()
    return out
