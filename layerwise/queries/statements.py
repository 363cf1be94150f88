"""Reference SQL for the predefined queries, in the DuckDB dialect.

The statements share no code with the Spark jobs, so they serve as independent checks and exact
specifications. They expect a view for each table in the data directory, and omit processing
timestamps and other nondeterministic columns.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `${part}` with `sql/parts/<part>.sql`."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip())
    parts = {
        part: load_statement(f"parts/{part}") for part in template.get_identifiers()
    }
    return template.substitute(parts)
