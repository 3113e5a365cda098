"""Query plans: each public function reads input tables from a folder and
returns the result DataFrame, writing result tables where the job calls for it."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a query returns, over views named like the input tables.

    These statements are written independently of the Spark plans (range joins
    and EXISTS instead of windows) and serve as their tests.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
