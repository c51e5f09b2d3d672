"""Reference SQL for the jobs, one ``<job>.sql`` file beside this module each.

Each file is DuckDB SQL over views named like the tables (``log_records``,
``partition_leaders``, ``load_checkpoints``, ``log_topics``, ``outbound_rows``),
stating what the job returns. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
