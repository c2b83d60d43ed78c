"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` states in DuckDB SQL what the job of that name returns,
over the landed tables registered as views under their own names. The shared
cleaning definitions in ``sql/_clean.sql`` are put in front of each.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Continuous jobs whose final result equals a batch job's result.
SAME_RESULT_AS = {
    "streaming_clean_clicks": "clean_clicks",
    "streaming_segment_summary": "segment_summary",
    "streaming_recommendations": "recommend_advertisers",
    "streaming_deduplicate_impressions": "deduplicate_impression_log",
    "streaming_conflict_alerts": "conflict_detection_times",
}


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    own = [p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")]
    return sorted(own + list(SAME_RESULT_AS))


def reference_sql(name: str) -> str:
    """The complete reference query of one job."""
    prelude = (SQL_DIR / "_clean.sql").read_text()
    body = (SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text().strip()
    return prelude.rstrip() + "\n" + body + "\n"
