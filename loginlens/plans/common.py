"""Defaults and small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from loginlens.functions.times import as_date

# Default run date of the daily jobs and default checkpoint dates.
DEFAULT_RUN_DATE = dt.date(2026, 3, 30)
DEFAULT_CHECKPOINT = dt.date(2026, 3, 25)
DEFAULT_RECOVERY_START = dt.date(2026, 3, 22)
DEFAULT_REPORT_DATE = dt.date(2026, 3, 28)

# Event families of the server log.
FAMILY_LOGIN_UI = 37
FAMILY_CHALLENGES = 55
FAMILY_TOKEN_SERVICE = 140


def lower_all(*values: str) -> list[str]:
    """Literal list for comparing with folded (lower-cased, right-trimmed) text."""
    return [v.lower() for v in values]


def d(value) -> dt.date:
    return as_date(value)


# -- reference statements ----------------------------------------------------------
# Each job module keeps a DuckDB statement of what its queries return, over the
# raw tables as views under their own names.  The tests run both and compare.


def sql_field(key: str, payload: str = "payload") -> str:
    """DuckDB text of payload field ``key``: after the first ``key=`` at the start or after ``&``."""
    return f"regexp_extract_all({payload}, '(?:^|&){key}=([^&]*)', 1)[1]"


def sql_whole_number(text: str) -> str:
    """DuckDB: ``text`` as BIGINT when it is an optionally signed run of digits, else NULL."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def sql_fold(text: str) -> str:
    """DuckDB: lower case with trailing blanks removed."""
    return f"lower(rtrim({text}))"


def sql_date(value) -> str:
    return f"DATE '{as_date(value).isoformat()}'"
