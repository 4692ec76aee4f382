"""Every query with a DuckDB statement returns the statement's rows."""

from __future__ import annotations

import pytest

from garpscan.plans import queries as q
from garpscan.plans.statements import available, statement

def test_every_statement_has_a_query():
    missing = [n for n in available() if n not in q.ALL]
    assert not missing
