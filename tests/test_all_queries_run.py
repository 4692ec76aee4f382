"""Queries without a DuckDB statement still run end to end on the odd-rows tables.

(Queries with a statement already run on those tables in ``test_statements``.)
"""

from __future__ import annotations

import pytest

from garpscan.operators.errors import EmptyInputError
from garpscan.plans import queries as q
from garpscan.plans.statements import available

NAMES = sorted(set(q.ALL) - set(available()))


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_odd_rows(spark, odd_dir, name):
    try:
        df = q.ALL[name](spark, odd_dir)
    except EmptyInputError:
        return
    df.write.format("noop").mode("overwrite").save()
