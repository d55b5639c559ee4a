"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from cartlane.plans import queries, reference_sql
from compare import same_rows

ORDERED = {"raw_sample", "top_carts", "busiest_sessions", "hourly_stats", "hourly_report",
           "hourly_stats_by_timestamp", "recovery_pending", "recovery_actions", "funnel_counts"}


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, tables_dir)
    ok, detail = same_rows(result, tables_dir, reference_sql.BY_QUERY[name],
                           ordered=name in ORDERED)
    assert ok, detail
