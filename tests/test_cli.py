"""The stage commands run end to end on files: bronze, silver from bronze, gold, recovery."""

from __future__ import annotations

import os

from cartlane.__main__ import main
from cartlane.sources.tables import read_input


def test_stages_pass_formats_and_options_on(spark, small_tables, scratch):
    path = lambda *p: os.path.join(scratch, *p)
    main(["silver", "--files", os.path.join(small_tables, "cart_messages.parquet"), "--table", path("silver"),
          "--table-format", "json", "--table-option", "compression=gzip"])
    assert any(name.endswith(".json.gz") for _, _, names in os.walk(path("silver")) for name in names)


def test_stages_run_in_order(spark, small_tables, scratch, capsys):
    path = lambda *p: os.path.join(scratch, *p)
    main(["bronze", "--files", os.path.join(small_tables, "cart_messages.parquet"),
          "--table", path("bronze"), "--checkpoint", path("ck"), "--once"])
    main(["silver", "--bronze", path("bronze"), "--table", path("silver")])
    main(["gold", "--silver", path("silver"), "--lake", path("lake"),
          "--warehouse", path("warehouse")])
    main(["recovery", "--carts", path("warehouse", "abandoned_carts"),
          "--history", os.path.join(small_tables, "recovery_log.parquet"),
          "--ledger", path("ledger"), "--run-id", "r1"])
    out = capsys.readouterr().out.strip().splitlines()
    assert len(out) == 3
    records = read_input(spark, small_tables, "cart_messages").count()
    assert f'"rows_read": {records}' in out[0]
    assert '"total_sessions"' in out[1]
    assert '"total"' in out[2]
    assert spark.read.parquet(path("lake", "hourly_stats")).count() > 0
