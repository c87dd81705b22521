"""Physical plans: filters and column choices reach the Parquet scan."""

import contextlib
import io

from fleetlens.plans import fleet, inventory, logs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_sender_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(fleet.ack_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(tool), EqualTo(tool,sender)]" in plan
    assert "ReadSchema: struct<run_id:bigint,seq:bigint,tool:string,server_id:bigint,message:string>" in plan


def test_deploy_lines_read_only_needed_columns(spark, sf001):
    plan = _plan(logs.changelog_versions(spark, sf001))
    assert "EqualTo(tool,deploy)" in plan
    assert "ReadSchema: struct<run_id:bigint,seq:bigint,tool:string,message:string>" in plan


def test_target_selection_prunes_columns(spark, sf001):
    plan = _plan(inventory.target_selection(spark, sf001))
    assert "ReadSchema: struct<server_id:bigint,server_name:string,product_version:string>" in plan
    assert "ReadSchema: struct<server_id:bigint,prop_name:string,prop_value:string>" in plan
