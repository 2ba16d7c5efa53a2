"""End-to-end pipeline tests: retries, resuming and the run lease."""

import time
from unittest import mock

import pytest
from starsieve.plans import retail_batch
from starsieve.retail import staging
from starsieve.sources.outputs import OutputFolder
from tests.helpers import assert_same_rows


def make_recording_stages(calls, failures):
    """Create three stub stages that record their calls and raise any errors listed in `failures`."""

    def make_stage(name):
        def run():
            calls.append(name)
            if failures.get(name):
                raise failures[name].pop()

        return run

    return {name: make_stage(name) for name in "abc"}


def stop(*_):
    raise KeyboardInterrupt


def test_retail_batch_returns_same_totals_on_resume_and_rerun(
    spark, data, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retail_batch, "profile_exports", stop)
        retail_batch.run_retail_batch(spark, data.dir, out.root.uri)
    expected = data.expected("retail/daily_totals")
    for version in ("v000001", "v000002"):
        assert_same_rows(
            retail_batch.run_retail_batch(spark, data.dir, out.root.uri), expected
        )
        assert out.latest("staging/retail_transactions").endswith(version)
    reports = ("fact_nulls", "monthly_customers", "category_tickets", "rare_pairs")
    assert all(out.latest(f"reports/{name}") for name in reports)


def test_retail_batch_opens_each_staged_table_once(spark, odd, out):
    original_read = OutputFolder.read_parquet
    with mock.patch.object(
        OutputFolder, "read_parquet", autospec=True, side_effect=original_read
    ) as read_spy:
        totals = retail_batch.run_retail_batch(spark, odd.dir, out.root.uri)
    table_names = sorted(call.args[1] for call in read_spy.call_args_list)
    assert table_names == sorted(f"staging/{name}" for name in staging.SOURCE_COLUMNS)
    assert_same_rows(totals, odd.expected("retail/daily_totals"))
