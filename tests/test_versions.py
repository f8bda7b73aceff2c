import os
from collections import Counter

import pytest

from tests.conftest import log_frame
from tests.test_streams import reading
from wattlake.__main__ import main
from wattlake.plans import queries, versions
from wattlake.plans.lakehouse import BUILD_STEPS
from wattlake.streaming.lease import LeaseTaken, sole_owner


@pytest.fixture(scope="module")
def raw(data_root):
    return os.path.join(data_root, "sf0.001")


def contents(lake):
    return {name: Counter(map(repr, lake.table(name).collect())) for name in BUILD_STEPS}


def test_rebuilds_are_whole_versions(spark, raw, scratch, monkeypatch):
    root = f"{scratch}/stored"
    first = versions.rebuild_lakehouse(spark, raw, root, queries.AS_OF)
    sizes = {r.table_name: r.row_count for r in versions.table_sizes(first).collect()}
    assert len(sizes) == 12 and all(sizes.values())
    assert {k.rpartition("/")[2]: v.total() for k, v in contents(first).items()} == sizes

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("wattlake.plans.lakehouse.build_telemetry_facts", stopped)
        with pytest.raises(KeyboardInterrupt):
            versions.rebuild_lakehouse(spark, raw, root, queries.AS_OF)
    assert versions.stored_lakehouse(spark, root).root == first.root
    assert not [n for n in os.listdir(root) if n.startswith("_building")]

    second = versions.rebuild_lakehouse(spark, raw, root, queries.AS_OF)
    assert second.root > first.root and contents(second) == contents(first)


def test_reports_read_stored_tables_and_take_arguments(spark, raw, scratch, capsys):
    root = f"{scratch}/stored"
    main(["build", raw, root])
    for job, given in ((queries.site_daily_energy, {"site_id": "site-002"}), (queries.asset_health, {"asset_id": "asset-0000002"}),
                       (queries.silent_assets_by_site, {"as_of": queries.AS_OF})):
        found = job(spark, root, **given)
        assert all(root in f for f in found.inputFiles())
        assert sorted(map(repr, found.collect())) == sorted(map(repr, job(spark, raw, **given).collect()))
    capsys.readouterr()
    main(["report", "silent_assets", root, "--as-of", "1999-01-01", "--rows", "1"])
    assert "asset_id" in capsys.readouterr().out
    with pytest.raises(ValueError, match="raw tables"):
        queries.hierarchy_energy_rollup(spark, root)


def test_a_second_rebuild_is_refused(spark, raw, scratch):
    with sole_owner(spark, f"{scratch}/_rebuild", silence=2), pytest.raises(LeaseTaken):
        versions.rebuild_lakehouse(spark, raw, scratch, silence=2)
    assert versions.stored_lakehouse(spark, scratch) is None


def test_readings_of_any_year_are_stored_and_reported(spark, raw, scratch):
    for name in queries.RAW_TABLES[1:]:
        spark.read.parquet(f"{raw}/{name}.parquet").limit(5).write.parquet(f"{scratch}/raw/{name}.parquet")
    log_frame(spark, [reading("0001-01-01T00:00:00Z", 500.0), reading("9999-12-31T23:59:59Z", 500.0)]
              ).write.parquet(f"{scratch}/raw/telemetry_log.parquet")
    versions.rebuild_lakehouse(spark, f"{scratch}/raw", f"{scratch}/stored")
    days = queries.site_daily_energy(spark, f"{scratch}/stored", site_id="s1").collect()
    assert [(str(r[0]), float(r[1])) for r in days] == [("9999-12-31", 0.5), ("0001-01-01", 0.5)]
