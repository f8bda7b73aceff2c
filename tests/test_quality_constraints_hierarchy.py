from decimal import Decimal

from wattlake.operators import hierarchy, quality
from wattlake.operators.constraints import constraint_audit

BRONZE = ("timestamp string, site_id string, asset_id string, temperature double, "
          "humidity double, power_consumption double, operating_mode string")


def test_between_counts_nan_and_null_as_missing(spark):
    rows = [("t", "s", "a", v, 50.0, 10.0, "Normal")
            for v in (-10.0, 50.0, 50.01, None, float("nan"))]
    report = {r.column: r for r in quality.quality_report(
        spark.createDataFrame(rows, BRONZE)).collect()}
    assert report["temperature"].unexpected_count == 1
    assert report["temperature"].missing_count == 2
    assert report["temperature"].element_count == 5
    assert not report["temperature"].success and report["humidity"].success
    assert len(report) == 7 and all(not r.suite_success for r in report.values())


def test_in_set_is_exact_text(spark):
    rows = [("t", "s", "a", 20.0, 50.0, 10.0, m) for m in ("Normal", "normal", "Normal ", None)]
    report = {r.column: r for r in quality.quality_report(
        spark.createDataFrame(rows, BRONZE)).collect()}
    assert report["operating_mode"].unexpected_count == 2
    assert report["operating_mode"].missing_count == 1


def fleet(spark):
    layout = {("north", "hall-a"): ["fan-1", "fan-2"], ("north", "hall-b"): ["pump-1"],
              ("south", "mill"): ["fan-3", "boiler-1", "boiler-2", "boiler-3"]}
    rows = [(s, b, a) for (s, b), assets in layout.items() for a in assets]
    rows += [rows[0], ("south", "shed", None)]  # a repeated row and an empty building
    return spark.createDataFrame(rows, "site_id string, building_id string, asset_id string")


def test_hierarchy_counts_and_depths(spark):
    placements = fleet(spark)
    dim_asset = spark.createDataFrame([("fan-1", "AHU")], "asset_id string, asset_type string")
    vertices = hierarchy.hierarchy_vertices(placements, dim_asset).collect()
    edges = hierarchy.hierarchy_edges(placements).collect()
    assert len(vertices) == 13 and len(edges) == 11
    assert {v.type for v in vertices if v.id == "fan-1"} == {"AHU"}
    ancestors = {(r.id, r.ancestor): r.depth
                 for r in hierarchy.hierarchy_ancestors(placements).collect()}
    assert ancestors[("fan-1", "hall-a")] == 1 and ancestors[("fan-1", "north")] == 2
    assert len(ancestors) == 7 * 2 + 4


def test_rollup_site_equals_sum_of_buildings(spark):
    placements = fleet(spark)
    dim_asset = spark.createDataFrame([], "asset_id string, asset_type string")
    energy = spark.createDataFrame(
        [("fan-1", Decimal("1.50")), ("pump-1", Decimal("2.25")),
         ("fan-9", Decimal("7.00")), ("boiler-1", None)],
        "asset_id string, energy_kwh decimal(10,2)")
    got = {(r.label, r.id): r.energy for r in
           hierarchy.hierarchy_energy_rollup(placements, dim_asset, energy).collect()}
    assert got[("Site", "north")] == Decimal("3.75")
    assert got[("Building", "hall-a")] + got[("Building", "hall-b")] == Decimal("3.75")
    assert got[("Asset", "boiler-1")] is None and got[("Site", "south")] is None


def test_constraint_audit_counts(spark):
    def df(schema, rows):
        return spark.createDataFrame(rows, schema)

    tables = {
        "dim_site": df("site_id string", [("s1",), ("s1",)]),
        "dim_building": df("building_id string, site_id string", [("b1", "s1"), ("b2", "sX")]),
        "dim_asset": df("asset_id string, building_id string", [("a1", None)]),
        "dim_time": df("time_id bigint, date date, hour int, minute int", [(1, None, 0, 0)]),
        "fact_telemetry": df("telemetry_id string, time_id bigint, site_id string, "
                             "building_id string, asset_id string", [("t", 1, None, "b1", "a1")]),
        "fact_energy": df("energy_id string, time_id bigint, site_id string, building_id string, "
                          "asset_id string", [("e", 2, "s1", "b1", "a2")]),
        "fact_event": df("event_id string, time_id bigint, asset_id string", [("v", None, "a1")]),
    }
    got = {(r.table_name, r.constraint_name): r.violations
           for r in constraint_audit(tables).collect()}
    assert len(got) == 22
    assert got[("dim_site", "primary_key")] == 1
    assert got[("dim_building", "fk_site_id")] == 1
    assert got[("dim_asset", "fk_building_id")] == 0
    assert got[("fact_energy", "fk_time_id")] == 1 and got[("fact_energy", "fk_asset_id")] == 1
    assert got[("dim_time", "not_null_date")] == 1
