import os

from wattlake.__main__ import REPORTS, main


def test_report_command_prints_rows(spark, data_root, capsys):
    main(["report", "site_total_energy", os.path.join(data_root, "sf0.001")])
    out = capsys.readouterr().out
    assert "total" in out and "+-" in out


def test_every_ready_made_job_is_a_report_choice():
    assert {"top_assets_by_energy", "fault_reading_context", "gold_batch"} <= set(REPORTS)
    assert "lakehouse_for" not in REPORTS
