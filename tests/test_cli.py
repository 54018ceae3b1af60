from tallystar.__main__ import available_jobs, main


def test_every_job_is_offered():
    offered = available_jobs()
    assert {"warehouse_refresh", "province_monthly", "stage_feed", "stream_province_daily"} <= set(offered)


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert main(["dim_case", "--root", sf0001]) == 0
    assert "dim_case: 11 rows" in capsys.readouterr().out
