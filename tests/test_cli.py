"""The command line runs a job and the refresh."""

from placetier.__main__ import available_jobs, main


def test_lists_every_job():
    jobs = available_jobs()
    assert "provider_map" in jobs and "daily_refresh" in jobs and len(jobs) >= 60


def test_job_and_refresh(spark, sf0001, scratch, capsys):
    assert main(["job", "tier_counts_by_category", sf0001, f"{scratch}/out", "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(f"{scratch}/out").count() > 0
    assert main(["refresh", sf0001, f"{scratch}/wh", "--until", "land_ratings"]) == 0
    assert "stopped after land_ratings" in capsys.readouterr().out
    assert main(["refresh", sf0001, f"{scratch}/wh"]) == 0
    assert "refreshed" in capsys.readouterr().out


def test_list_prints_every_job_with_its_purpose(capsys):
    assert main(["list"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert len(lines) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in lines)
