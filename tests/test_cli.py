"""The command line lists queries and runs one to a file."""

from aerolens.__main__ import available, main
from support import data_dir


def test_every_entry_point_is_documented():
    queries = available()
    assert "city_ranking" in queries and "stream_station_windows" in queries
    assert all(fn.__doc__ for fn in queries.values())


def test_run_writes_the_result(spark, tmp_dir, capsys):
    assert main(["list"]) == 0
    assert "city_ranking:" in capsys.readouterr().out
    out = f"{tmp_dir}/ranking"
    assert main(["run", "city_ranking", "--data", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
