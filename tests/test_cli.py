"""The command line runs a job and writes its result."""

from conftest import data_root

from forgelake.__main__ import jobs, main
from forgelake.sources.tables import work_folder


def test_command_line_writes_a_job_result(spark, capsys):
    out = work_folder(spark, "cli-test")
    main(["language_usage", str(data_root() / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["language", "number_of_used", "number_of_repositories"]
    main(["--list"])
    listed = capsys.readouterr().out
    assert all(name in listed for name in jobs())
