"""Tests for the CLI and the session helpers."""

from types import SimpleNamespace

import pytest

from offerloom import cli, session


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--result" in capsys.readouterr().out


def test_cli_passes_options_to_job(spark, sample, tmp_path):
    path_args = [
        "--tables",
        sample.folder,
        "--output",
        f"{tmp_path}/output",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["home_feed", *path_args, "--threshold", "60"])
    descriptions = [
        row.description
        for row in spark.read.parquet(f"{tmp_path}/result").dropna().collect()
    ]
    assert descriptions and all(
        int(text.split()[-2].rstrip("%")) >= 60 for text in descriptions
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        session.get_shared_folder(make_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_cluster_session(None))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(session.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        session.collect_at_most(spark.range(4), 3, "rows")


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    with session.default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "offerloom.test": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("offerloom.test"),
        ) == ("8", "on")
    assert spark.conf.get("offerloom.test", None) is None
