"""Test the CLI commands end to end, following the workflows in the README."""

import pytest

from starledger import cli
from starledger.queries import serving_sql, statistics_sql, streams_sql
from starledger.sources.serving import ParquetTables
from tests.folder_topics import FolderTopics
from tests.support import assert_same, run_sql


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    def run_command(command):
        if "--job-id" in command:
            command += " --state {out}/state"
        cli.main(
            command.format(
                data=awkward_dir, out=tmp_path, now="2025-06-30T12:00"
            ).split()
        )

    return run_command


def test_pipeline_builds_serving_tables_from_api_pages(
    spark, run, tmp_path, awkward_dir, capsys
):
    run("ingest --source {data}/api_fetches.parquet --output {out}/log")
    run("screen --source {out}/log/reviews --output {out}/routes --job-id screen")
    run(
        "aggregate --source {out}/routes --screened --output {out}/stats --now {now} --job-id sum"
    )
    run("serve --source {out}/stats/feeds --serving {out}/serving --job-id serve")
    serving_df = ParquetTables(spark, f"{tmp_path}/serving").read()
    assert_same(serving_df, run_sql(serving_sql.SERVED_FROM_PAGES, awkward_dir))
    assert "valid: " in capsys.readouterr().out


def test_pipeline_builds_serving_tables_via_topics(
    spark, run, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        cli, "_topics", lambda *_: FolderTopics(spark, f"{tmp_path}/broker")
    )
    run("ingest --source {data}/api_fetches.parquet --output {out}/log")
    run("publish --source {out}/log/reviews --topic reviews --job-id send")
    run(
        "chain --source topic:reviews --output {out} --serving {out}/a --now {now} --job-id chain"
    )
    run("publish --source {out}/feeds --job-id send")
    run("serve --source topic: --serving {out}/b --job-id serve")
    expected = run_sql(serving_sql.SERVED_FROM_PAGES, awkward_dir)
    for serving_dir in "ab":
        assert_same(ParquetTables(spark, f"{tmp_path}/{serving_dir}").read(), expected)


def test_expire_and_serve_populate_serving_table(spark, run, tmp_path, awkward_dir):
    run(
        "expire --source {data}/reviews.parquet --output {out} --now {now} --job-id expire"
    )
    run("serve --source {out}/feeds --serving {out}/serving --job-id serve")
    serving_df = ParquetTables(spark, f"{tmp_path}/serving", ["expiring-stats"]).read()
    assert_same(
        serving_df.drop("feed"), run_sql(streams_sql.EXPIRING_STATS, awkward_dir)
    )


def test_expire_chain_runs_in_size_limited_batches(spark, run, tmp_path, awkward_dir):
    run(
        "expire-chain --source {data}/reviews.parquet --output {out} --serving {out}/serving "
        "--feed recent-stats-low-api --now {now} --batch-bytes 20000 --job-id chain"
    )
    serving_df = ParquetTables(
        spark, f"{tmp_path}/serving", ["recent-stats-low-api"]
    ).read()
    assert_same(serving_df, run_sql(serving_sql.SERVED_EXPIRING_STATS, awkward_dir))
    assert len(list(tmp_path.glob("signed/load=batch-*"))) > 1


def test_query_command(spark, run, tmp_path, awkward_dir):
    run("query top_courses --data {data} --save {out}/top")
    saved_df = spark.read.parquet(f"{tmp_path}/top")
    assert_same(saved_df, run_sql(statistics_sql.TOP_COURSES, awkward_dir))
    with pytest.raises(SystemExit, match="top_courses"):
        run("query nothing --data {data}")
