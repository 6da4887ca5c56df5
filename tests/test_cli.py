"""End-to-end CLI tests in which each job reads the output published by upstream jobs."""

import json
import shlex

import pytest

from shelfwise import schemas
from shelfwise.cli.main import main
from shelfwise.operators.ranking import flatten
from shelfwise.queries import realtime, statistics
from shelfwise.sources.published import open_table
from tests.support import assert_matches_sql, rows_of, write_tables


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, asserts success and returns its parsed JSON report."""

    def run_command(command_line):
        assert main(shlex.split(command_line), spark) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def files(tmp_path):
    catalog = [f"{product}^Item {product}^1^X^url^all^tag" for product in range(6)]
    ratings = [
        f"{u},{p},{1 + (u + p) % 5},{u}"
        for u in range(9)
        for p in range(6)
        if (u + p) % 3
    ]
    (tmp_path / "products.txt").write_text("\n".join(catalog))
    (tmp_path / "ratings.txt").write_text("\n".join(ratings))
    return (
        f"--product-file {tmp_path}/products.txt --rating-file {tmp_path}/ratings.txt"
    )


def test_pipeline_from_text_files_to_serving_table(spark, run, files, tmp_path):
    out = tmp_path
    model_args = (
        f"--user-factors {out}/offline/model --product-factors {out}/offline/model"
    )
    assert run(f"load {files} --output {out}/loaded")["lines"][1]["total_lines"] == 36
    run(
        f"statistics --ratings {out}/loaded --output {out}/rankings --zone Asia/Shanghai"
    )
    run(
        f"offline-recs --ratings {out}/loaded --output {out}/offline --rank 3 --sweeps 1"
    )
    run(
        f"backfill-live-recs --live-recs {out}/live --ratings {out}/loaded"
        f" --similarity-lists {out}/offline/lists"
    )
    run(
        f"prune-live-recs --live-recs {out}/live --ratings {out}/loaded --products {out}/loaded"
    )
    run(
        f"serve --live-recs {out}/live {model_args} --ratings {out}/loaded --products {out}/loaded"
        f" --output {out}/served --list-length 2"
    )
    run(
        f"export-table --table served_recs --source {out}/served --path {out}/json --format json"
    )

    served = spark.read.json(f"{out}/json").collect()
    assert sorted(row.user_id for row in served) == list(range(9))
    assert all(
        entry.name == f"Item {entry.product_id}" for row in served for entry in row.recs
    )
    counts = rows_of(open_table(spark, f"{out}/rankings", schemas.POPULAR_PRODUCTS))
    assert counts == [(product, 6) for product in range(6)]


def test_strict_load_fails_on_malformed_input(spark, files, tmp_path, location, capsys):
    arguments = shlex.split(f"strict-load {files} --output {location}")
    assert main(arguments, spark) == 0
    (tmp_path / "ratings.txt").write_text("1,1,1,1\nmade-up broken line")
    assert main(arguments, spark) == 1
    assert "'first_bad_line_id': 2" in capsys.readouterr().err
    assert open_table(spark, location, schemas.RATINGS).count() == 36


def test_tune_reports_best_hyperparameters(run, odd_shop, location):
    grid_args = "--ranks 2 --reg-params 0.1 100 --sweeps 1 --train-share 0.7 --seed 1"
    report = run(
        f"tune --ratings {odd_shop}/ratings.parquet --output {location} {grid_args}"
    )
    assert (report["best"]["model_rank"], report["best"]["reg_param"]) == (2, 0.1)


def test_online_job_skips_backlog_by_default(spark, run, odd_shop, tmp_path):
    online_command = (
        f"online --source {odd_shop}/rating_messages.parquet --until-caught-up"
        f" --live-recs {tmp_path}/live --initial-recs {odd_shop}/live_recs.parquet"
        f" --similarity-lists {odd_shop}/similarity_lists.parquet"
        f" --ratings {odd_shop}/ratings.parquet --recent-lists {odd_shop}/recent_lists.parquet"
    )
    run(f"{online_command} --output {tmp_path}/from_latest")
    recs_df = open_table(spark, f"{tmp_path}/live", schemas.LIVE_RECS)
    assert_matches_sql(recs_df, "SELECT * FROM live_recs", odd_shop)

    run(f"{online_command} --output {tmp_path}/from_earliest --start earliest")
    recs_df = open_table(spark, f"{tmp_path}/live", schemas.LIVE_RECS)
    assert_matches_sql(flatten(recs_df), realtime.LIVE_LISTS_SQL, odd_shop)


def test_streamed_rating_updates_later_recs_in_sink(spark, run, tmp_path):
    similarities = [
        (1, [(2, 0.88), (3, 0.9)]),
        (2, [(1, 0.88), (4, 0.9)]),
        (3, [(1, 0.9)]),
    ]
    out = write_tables(
        tmp_path, {schemas.SIMILARITY_LISTS: similarities, schemas.RATINGS: []}
    )
    source_args = f"--source text:{out}/topic --start earliest --until-caught-up"
    (tmp_path / "topic").mkdir()
    for day, messages in enumerate(["7|1|5|10\n8|9|5|10", "7|4|5|20\n7|1|5|21"]):
        (tmp_path / "topic" / f"day-{day}").write_text(messages)
        run(f"recent-ratings {source_args} --output {out}/recent")
        run(
            f"online {source_args} --output {out}/online --live-recs {out}/live"
            f" --similarity-lists {out}/similarity_lists.parquet --ratings {out}/ratings.parquet"
            f" --recent-lists {out}/recent/lists"
            f" --format orc --option path={out}/sink --field user_id=userId"
        )
    sink_df = spark.read.orc(f"{out}/sink")
    assert rows_of(
        sink_df.select("delivery", "userId", "change_type", "recs.product_id")
    ) == [
        (1, 7, "insert", [3, 2]),
        (1, 8, "insert", []),
        (2, 7, "replace", [2, 3]),
    ]


def test_query_can_be_run_by_name(spark, run, odd_shop, location):
    run(f"query --name average_scores --data-dir {odd_shop} --output {location}")
    assert_matches_sql(
        spark.read.parquet(location), statistics.AVERAGE_SCORES_SQL, odd_shop
    )
