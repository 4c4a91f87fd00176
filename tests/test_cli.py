"""Tests for the CLI, covering individual stages and the JSON output consumed by a website."""

import json

import pytest

from nextread import cli
from nextread.queries.refresh import RECOMMEND_END_TO_END_SQL
from tests.comparison import assert_matches_sql
from tests.shop import USERS, odd_tables, write_tables


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, odd_shop, output, capsys):
    def run_job(name, *options):
        cli.main(
            [name, "--source", odd_shop, "--output", str(output), *map(str, options)]
        )
        return json.loads(capsys.readouterr().out)

    return run_job


def read_json_documents(directory):
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--source" in capsys.readouterr().out


def test_check_sources_prints_row_counts(run):
    counts = run("check-sources")
    assert len(counts) == 6 and counts == {
        name: odd_tables()[name].num_rows for name in counts
    }


def test_individual_stages_match_end_to_end_run(spark, run, odd_shop, output):
    with pytest.raises(ValueError, match="needs an encoder"):
        run("refresh")
    assert not output.exists()
    assert run("embed-books", "--encoder", "hashing")["rows"] > 0
    for stage in ("publish-books", "build-weights", "build-profiles", "publish-users"):
        assert run(stage)["rows"] > 0
    assert run("best-books", "--name", "best_books=shelf")["table"] == "shelf"
    ranked = spark.read.parquet(str(output / "shelf.parquet"))
    assert_matches_sql(ranked, RECOMMEND_END_TO_END_SQL, odd_shop)

    top_books = (
        ranked.filter(f"user_id = {USERS[0]} AND rank <= 3")
        .orderBy("rank")
        .select("book_id", "score")
        .collect()
    )
    expected = {
        "user_id": USERS[0],
        "recommendations": [row.asDict() for row in top_books],
    }
    assert run("respond", "--user-id", USERS[0], "--k", 3) == expected
    assert run("respond", "--user-id", 424242) == {
        "user_id": 424242,
        "recommendations": [],
    }


def test_write_lists_overwrites_json_documents_on_rerun(run, output):
    for k in (5, 2):
        run("write-lists", "--points", "source", "--k", k)
    documents = read_json_documents(output / "store" / "recommendation_lists")
    assert sorted(document["user_id"] for document in documents) == sorted(
        odd_tables()["dim_users"][0].to_pylist()
    )
    assert {len(document["recommendations"]) for document in documents} == {0, 2}


def test_serve_requests_writes_json_recommendations_for_valid_requests(run, output):
    summary = run("serve-requests", "--points", "source")
    responses = read_json_documents(output / "store" / "responses")
    assert (
        summary["rows"]
        == len(responses)
        == len({response["request_id"] for response in responses})
    )
    assert all(
        ("recommendations" in response) == (response["status"] == "ok")
        for response in responses
    )
    assert {len(response.get("recommendations", ())) for response in responses} == {
        0,
        1,
        7,
        20,
        100,
    }


def test_collection_is_exported_in_batches(run, tmp_path):
    export_dir = tmp_path / "export"
    summary = run(
        "export-collection",
        "--points",
        "source",
        "--kind",
        "users",
        "--folder",
        export_dir,
        "--batch-size",
        1,
    )
    assert (
        summary["rows"]
        == len(list(export_dir.glob("*.parquet")))
        == odd_tables()["user_collection"].num_rows
    )
    with pytest.raises(FileExistsError, match="folder of its own"):
        run(
            "export-collection",
            "--points",
            "source",
            "--kind",
            "users",
            "--folder",
            export_dir,
            "--batch-size",
            7,
        )


def test_streaming_matches_batch_with_custom_weights(run, tmp_path):
    (tmp_path / "feeds").mkdir()
    for name in ("fact_cart", "fact_sales"):
        write_tables(
            tmp_path / "feeds" / f"{name}.parquet", {"delivery": odd_tables()[name]}
        )
    options = (
        "--source",
        tmp_path / "feeds",
        "--action-weight",
        "cart=0",
        "--paid-statuses",
        "pending",
    )
    assert (
        run("stream-weights", *options)
        == run("build-weights", *options)
        != run("build-weights")
    )
