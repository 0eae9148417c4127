"""End-to-end CLI tests, from input files to output files. All IDs and malformed lines are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from starcast.cli import main
from starcast.jobs.ingest import Warehouse
from starcast.plans.models import hybrid_predict_job
from starcast.sources.tables import read_table
from tests.compare import assert_same_rows

HEADER = "user_id, business_id, prediction"


@pytest.fixture
def data_folder(tmp_path) -> Path:
    folder = tmp_path / "data"
    folder.mkdir()
    ratings = [
        "u, b, s",
        "ann,inn,5",
        "u, b, s",
        "ann,pub,3.0",
        "bo,inn, 4 ",
        "bo,bar,",
    ]
    (folder / "site_train.csv").write_text("\r\n".join(ratings))
    records_by_source = {
        "user": [
            {"user_id": "ann", "fans": 1},
            {"user_id": "ann", "fans": "7", "friends": ["bo"]},
        ],
        "business": [
            {
                "business_id": "inn",
                "attributes": {"WiFi": "free", "RestaurantsPriceRange2": 4},
            }
        ],
        "checkin": [
            {"business_id": "inn", "time": {"Fri-19": 8}},
            {"business_id": "inn", "time": ["a", "b"]},
        ],
        "photo": [],
        "tip": [{"business_id": "inn", "user_id": "ann", "likes": 2}],
    }
    for source, records in records_by_source.items():
        (folder / f"{source}.json").write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    (tmp_path / "pairs.csv").write_text(
        "u,b,s\nbo,pub,4\nann,inn\nu,b,s\ncy,den,1\nbo,pub,4\n"
    )
    return folder


def run_command(*args) -> None:
    main(["--log-level=OFF", *map(str, args)])


def read_output_lines(folder: Path) -> list[str]:
    parts = [
        part.read_text().splitlines()
        for part in sorted(folder.glob("predictions-*.csv"))
    ]
    assert parts and all(lines[0] == HEADER for lines in parts)
    return [line for lines in parts for line in lines[1:]]


def test_predict_output_matches_train_then_score(spark, data_folder, tmp_path, capsys):
    pairs_path = tmp_path / "pairs.csv"
    model_path = tmp_path / "saved"
    options = ["--n-trees=2", "--max-depth=1", "--cf-weight=0.5"]
    run_command(
        "predict",
        data_folder,
        pairs_path,
        tmp_path / "direct",
        *options,
        "--run-folder",
        tmp_path / "run",
    )
    report = capsys.readouterr().out
    run_command("train", data_folder, model_path, *options)
    run_command("score", model_path, pairs_path, tmp_path / "later")

    lines = read_output_lines(tmp_path / "direct")
    assert [line.rpartition(",")[0] for line in lines] == [
        "bo,pub",
        "ann,inn",
        "cy,den",
        "bo,pub",
    ]
    assert lines == read_output_lines(tmp_path / "later")
    assert (
        "hybrid RMSE" in report
        and "over 3 rows" in report
        and report == capsys.readouterr().out
    )

    run_command(
        "predict",
        data_folder,
        pairs_path,
        tmp_path / "again",
        *options,
        "--run-folder",
        tmp_path / "run",
    )
    assert lines == read_output_lines(tmp_path / "again")
    pairs_path.write_text("u,b\nann,pub\n")
    with pytest.raises(ValueError, match="other inputs"):
        run_command(
            "predict",
            data_folder,
            pairs_path,
            tmp_path / "direct",
            *options,
            "--run-folder",
            tmp_path / "run",
        )


def test_load_ingests_new_files_incrementally(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_name, content in (
        ("b.csv", "u,b\nann,inn\noops\nbo,inn\n"),
        ("a.csv", "u,b,s\n" + "cy,den,2\n" * 9),
    ):
        (tmp_path / "in" / file_name).write_text(content)
        run_command("load", "--kind=pairs", tmp_path / "in", tmp_path / "warehouse")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected = [("ann", 1), ("bo", 2), *(("cy", pair_no) for pair_no in range(1, 10))]
    assert_same_rows(warehouse.records("pairs").select("user_id", "pair_no"), expected)
    assert_same_rows(
        warehouse.quarantine("pairs").drop("file_name"), [(3, "bad_fields", "oops")]
    )
