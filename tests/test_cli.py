"""Test the CLI commands using the shared test SparkSession."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel

from faregauge.cli import main, table_jobs
from faregauge.models.store import load_model

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def test_generate_train_and_score_end_to_end(spark, tmp_path, caplog):
    run(f"generate --rides 900 --format csv --output {tmp_path}/history")
    run(f"generate --rides 600 --format json --seed 7 --output {tmp_path}/feed")
    run(
        f"fare --history {tmp_path}/history --model {tmp_path}/fare --feed {tmp_path}/feed --output {tmp_path}/rides"
    )
    assert "on 900 rows" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/rides").dropna().count() == 600

    run(f"train trend --history {tmp_path}/history --model {tmp_path}/trend")
    run(
        f"trend --model {tmp_path}/trend --feed {tmp_path}/feed --output {tmp_path}/windows --slide 300 --delay 0"
    )
    assert spark.read.parquet(f"{tmp_path}/windows").count() == 1


def test_deploys_and_exports_registered_model(spark, rough_dir, tmp_path):
    run(f"deploy --registry {rough_dir}/fare_models.parquet --model {tmp_path}/model")
    assert load_model(spark, f"{tmp_path}/model").model_id == 2**40
    run(f"export --model {tmp_path}/model --output {tmp_path}/export")
    assert PipelineModel.load(f"{tmp_path}/export").stages[
        -1
    ].intercept == pytest.approx(8)
    run(f"export --model {tmp_path}/model --output {tmp_path}/bare --format regression")
    assert LinearRegressionModel.load(f"{tmp_path}/bare").intercept == pytest.approx(8)


def test_jobs_are_listed_shown_and_saved(spark, rough_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        table_jobs()
    )
    run(f"run history_quality_report --data {rough_dir}")
    assert "n_unreadable" in capsys.readouterr().out
    run(f"run history_quality_report --data {rough_dir} --save {tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 5


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "fare --model {folder}/model --feed {folder} --output console",
            "no history was given",
        ),
        (
            "trend --model {folder}/model --feed {folder} --output console --slide 600",
            "no longer than the window",
        ),
        ("generate --rides 1 --format csv --output {folder}", "exists already"),
        (
            "run fare_trend_rollup --data {folder} --output {folder}",
            "takes no --output",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, command, message):
    with pytest.raises(SystemExit, match=message):
        run(command.format(folder=tmp_path))


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("fare --model m --feed f", "required: --output"),
        (
            "trend --model m --feed f --output o --max-files-per-batch 1",
            "unrecognized arguments",
        ),
    ],
)
def test_rejects_arguments_that_risk_data_loss_or_console_flooding(
    capsys, command, message
):
    with pytest.raises(SystemExit):
        run(command)
    assert message in capsys.readouterr().err
