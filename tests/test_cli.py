from pathlib import Path

import pytest

from snapsight.cli import main
from snapsight.models.forest import RecipientModel
from snapsight.plans import features_sql
from snapsight.plans.catalog import JOBS
from tests.helpers import assert_same_rows, run_sql


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_writes_job_output(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["run", "snap_frames", tiny_dir, "--out", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), run_sql(features_sql.SNAP_FRAMES, tiny_dir)
    )


def test_only_stateful_jobs_accept_state_dir(spark, tiny_dir, tmp_path):
    main(["run", "stream_snap_frames", tiny_dir, "--state", str(tmp_path)])
    assert (tmp_path / "rows").is_dir()
    with pytest.raises(SystemExit, match="keeps no state"):
        main(["run", "snap_frames", tiny_dir, "--state", str(tmp_path)])


def test_load_then_train_then_score(spark, tiny_dir, small_dir, tmp_path, capsys):
    warehouse_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("warehouse", "model", "scores")
    )
    main(["load", small_dir, warehouse_dir])
    train_args = ["train", warehouse_dir, "--format", "warehouse", "--model", model_dir]
    grid_args = (
        "--num-trees 3 --max-depth 1 2 --min-child-rows 5 --feature-subset onethird"
    )
    main([*train_args, *grid_args.split(), "--metric", "pr_auc"])
    assert RecipientModel.load(spark, model_dir).settings.feature_subset == "onethird"
    stdout = capsys.readouterr().out
    assert all(
        name in stdout
        for name in ("rejected_lines", "percentage", "is_best", "roc_auc")
    )

    main(
        [
            "score",
            tiny_dir,
            model_dir,
            "--format",
            "parquet",
            "--threshold",
            "0.3",
            "--out",
            scores_dir,
        ]
    )
    complete_examples = run_sql(features_sql.COMPLETE_EXAMPLES, tiny_dir)
    scores = spark.read.parquet(scores_dir).toPandas()
    assert scores.probability.between(0, 1).sum() == len(complete_examples)
    assert scores.probability.between(0.3, 0.5).any()
    assert (scores.prediction == (scores.probability >= 0.3)).all()
    with pytest.raises(SystemExit, match="not empty"):
        main(train_args)
