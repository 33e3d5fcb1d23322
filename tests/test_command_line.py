import pytest

from clickmill.__main__ import main
from clickmill.jobs import get_job_registry


def test_lists_and_describes_jobs(capsys):
    main([])
    assert len(capsys.readouterr().out.splitlines()) == len(get_job_registry())
    main(["stratified_folds"])
    assert "--set folds=5" in capsys.readouterr().out


def test_runs_job_with_parameters_and_persists_output(spark, tiny_dir, workspace):
    main(
        [
            "build_named_dataset",
            tiny_dir,
            "--out",
            workspace.root,
            "--set",
            "dataset=set0",
        ]
    )
    assert workspace.latest("datasets/set0")
    assert (
        workspace.load_table("results/build_named_dataset").count()
        == 100 * 5_000 // 185
    )


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["roc_auc", "data", "--set", "depth=3"], ["--set", "depth"]],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
