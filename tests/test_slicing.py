from clickmill.operators.ordering import with_position
from clickmill.operators.slicing import MAX_TASKS_SETTING, SLICES_PER_TASK, slice_groups


def test_max_tasks_setting_limits_cut_points_without_changing_results(spark):
    df = spark.range(20_000)
    fine = slice_groups(df, (), ["id"], min_tasks=64)
    spark.conf.set(MAX_TASKS_SETTING, "4")
    try:
        coarse = slice_groups(df, (), ["id"], min_tasks=64)
    finally:
        spark.conf.unset(MAX_TASKS_SETTING)
    assert (
        len(coarse.cuts) <= 5 * SLICES_PER_TASK
        and len(fine.cuts) >= 60 * SLICES_PER_TASK
    )
    for slices in (coarse, fine):
        assert (
            with_position(df, ["id"], slices=slices).where("position = id").count()
            == 20_000
        )
