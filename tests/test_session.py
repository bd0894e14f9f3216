import uuid

from reelscope.session import delete_own, list_children, path_exists, scratch_path, work_dir


def test_work_dir_is_the_sessions_shared_folder(spark):
    folder = work_dir(spark)
    assert folder
    assert folder == work_dir(spark)


def test_scratch_paths_are_fresh_and_removable(spark):
    a, b = scratch_path(spark, "t"), scratch_path(spark, "t")
    assert a != b and a.startswith(work_dir(spark))
    spark.createDataFrame([(1,)], "x int").write.parquet(a)
    assert path_exists(spark, a)
    names = [n for n, _ in list_children(spark, a)]
    assert any(n.endswith(".parquet") for n in names)
    delete_own(spark, a)
    assert not path_exists(spark, a)
    assert list_children(spark, f"{a}-{uuid.uuid4().hex}") == []
