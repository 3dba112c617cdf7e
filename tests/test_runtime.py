"""Where jobs keep intermediate tables."""

from casework import runtime


def test_checkpoint_folder_comes_from_the_session_setting(spark):
    root = runtime.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/") in root


def test_fresh_folders_are_new_and_below_the_checkpoint_root(spark):
    a, b = runtime.fresh_dir(spark, "x"), runtime.fresh_dir(spark, "x")
    assert a != b
    assert a.startswith(runtime.checkpoint_root(spark).rstrip("/"))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    out = runtime.cut_lineage(df)
    assert sorted(r.n for r in out.collect()) == list(range(10))
