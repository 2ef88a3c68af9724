import os

from rivulet.__main__ import main


def test_cli_writes_a_query_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["user_money_sum", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
