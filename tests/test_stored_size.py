from starcast.sources.versions import BatchLog
from tests.compare import assert_same_rows


def test_batch_log_compresses_appended_ids(spark, tmp_path):
    user_ids_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "md5(string(id)) AS user_id"
    )
    log = BatchLog(spark, str(tmp_path), ["user_id"])
    log.append(user_ids_df, 0)
    assert_same_rows(log.read(), user_ids_df)
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("*.parquet"))
        < 0.7 * 32 * 5000
    )
