import os

import pytest

from farelane.llm.files import write_partitions
from tests.support.frames import collect_multiset, with_failing_task


def test_failed_job_leaves_no_files_and_can_be_retried(spark, tmp_path):
    def write_ids(stream, batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        stream.write(bytes(ids))
        return {"total": sum(ids)}

    df = spark.range(6, numPartitions=3).filter("id NOT IN (2, 3)")
    with pytest.raises(Exception, match="broken on purpose"):
        write_partitions(
            with_failing_task(df), tmp_path, ".bin", write_ids, "total bigint"
        )
    assert os.listdir(tmp_path) == []
    manifest = write_partitions(df, tmp_path, ".bin", write_ids, "total bigint")
    assert collect_multiset(manifest) == {
        ("part-00000000.bin", 2, 1): 1,
        ("part-00000002.bin", 2, 9): 1,
    }
    assert [path.read_bytes() for path in sorted(tmp_path.iterdir())] == [
        b"\0\1",
        b"\4\5",
    ]
