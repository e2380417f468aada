"""Tests that checkpoints are reused only if they are complete and their inputs are unchanged."""

import pytest

from opslake.llm.restarts import input_digest, load_or_compute


@pytest.mark.parametrize("size", [0, 3])
def test_reuses_only_completed_attempts(spark, tmp_path, size):
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "attempt-0" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    assert (
        load_or_compute(spark, str(tmp_path), lambda: spark.range(size)).count() == size
    )
    assert load_or_compute(spark, str(tmp_path), lambda: spark.range(9)).count() == size
    assert partial_file.exists()


def test_digest_changes_when_input_files_change(spark, target):
    def compute_digest() -> str:
        return input_digest([spark.read.parquet(target)])

    digests = []
    for size in (0, 2, 2):
        spark.range(size).write.mode("append").parquet(target)
        digests.append(compute_digest())
    assert len(set(digests)) == 3 and compute_digest() == digests[-1]
