import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.llm.stages import row_counts, run_with_checkpoints


def write_corpus(folder, size):
    folder.mkdir()
    ids = pa.array(range(size), pa.int64())
    pq.write_table(pa.table({"doc_id": ids}), folder / "documents.parquet")
    return str(folder)


def make_filter_stage(name, condition, started_stages):
    def stage(_spark, docs, _folder):
        started_stages.append(name)
        return docs.where(condition)

    return name, stage


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path):
    folders = (write_corpus(tmp_path / "data", 10), str(tmp_path / "output"))
    started_stages = []
    even_stage = make_filter_stage("even", "doc_id % 2 = 0", started_stages)
    failing_stage = make_filter_stage(
        "small",
        "assert_true(doc_id < 5, 'stopped for the test') IS NULL",
        started_stages,
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_with_checkpoints(spark, [even_stage, failing_stage], *folders)

    for _ in range(2):
        results = run_with_checkpoints(
            spark,
            [even_stage, make_filter_stage("small", "doc_id < 5", started_stages)],
            *folders,
        )

    assert started_stages == ["even", "small", "small"]
    assert row_counts(results).collect() == [
        (0, "documents", 10),
        (1, "even", 5),
        (2, "small", 3),
    ]


def test_checkpoints_from_another_corpus_are_not_reused(spark, tmp_path):
    stages = [make_filter_stage("all", "true", [])]
    output_dir = str(tmp_path / "output")
    for size in (3, 0):
        input_dir = write_corpus(tmp_path / f"data{size}", size)
        assert (
            run_with_checkpoints(spark, stages, input_dir, output_dir)["all"].count()
            == size
        )
