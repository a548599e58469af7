"""CLI tests for every corpus job, using tables with nulls, duplicate rows and duplicate keys."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meander.llm import cli, jobs
from tests.llm.texts import EDGE_CASE_TABLES, write_corpus

DOC_IDS = {row[0] for row in EDGE_CASE_TABLES["documents"]}
# Rows with a null ID cannot be assigned to a near-duplicate class or a conversation.
EXPECTED_IDS = {
    jobs.near_duplicate_classes: DOC_IDS - {None},
    jobs.training_chats: {1, 2},
}


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_job_output_contains_expected_ids(spark, tmp_path, job):
    data_dir = write_corpus(spark, tmp_path, **EDGE_CASE_TABLES)
    output_dir = tmp_path / "result"
    cli.main([job.__name__, data_dir, f"--output={output_dir}"], spark)
    assert set(pq.read_table(output_dir).column(0).to_pylist()) == EXPECTED_IDS.get(
        job, DOC_IDS
    )


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["license_report", data_dir, f"--output={data_dir}"], spark)
