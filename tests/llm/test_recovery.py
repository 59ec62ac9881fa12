"""Operators must return the same results after task retries and clean up their intermediate tables."""

import pytest
from pyspark import TaskContext

from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.queries import default_tokenizer
from parcelhouse.llm.repeated_windows import remove_repeated_windows
from parcelhouse.llm.workspace import Workspace
from parcelhouse.sources.folders import Folder
from tests.llm.support import assert_rows_equal


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: remove_repeated_windows(df, block_bytes=2000),
        lambda df: pack_documents(df, default_tokenizer()),
    ],
    ids=["windows", "packing"],
)
def test_task_retries_do_not_change_results(documents, corpus, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    df = documents(corpus)
    assert_rows_equal(
        operator(df.mapInArrow(fail_first_attempt, df.schema)).collect(),
        operator(df).collect(),
    )


def test_workspace_deletes_discarded_tables_and_preserves_spark_conf(spark):
    original_conf = spark.conf.getAll
    workspace = Workspace(spark, "trial")
    intermediate_df = workspace.store(spark.range(3), spark.range(3, 5))
    final_df = workspace.store(intermediate_df.distinct())
    workspace.discard_all_but(final_df)
    assert not any(Folder(spark, file).has("") for file in intermediate_df.inputFiles())
    assert final_df.count() == 5 and spark.conf.getAll == original_conf
