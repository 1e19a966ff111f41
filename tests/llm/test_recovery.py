"""Test that results are unchanged when each input task fails once near completion and is retried."""

import pytest
from pyspark import TaskContext

from shopmill.llm.packing import pack_documents
from shopmill.llm.repeats import remove_repeats
from shopmill.llm.token_store import TokenStore
from shopmill.sources.scratch import create_scratch_dir
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows


def stored(docs, encoding):
    return TokenStore.write(
        docs, create_scratch_dir(docs.sparkSession, "store"), encoding
    ).documents()


@pytest.mark.parametrize(
    "operator",
    [pack_documents, stored, lambda docs, _: remove_repeats(docs)],
    ids=["packing", "token store", "repeats"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, encoding, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs = documents(
        spark, [(doc_id, generate_text(400, doc_id % 25)) for doc_id in range(40)], 2
    )
    docs = docs.select("doc_id", "text")
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert_same_rows(operator(flaky_docs, encoding), operator(docs, encoding))
