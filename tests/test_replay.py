"""All replies in this file are made up for the tests."""

from factmill.operators.inference import call_model
from factmill.settings import CallPolicy
from tests.support import frame, collect_sorted_tuples

REPLY_LOG_SCHEMA = (
    "doc_id long, run_id long, attempt int, reply_id long, content string"
)


def test_client_receives_native_python_values(spark):
    schema = (
        "doc_id long, n long, prompt string, logged array<string>, sizes array<int>"
    )
    rows = [
        (2**62 + 1, None, "é", ["a", None], [1, None]),
        (2, 2**62 + 1, None, None, None),
    ]
    rows.append((3, 0, "", [], []))

    def echo(request):
        return repr(tuple(request.values())[:-1])

    prompts = frame(spark, schema, rows).coalesce(1)
    replies = call_model(prompts, lambda: echo, CallPolicy(max_attempts=1))
    assert collect_sorted_tuples(replies, "content") == sorted(
        (repr(row),) for row in rows
    )
