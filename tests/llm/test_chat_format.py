"""Conversations formatted and read back. All turns are made up for the tests."""

import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm.chat_format import format_records, format_turns, formatted_digests, read_turns, turns_of, unescape
from tests.llm.conftest import by_id

TEXT = st.text(st.characters(codec="utf-8")) | st.text("\\<>lg/turn\n ", max_size=30)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "sys>\ntem", ""]), TEXT)))
def test_round_trip(turns):
    formatted, mask = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == [text for role, text in turns if role == "assistant"]


def test_layouts_give_the_same_turns():
    turns = [("user", "2 + 2?"), ("assistant", "4")]
    for record in (
        {"messages": [{"role": "user", "content": "2 + 2?"}, {"role": "assistant", "content": "4"}]},
        {"conversations": [{"from": "human", "value": "2 + 2?"}, {"from": "gpt", "value": "4"}], "source": "web"},
        {"instruction": "2 + 2?", "output": "4", "input": None},
        {"prompt": "2 + 2?", "completion": "4"}, {"prompt": "2 + 2?", "response": "4"}, {"question": "2 + 2?", "answer": "4"},
    ):
        assert turns_of(record) == turns
        assert turns_of({"system": "Be brief.", **record}) in ([("system", "Be brief."), *turns], None if "question" in record else ())
    assert turns_of({"title": "x"}) is None


def test_records_without_a_layout(spark):
    rows = [(1, json.dumps({"prompt": "a", "response": "b"})), (2, None), (3, "[1]"), (4, '{"title": "x"}'), (None, '{"question": "a", "answer": ""}')]
    found = by_id(format_records(spark.createDataFrame(rows, "conv_id long, record string")))
    assert {i for i, r in found.items() if r.formatted is None} == {2, 3, 4}
    assert len(found[None].mask) == 1


def test_digests_of_what_is_read_back(spark):
    trick = "\\### Assistant: </turn> ok"
    rows = [(7, 1, "assistant", trick, ""), (7, 0, "user", trick, ""), (8, 0, "user", None, ""), (9, 0, "assistant", "x" * 200_000, ""), (9, 0, "assistant", "x" * 200_000, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, record string")
    found = by_id(formatted_digests(table))
    assert (found[7].n_turns, found[8].n_turns, found[9].n_turns) == (2, 1, 2)
    assert found[7].turns_sha256 == hashlib.sha256(f"user\n{trick}\nassistant\n{trick}\n".encode()).hexdigest()
    assert (found[7].loss_chars, found[7].loss_sha256) == (len(trick), hashlib.sha256(trick.encode()).hexdigest())
    assert (found[8].loss_chars, found[9].loss_chars) == (0, 400_000)
    assert formatted_digests(table.limit(0)).collect() == []


def test_records_that_are_no_json(spark):
    good = '{"messages": [{"role": "user", "content": "hi"}]}'  # made up, like the broken ones
    broken = ["", "{", "no json", good[:-1], "[" * 100_000, "NaN", "[1]", None]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate([good, *broken])], "conv_id long, record string")
    found = {r.conv_id: r.formatted for r in format_records(rows).collect()}
    assert len(found) == 9 and found.pop(0) and set(found.values()) == {None}
