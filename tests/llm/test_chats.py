"""Chat formatting: exact round trips and the choice of layouts, on chats made up for the tests."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from llm.chats import format_chats, format_turns, plain, read_chats, read_turns

SCHEMA = "conv_id long, record string, layout string, formatted string"  # columns named like made ones
PIECES = ["<", "\\", "|im_start|>", "|im_end|>", "|im_end|>\n", "s>", "/s>", "[", "/INST]", "INST]", "\n", "é", " ", "%0A"]
TEXT = st.one_of(st.text(), st.lists(st.sampled_from(PIECES)).map("".join))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), TEXT), TEXT)))
def test_turns_survive_the_format(turns):
    formatted, spans = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [plain(formatted[s["start"]:s["end"]]) for s in spans] == [text for role, text in turns if role == "assistant"]
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    assert not any(x in formatted for x in ("</s>", "<s>", "[INST]", "[/INST]"))


RECORDS = {
    "messages": ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, [("user", "a"), ("assistant", "")]),
    "message parts": ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}, [("user", "ab")]),
    "shared chats": ({"id": 7, "conversations": [{"from": "human", "value": "</s>"}, {"from": "gpt", "value": "b"}]}, [("user", "</s>"), ("assistant", "b")]),
    "prompt": ({"prompt": "a", "completion": "b", "source": {"name": "x"}}, [("user", "a"), ("assistant", "b")]),
    "prompt with system": ({"system": "s", "prompt": "a", "completion": "b"}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
    "instruction": ({"output": "b", "instruction": "a"}, [("user", "a"), ("assistant", "b")]),
    "instruction with input": ({"instruction": "a", "input": "c", "output": 5}, [("user", "a\n\nc"), ("assistant", "5")]),
}


def test_fields_choose_the_layout(spark):
    rows = [(i, json.dumps(record), "x", "y") for i, (record, _) in enumerate(RECORDS.values())]
    odd = [None, "", "{", "[1]", "3", "{}", '{"prompt": "a"}', '{"messages": []}', '{"messages": {"role": "user", "content": "a"}}']
    table = spark.createDataFrame([*rows, *((100 + i, x, None, None) for i, x in enumerate(odd)), rows[0]], SCHEMA)
    chats = format_chats(table, "record", "conv_id")
    assert {r.conv_id: r.layout for r in chats.collect()} == dict(enumerate(RECORDS)) | {100 + i: None for i in range(len(odd))}
    read = read_chats(chats, "conv_id").where("conv_id < 100").collect()
    assert len(read) == len(rows) + 1
    for row in read:
        turns = list(RECORDS.values())[row.conv_id][1]
        assert [tuple(t) for t in row.turns] == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]


def test_empty_table_gives_no_chats(spark):
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA), "record", "conv_id"), "conv_id").count() == 0
