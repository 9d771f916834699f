"""Chat records with fields beside their turns; the chats are made up for the test."""

from __future__ import annotations

from ridetime.llm import chat


def test_other_fields_do_not_hide_the_turns():
    record = {"messages": [{"role": "user", "content": "Hello"}, {"role": "assistant", "content": "Hi"}]}
    turns = chat.record_turns(record)
    assert [t["text"] for t in turns] == ["Hello", "Hi"]
    assert chat.record_turns(record | {"id": 7, "source": {"name": "made up"}}) == turns
    assert chat.record_turns({"messages": [{"role": "user", "content": [{"text": "Hello"}]}]}) is None
