"""Chat records that are damaged or unusual. All records are made up for the tests."""

import hashlib

from lodestar.llm.chat import canonical_turns, conversation_digests, format_turns


def test_records_that_cannot_be_read_are_kept_as_empty_turns(spark):
    deep = "[" * 100_000 + "]" * 100_000
    lines = [deep, '{"messages[]": {"role": "user", "content": "x"}}', '{"\\ud800": 1}', "[1]", "", None]
    turns = canonical_turns(spark.createDataFrame([(line,) for line in lines], "record string")).collect()
    assert [(t.role, t.text) for t in turns] == [(None, None)] * len(lines)


def test_half_a_surrogate_pair_becomes_a_replacement_character(spark):
    lines = ['{"role": "user", "content": "a\\ud800b"}', '{"role": "user", "content": "\\ud83d\\ude00"}']
    turns = canonical_turns(spark.createDataFrame([(line,) for line in lines], "record string")).collect()
    assert [t.text for t in turns] == ["a�b", "\U0001f600"]


def test_nulls_ties_and_repeated_rows_have_defined_digests(spark):
    same = '{"role": "assistant", "content": "ok"}'
    rows = [(1, 0, same, "x"), (1, 0, same, "x"), (2, 0, '{"role": null, "content": null}', None), (None, 0, same, "x"), (None, None, same, "x")]
    records = spark.createDataFrame(rows, "conv_id bigint, turn int, record string, text string")
    digest = lambda table: conversation_digests(format_turns(canonical_turns(table)), "conv_id", "turn", "part")
    found = {r.conv_id: r for r in digest(records).collect()}
    twice = hashlib.sha256(b"okok").hexdigest()
    assert [(found[i].n_turns, found[i].loss_chars, found[i].loss_sha256 == twice) for i in (1, 2, None)] == [(2, 4, True), (1, 0, False), (2, 4, True)]
    assert digest(records.limit(0)).count() == 0
