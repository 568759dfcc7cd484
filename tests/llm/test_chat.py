"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cratemart.llm.chat import CHATML, ChatTemplate, normalize_turns, format_chats
from cratemart.sources.literal import create_literal_df
from tests.llm.support import has_python_operator
from tests.support import collect_sorted_rows

INST_TEMPLATE = ChatTemplate("<s>[INST]", "[/INST]", "</s>", ("===",))


def messages(*turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


@pytest.fixture
def records(spark):
    """Return a factory for (conv_id, place, record) DataFrames.

    The extra columns deliberately collide with names the formatter uses.
    """

    def create_df(*rows):
        encoded = [
            (n, pos, json.dumps(r) if isinstance(r, dict) else r) for n, pos, r in rows
        ]
        df = create_literal_df(
            spark, encoded, "conv_id bigint, place int, record string"
        )
        return df.withColumns(
            dict.fromkeys(("turns", "text", "layout", "paths"), F.lit(0))
        )

    return create_df


def test_all_layouts_normalize_to_same_turns(records):
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    nested = [
        {"author": {"role": r}, "text": t}
        for r, t in (("user", "Q"), ("assistant", "A"))
    ]
    layouts = {
        "messages": messages(("user", "Q"), ("assistant", "A"))
        | {"meta": {"tags": [1]}},
        "speakers": {"conversations": speakers, "prompt": None},
        "dialogue": {"dialogue": {"turns": nested}},
        "instruction": {"output": "A", "input": "", "instruction": "Q"},
        "prompt": {"prompt": "Q", "response": "A"},
        "question": {"question": "Q", "answer": "A"},
    }
    actual = normalize_turns(
        records(*((n, 0, r) for n, r in enumerate(layouts.values())))
    ).collect()
    assert [row.layout for row in actual] == list(layouts)
    assert all(row.turns == [("user", "Q"), ("assistant", "A")] for row in actual)
    assert actual[0].paths == ["messages[].content", "messages[].role", "meta.tags[]"]


def test_formats_text_and_loss_mask(records):
    record = {"system": "S", "instruction": "é?", "input": "x && y", "output": "</s>ok"}
    chats = format_chats(records((1, 0, record)))
    text = (
        "<|im_start|>system\nS<|im_end|>\n<|im_start|>user\né?\n\nx && y<|im_end|>\n"
        "<|im_start|>assistant\n&#60;/s>ok<|im_end|>\n"
    )
    assert not has_python_operator(chats)
    assert collect_sorted_rows(chats) == [(1, text, [(92, 102)], 0)]
    assert text.encode()[92:102] == b"&#60;/s>ok"


@pytest.mark.parametrize(
    "template", [CHATML, INST_TEMPLATE], ids=["chatml", "brackets"]
)
def test_arbitrary_turns_round_trip(records, template):
    rng = random.Random(8)
    control_tokens = [template.turn_start, template.turn_end, *template.reserved]
    fragments = [*control_tokens, template.role_end, "&", "#", "&#60;", "&#38;"]
    fragments += ["<", "<|im_", "\\", "$1", "😀"]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(size)
        ]
        for size in (*range(1, 40), 3000)
    ]
    chats.append([("assistant", "long </s> " * 200_000)])
    df = records(*((n, 0, messages(*turns)) for n, turns in enumerate(chats)))
    text, mask = F.col("text"), F.col("loss_spans")
    result = format_chats(df, template=template).select(
        "conv_id", text, template.read_turns(text), template.read_masked(text, mask)
    )
    for turns, (_, formatted, parsed, masked) in zip(
        chats, collect_sorted_rows(result), strict=True
    ):
        assert parsed == turns
        assert masked == [content for role, content in turns if role == "assistant"]
        assert formatted.count(template.turn_start) == len(turns)
        assert template.reserved[-1] not in formatted


def test_concatenates_parts_in_order_with_null_duplicate_and_malformed_records(records):
    parts = records(
        (1, None, {"prompt": "last"}),
        *[(1, 2, {"prompt": "b"})] * 2,
        (1, 2, {"completion": "a"}),
        (1, 1, messages((None, "who"), ("user", None))),
        (2, 1, "no JSON"),
        (2, 2, None),
        (2, 3, {"prompt": "two", "question": "layouts"}),
        *[(None, 1, {"prompt": "alone"})] * 2,
    )
    chats = format_chats(parts, order_col="place")
    expected_turns = [
        ("", "who"),
        ("user", ""),
        ("assistant", "a"),
        *[("user", "b")] * 2,
        ("user", "last"),
    ]
    assert collect_sorted_rows(
        chats.select("conv_id", CHATML.read_turns(F.col("text")), "n_unmapped")
    ) == [
        (1, expected_turns, 0),
        (2, [], 3),
        *[(None, [("user", "alone")], 0)] * 2,
    ]
    assert format_chats(records(), order_col="place").collect() == []


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="overlaps itself"):
        ChatTemplate(turn_end="\n\n")
    with pytest.raises(ValueError, match="confused with an escape"):
        ChatTemplate(reserved=("a&b",))
