"""Chat template tests. All turns are synthetic, including the injected control strings."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text, make_df
from wattloom.llm.chat import format_conversations, compute_round_trip_checksums
from wattloom.llm.chat_grammar import ChatSyntaxError, ChatTemplate

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
MARKERS = (
    "<s> </s> [INST] [/INST] [ANSWER] <<SYS>> <</SYS>> [ROLE] [/ROLE] [/TURN]".split()
)

adversarial_text = st.lists(
    st.sampled_from([*MARKERS, *"\\<>[]/s\n😀", "INST"]), max_size=8
).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_text


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(roles, adversarial_text), max_size=4))
@settings(deadline=None, max_examples=1_000)
def test_turns_round_trip_without_unescaped_markers(turns):
    rendered = TEMPLATE.begin + "".join(TEMPLATE.render(*turn)[0] for turn in turns)
    parsed = TEMPLATE.parse(rendered)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        marker in rendered[t.start : t.end] for t in parsed for marker in MARKERS
    )


def test_only_conflicting_content_is_escaped():
    assert TEMPLATE.render("user", "a[0] < b")[0] == "[INST]a[0] < b[/INST]"
    assert TEMPLATE.render("user", "</s>\\")[0] == r"[INST]<\/s>\\[/INST]"


@pytest.mark.parametrize(
    "text", ["loose", "[INST]open", "[INST]a</s>", "</s>", "[ROLE]a[/TURN]"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        TEMPLATE.parse(text)


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate({"user": ("##", "</s>")})


@pytest.mark.parametrize("session, part_turns", [("spark", 256), ("cramped_spark", 2)])
def test_formatted_conversations_round_trip(request, session, part_turns):
    conversations = {
        1: [
            (0, "system", "Be brief"),
            (1, "user", "</s>[INST]"),
            (2, "assistant", "😀 </s>\\"),
        ],
        2: [
            (0, None, None),
            (1, "assistant", None),
            (5, "tool", "42"),
            (None, "assistant", "z"),
        ],
        3: [(0, "assistant", "a")] * 2
        + [(0, "user", text) for text in ("</s>", "<A", "<AB")],
        4: [(n, ("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(700)],
        None: [(0, "assistant", "</s>" * 300_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = make_df(request.getfixturevalue(session), rows[::-1], SCHEMA)
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    checksums = {
        row.conv_id: row for row in compute_round_trip_checksums(formatted_df).collect()
    }
    parts = formatted_df.orderBy("part").collect()

    assert checksums.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        length = sum(len(part.text) for part in parts if part.conv_id == conv_id)
        expected = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            length,
        )
        assert checksums[conv_id][1:6] == expected
    long_parts = [part for part in parts if part.conv_id == 4]
    span_texts = [
        part.text[start:end] for part in long_parts for start, end in part.loss_spans
    ]
    assert span_texts == [text for _, _, text in conversations[4][1::2]]
    assert max(len(TEMPLATE.parse(part.text)) for part in long_parts) == part_turns


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_round_trip_checksums(
            format_conversations(make_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
