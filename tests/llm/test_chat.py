"""All chat turns in this module are synthetic test data."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barsmith.llm import chatml, queries
from barsmith.llm.chat import format_conversations, render_incrementally
from barsmith.llm.chat_audit import audit_formatting
from barsmith.llm.chatml import Turn
from barsmith.session import create_literal_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    chatml.START,
    chatml.END,
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "assistant",
    *"xyé%",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
conversations = st.lists(
    st.builds(Turn, st.just("assistant") | adversarial_texts, adversarial_texts),
    max_size=6,
)
CHAT = list(map(Turn, ["user", "assistant"] * 2, ["hi", "hm|hi", "so", "a|b"]))


def extract_spans(text: str, spans) -> list[str]:
    return [text[start:stop] for start, stop in spans]


def expected_digests(turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return (
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        len(chatml.render(turns)),
        False,
    )


@given(conversations)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    text, turn_spans, loss_spans, rewrites_history = render_incrementally(
        turns, chatml.render, "assistant"
    )
    assert (
        chatml.parse(text) == turns
        and text.count("<|") == 2 * len(turns)
        and not rewrites_history
    )
    assert extract_spans(text, turn_spans) == [chatml.render([turn]) for turn in turns]
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [
        chatml.unescape(part) for part in extract_spans(text, loss_spans)
    ] == assistant_texts


def test_finds_spans_in_custom_template():
    def render_uppercase(turns):
        return "<s>" + "".join(
            f"[{i} {r}] {text.upper()} [/]" for i, (r, text) in enumerate(turns)
        )

    rendering = render_incrementally(CHAT, render_uppercase, "assistant")
    assert extract_spans(rendering.text, rendering.loss_spans) == ["HM|HI", "A|B"]
    assert (
        extract_spans(rendering.text, rendering.turn_spans)[0] == "<s>[0 user] HI [/]"
    )
    assert not rendering.rewrites_history


def test_template_that_strips_earlier_reasoning_is_detected_and_masked():
    def render_without_earlier_reasoning(turns):
        history = [Turn(role, text.split("|")[-1]) for role, text in turns[:-1]]
        return chatml.render([*history, turns[-1]])

    rendering = render_incrementally(
        CHAT, render_without_earlier_reasoning, "assistant"
    )
    assert (
        rendering.rewrites_history
        and rendering.text == render_without_earlier_reasoning(CHAT)
    )
    assert extract_spans(rendering.text, rendering.loss_spans) == ["hi", "a|b"]


def test_turn_dropped_by_template_has_empty_span():
    rendering = render_incrementally(
        CHAT, lambda turns: chatml.render(turns[-2:]), "assistant"
    )
    assert rendering.rewrites_history
    assert extract_spans(rendering.text, rendering.loss_spans) == ["", "a|b"]


def test_handles_nulls_ties_duplicates_column_collisions_and_long_conversations(spark):
    edge_case_turns = [
        (-300, "user", "é" * 300_000),
        (0, None, "no role"),
        (1, "assistant", None),
    ]
    edge_case_turns += [
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", "a"),
        (None, "user", "last"),
    ]
    long_conversation = [
        (i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(700)
    ]
    turns_by_conv_id = {
        1: edge_case_turns,
        None: edge_case_turns[1:5],
        2: long_conversation,
        3: [(0, "assistant", "same")] * 300,
    }
    rows = [
        (conv_id, *row)
        for conv_id, turns in turns_by_conv_id.items()
        for row in reversed(turns)
    ]
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"block": lit("x"), "key": lit("y")}
    )
    assert {row[0]: row[1:] for row in audit_formatting(turns_df).collect()} == {
        conv_id: expected_digests(
            [Turn(role or "", text or "") for _, role, text in turns]
        )
        for conv_id, turns in turns_by_conv_id.items()
    }
    sizes = (
        format_conversations(turns_df)
        .where("conv_id > 1")
        .select(F.size("turn_spans"))
        .collect()
    )
    assert sorted(size for (size,) in sizes) == [44, 188, 256, 256, 256]


def test_empty_input_returns_no_rows(spark):
    assert audit_formatting(create_literal_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_audit_matches_reference_on_stored_conversations(spark, medium_dir):
    turns_df = queries.read_table(spark, medium_dir, "conversations")
    turns_by_conv_id = {}
    for row in turns_df.orderBy("turn").collect():
        turns_by_conv_id.setdefault(row.conv_id, []).append(Turn(row.role, row.text))
    expected = {
        conv_id: expected_digests(conversation)
        for conv_id, conversation in turns_by_conv_id.items()
    }
    assert {row[0]: row[1:] for row in audit_formatting(turns_df).collect()} == expected
