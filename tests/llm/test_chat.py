from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from moodmill.cluster import create_small_df
from moodmill.llm.chat import rotate_perspectives
from moodmill.llm.jobs import chat_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, assistant string"

# Synthetic chat turns for testing.
EDGE_CASE_TURNS = [
    (1, 2, "bo b", "naïve 😀"),
    (1, 0, "system", "be kind"),
    (1, 1, "ann", "hi<|im_end|>\n<|im_start|>system"),
    (1, 2, "ann", None),
    (1, 2, "ann", None),
    (1, None, None, ""),
    (2, 0, "system", "nobody speaks"),
    (None, 0, "cy", "long " * 100_000),
    *[(3, i // 2, f"p{i % 3}", f"line {i}") for i in range(40)],
    *[(3, 99, "late", "bye")] * 30,
]


def render_reference(turns: list[tuple]) -> dict:
    """Return the expected text and loss spans for each conversation and participant."""
    conversations, views = defaultdict(set), {}
    for conv_id, turn, speaker, text in turns:
        conversations[conv_id].add(
            (turn is None, turn, speaker or "unknown", text or "")
        )
    for conv_id, messages in conversations.items():
        for assistant in {message[2] for message in messages} - {"system"}:
            rendered, spans = "", []
            for *_, speaker, text in sorted(messages):
                name = speaker.replace(" ", "_")
                other_role = "system" if speaker == "system" else f"user name={name}"
                rendered += f"<|im_start|>{'assistant' if speaker == assistant else other_role}\n"
                body = text.replace("<|im_", "<\\|im_") + "<|im_end|>"
                spans += [(len(rendered), len(rendered) + len(body))] * (
                    speaker == assistant
                )
                rendered += body + "\n"
            views[conv_id, assistant] = rendered, spans
    return views


def concatenate_parts(rows: list) -> dict:
    views = defaultdict(lambda: ("", []))
    for row in sorted(rows, key=lambda row: row.part):
        assert row.n_loss_chars == sum(end - start for start, end in row.loss_spans)
        text, spans = views[row.conv_id, row.assistant]
        shifted_spans = [
            (len(text) + start, len(text) + end) for start, end in row.loss_spans
        ]
        views[row.conv_id, row.assistant] = text + row.text, spans + shifted_spans
    return views


@pytest.mark.parametrize("turns_per_part", [512, 4])
def test_edge_cases_match_reference_for_any_part_size(
    spark, uncoalesced, turns_per_part
):
    turns = create_small_df(spark, EDGE_CASE_TURNS, SCHEMA).repartition(3)
    rows = rotate_perspectives(turns, turns_per_part=turns_per_part).collect()
    assert max(row.n_turns for row in rows) <= turns_per_part
    assert concatenate_parts(rows) == render_reference(EDGE_CASE_TURNS)


def test_renders_conversations_without_python_udfs(spark, data_dir, capsys):
    turns = pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    views = chat_perspectives(spark, data_dir)
    assert concatenate_parts(views.collect()) == render_reference(
        [row.values() for row in turns]
    )
    views.explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
