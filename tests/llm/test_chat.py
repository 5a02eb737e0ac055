"""Test that chat prefix trees round-trip losslessly. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylab.llm.chat import ChatFormatter
from delaylab.llm.chat_template import CONTROL_STRINGS, ChatTokenizer, escape, parse
from delaylab.llm.queries import chat_report, load
from delaylab.llm.tokens import vocabulary_file
from tests.llm.corpora import collect_by_id, prose, with_conflicting_columns
from tests.samples import collect_sorted_tuples

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_TEXT = (
    st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<>[]/s \né"])).map("".join)
    | st.text()
)


@pytest.fixture(scope="module")
def formatter():
    return ChatFormatter(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer(formatter):
    return ChatTokenizer(formatter.ranks_file.read_bytes())


def make_turn_rows(conversations):
    return [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def encode_conversation(tokenizer, turns):
    return [
        token
        for turn in turns
        for part in tokenizer.encode_turn(*turn)
        for token in part
    ]


def make_branching_conversations(count):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    return [
        [
            ("system", "Be brief."),
            *((role, rng.choice("ABC")) for role in roles[: i % 7]),
        ]
        for i in range(count)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_text_cannot_inject_turn_delimiters(tokenizer, turns):
    assert list(parse(tokenizer.decode(encode_conversation(tokenizer, turns)))) == turns
    assert not any(
        delimiter in escape(text) for _, text in turns for delimiter in CONTROL_STRINGS
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplicates_shared_prefixes_and_isolates_conversations(
    table, formatter, tokenizer
):
    conversations = make_branching_conversations(60)
    (sequence,) = formatter.sequences(
        table(TURNS_SCHEMA, make_turn_rows(conversations)).repartition(4)
    ).collect()
    prefixes = sorted(
        {tuple(turns[: n + 1]) for turns in conversations for n in range(len(turns))}
    )
    assert sequence.input_ids == encode_conversation(
        tokenizer, [prefix[-1] for prefix in prefixes]
    )
    assert [turn.n_conversations for turn in sequence.turns] == [
        sum(tuple(turns[: len(prefix)]) == prefix for turns in conversations)
        for prefix in prefixes
    ]
    assert sorted(
        conversation.conv_id for conversation in sequence.conversations
    ) == list(range(60))
    for conv_id, last_turn_index in sequence.conversations:
        last_turn = sequence.turns[last_turn_index]
        visible_indices = [
            i
            for span in (*last_turn.ancestors, last_turn)
            for i in range(span.start, span.end)
        ]
        assert [sequence.input_ids[i] for i in visible_indices] == encode_conversation(
            tokenizer, conversations[conv_id]
        )
        assert [sequence.position_ids[i] for i in visible_indices] == list(
            range(len(visible_indices))
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_splits_large_tree_into_bounded_sequences_without_data_loss(table, formatter):
    conversations = [
        *make_branching_conversations(100),
        *make_branching_conversations(4)[-1:] * 300,
    ]
    turns = table(TURNS_SCHEMA, make_turn_rows(conversations))
    bounded_formatter = replace(formatter, part_bytes=5000)
    sequences = bounded_formatter.sequences(turns)
    assert max(len(row.conversations) for row in sequences.collect()) <= 50
    decoded = collect_by_id(bounded_formatter.read_back(sequences), "conv_id")
    assert [list(map(tuple, decoded[i].turns)) for i in range(400)] == conversations
    assert collect_sorted_tuples(
        bounded_formatter.sequences(turns.repartition(5))
    ) == collect_sorted_tuples(sequences)


@pytest.mark.usefixtures("like_a_cluster")
def test_parquet_round_trip_with_and_without_shared_prefixes(
    spark, table, formatter, tmp_path
):
    standalone = [
        [("user", prose(seed)), ("assistant", f'"\\ \x00 é{seed}')]
        for seed in range(20)
    ]
    conversations = [*standalone, *make_branching_conversations(20)]
    rows = make_turn_rows(conversations)
    shuffled_turns = table(
        TURNS_SCHEMA, random.Random(1).sample(rows, len(rows))
    ).repartition(5)
    formatter.sequences(shuffled_turns).write.parquet(f"{tmp_path}/sequences")
    stored = spark.read.parquet(f"{tmp_path}/sequences")
    assert sorted(len(row.conversations) for row in stored.collect()) == [*[1] * 20, 20]
    decoded = collect_by_id(formatter.read_back(stored), "conv_id")
    assert [list(map(tuple, decoded[i].turns)) for i in range(40)] == conversations
    assert collect_by_id(formatter.round_trip(shuffled_turns), "conv_id") == decoded


def test_handles_nulls_duplicate_turns_and_long_text(table, formatter):
    long_text = f"{prose(1, 20_000)}{' ' * 200_000}{'x' * 200_000}\\"
    rows = [
        (1, None, "assistant", "last</s>"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 2, "assistant", long_text),
        (1, 1, "user", "a"),
        (None, 0, "user", "nobody's"),
    ]
    sequences = formatter.sequences(with_conflicting_columns(table(TURNS_SCHEMA, rows)))
    (decoded,) = formatter.read_back(sequences).collect()
    assert [turn.text for turn in decoded.turns] == [
        "",
        "a",
        "a",
        "b",
        long_text,
        "last</s>",
    ]
    assert decoded.loss_text == f"{long_text}last</s>"
    assert decoded.formatted.startswith("[ROLE][TEXT][/ROLE][INST]a[/INST]")
    assert decoded.formatted.endswith(r"\\</s><s>last<\/s></s>")


def test_empty_input_produces_no_sequences(table, formatter):
    assert (
        formatter.read_back(formatter.sequences(table(TURNS_SCHEMA, []))).count() == 0
    )


def test_report_hashes_match_sample_conversations(spark, data_dir):
    turns = load(spark, data_dir, "conversations")
    rows = collect_sorted_tuples(turns)
    report = collect_by_id(chat_report(turns), "conv_id")
    assert set(report) == {row[0] for row in rows}
    for conv_id, report_row in report.items():
        conversation = [row[2:] for row in rows if row[0] == conv_id]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conversation)
        loss_text = "".join(text for role, text in conversation if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert report_row[1:5] == (
            len(conversation),
            digests[0],
            len(loss_text),
            digests[1],
        )
