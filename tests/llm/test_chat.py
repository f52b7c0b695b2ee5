"""Test quote parsing and conversation threading. All messages are synthetic."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.chat import format_chats, link_conversations
from candlemill.llm.quotes import UNQUOTED, parse_message
from tests.helpers import make_df
from tests.llm.helpers import random_text, sample, table

MESSAGES_SCHEMA = pa.schema(
    {"sent": pa.int64(), "text": pa.string(), "role": pa.string(), "list": pa.string()}
)
QUESTION = "Which kettle boils fastest? Mine takes ten minutes."
ANSWER = "The copper one, by a long way."


def conversations(turns):
    sent_by_conversation = {}
    for row in sorted(turns.collect(), key=lambda row: row.turn):
        assert row.turn == len(sent_by_conversation.setdefault(row.conversation_id, []))
        sent_by_conversation[row.conversation_id].append(row.origin.sent)
    return sorted(sent_by_conversation.values())


def passages(text, level):
    return {
        passage
        for depth, passage, *_ in parse_message(text)["passages"]
        if depth == level
    }


def extract_author_text(text):
    return "\n".join(
        piece for owner, piece in parse_message(text)["pieces"] if owner == UNQUOTED
    )


@given(
    st.lists(st.sampled_from(["", " ", ">", "> a", ">> b", "```", "c", "Al wrote:"]))
)
def test_parsed_pieces_round_trip_to_original_text(lines):
    text = "\n".join(lines)
    assert "\n".join(piece for _, piece in parse_message(text)["pieces"]) == text


def test_strips_long_attributions_but_preserves_other_sentences():
    assert (
        extract_author_text(f"On Jan. 5, {'Dr. Al and ' * 40}Bo wrote:\n\n> Hello\nHi")
        == "Hi"
    )
    assert (
        extract_author_text("I disagree. Al wrote:\n> Hello") == "I disagree. Al wrote:"
    )


def test_separates_quote_levels_and_matches_rewrapped_text():
    reply = f"Bo wrote:\n> Al wrote:\n> > WHICH kettle boils\n>> fastest?\n>\n> {ANSWER}\n\nThanks!"
    assert extract_author_text(reply) == "Thanks!"
    assert passages(reply, 1) == passages(ANSWER, 0)
    assert passages(reply, 2) & passages(QUESTION, 0)


def test_code_and_plain_prose_are_not_parsed_as_quotes():
    text = "She wrote:\n\n```\n>>> 2 > 1\n```\na > b"
    assert extract_author_text(text) == text


def test_links_replies_to_quoted_messages(spark, strained):
    rows = [
        (1, QUESTION),
        (2, "A different matter altogether."),
        (3, ANSWER),
        (4, f">> {QUESTION}\n> {ANSWER}\nThat tells whom the third answered."),
        (5, "> Mine takes ten minutes.\nDescale it."),
        (6, "> Nobody here ever said this.\nStrange."),
    ]
    # A third of the messages share one text; each reply must link to the latest preceding copy.
    for n in range(10, 70, 3):
        rows += [(n, "Hello"), (n + 1, f"> hello\nHi {n}"), (n + 2, f"> Hi {n}\nBye")]
    actual = conversations(
        link_conversations(table(spark, MESSAGES_SCHEMA, rows[::-1]), ["sent"])
    )
    assert actual == [
        [1, 3, 4],
        [1, 5],
        [2],
        [6],
        *([n, n + 1, n + 2] for n in range(10, 70, 3)),
    ]


def test_handles_message_with_many_duplicates_and_replies(spark, strained):
    replies = [(n, f"> {QUESTION}\nTry number {n}.") for n in range(2, 42)]
    turns = link_conversations(
        table(spark, MESSAGES_SCHEMA, replies + [(1, QUESTION)] * 30), ["sent"]
    )
    assert conversations(turns) == [[1, n] for n in range(2, 42)]


def test_threads_handle_nulls_duplicates_and_long_texts(spark):
    long_text = "word " * 100_000
    rows = [
        *[(1, QUESTION, "user", "a")] * 2,
        (2, None, None, "a"),
        (3, long_text, "assistant", "a"),
        (None, "First.", "user", None),
        (4, f"> {QUESTION}\nElsewhere.", "user", None),
    ]
    turns = link_conversations(
        table(spark, MESSAGES_SCHEMA, rows), ["sent"], thread="list"
    )
    chats = format_chats(turns, "%s: %s|", turns_per_row=2).collect()
    assert sorted((row.part, row.chat) for row in chats) == [
        (0, f"user: First.|user: > {QUESTION}\nElsewhere.|"),
        (0, f"user: {QUESTION}|unknown: |"),
        (1, f"assistant: {long_text}|"),
    ]


def test_preserves_quote_prefixed_lines_without_matching_source(spark):
    unmatched = [
        ">= 5 are needed",
        ">>> 1 + 1\n2",
        "So:\n\n> **Warning:** back up first.\n",
        "> Mine",
    ]
    rows = [
        (0, QUESTION),
        *enumerate(unmatched, 1),
        (5, f"Al wrote:\n> {QUESTION}\n\n{unmatched[0]}"),
    ]
    turns = link_conversations(table(spark, MESSAGES_SCHEMA, rows), ["sent"]).collect()
    assert {row.origin.sent: row.text for row in turns} == {
        **dict(rows),
        5: unmatched[0],
    }


def test_reconstructs_all_root_to_leaf_paths_in_random_archive(spark):
    rng, paths, rows = random.Random(0), {}, []
    texts = [f"{random_text(rng, 12)}." for _ in range(150)]
    for n, text in enumerate(texts):
        parent = rng.randrange(max(n - 4, 0), n) if n % 30 else None
        paths[n] = [*paths.get(parent, []), n]
        ancestors = reversed(paths[n][-3:-1])
        quotes = [
            ">" * level + texts[ancestor] for level, ancestor in enumerate(ancestors, 1)
        ]
        rows.append((0, n, "user", "\n".join([text, *quotes])))
    leaves = set(paths) - {
        ancestor for path in paths.values() for ancestor in path[:-1]
    }
    expected = [
        "".join(f"<|user|>\n{texts[n]}<|end|>\n" for n in paths[leaf])
        for leaf in leaves
    ]
    archive = make_df(spark, "conv_id int, turn int, role string, text string", rows)
    assert sorted(
        row.chat for row in queries.format_archive(archive).collect()
    ) == sorted(expected)


def test_stored_threads_preserve_turn_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    chats = sorted(
        row.origins for row in queries.format_conversations(spark, folder).collect()
    )
    turns = sorted(
        (row["conv_id"], row["turn"]) for row in sample(folder, "conversations")
    )
    assert [origin for chat in chats for origin in chat] == turns
    assert len(chats) == len(dict(turns))


def test_handles_empty_input(spark):
    assert (
        format_chats(
            link_conversations(table(spark, MESSAGES_SCHEMA, []), ["sent"])
        ).collect()
        == []
    )
