"""Chat examples read back exactly, with each reply trained on once. All turns are made up for the test."""

import hashlib
import random

from riskflow.llm import chat

ODD = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|", "<<s>", "<<SYS>>x<</SYS>>", "[[INST]", "<", "\\", "", None, "é🙂\n", "$1 \\1"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_conversation_reads_back(spark):
    rng, rows, expected = random.Random(6), [], {}
    for conv in range(40):
        roles = rng.choice([["system", "user", "assistant"], ["user", "assistant", "user"], ["user"], ["assistant", "assistant"], ["tool", None]])
        turns = [(role, "".join(filter(None, rng.choices(ODD + ["plain words "], k=rng.randrange(4)))) or rng.choice([None, ""])) for role in roles]
        rows += [(conv, n, role, text, "x") for n, (role, text) in enumerate(turns)]
        replies = "".join(text or "" for role, text in turns if role == "assistant")
        expected[conv] = (len(turns), digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), len(replies), digest(replies))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, written string")
    found = {r.conv_id: tuple(r)[1:5] for r in chat.format_digest(table).collect()}
    assert found == expected


def test_examples_hold_context_and_one_reply(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b </s>"), (1, 2, "user", "c"), (1, 3, "assistant", "d" * 100_000), (1, 4, "user", "e"), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.example): r for r in chat.training_examples(table).collect()}
    assert sorted(found, key=str) == [(1, 1), (1, 3), (1, 4), (None, 0)]
    trained = {k: r.text[r.loss_start:r.loss_end] for k, r in found.items()}
    assert trained == {(1, 1): "b <\\/s>", (1, 3): "d" * 100_000, (1, 4): "", (None, 0): ""}
    assert found[1, 3].text.startswith(found[1, 1].text) and "d" * 9 not in found[1, 1].text
    assert chat.format_digest(table.limit(0)).count() == 0


def test_repeated_rows_and_turn_numbers_stay(spark):
    table = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(1, None, "assistant", "b")], "conv_id long, turn long, role string, text string")
    assert chat.format_digest(table).first().n_turns == 3
