"""Secret findings in held-out contexts. All credentials are made up for the test."""

import hashlib
import random

from riskflow.llm import secrets


def made_up(n):
    return hashlib.sha1(str(n).encode()).hexdigest()


def made_up_documents():
    rng, rows, planted = random.Random(3), [(0, None), (1, ""), (2, "word " * 30_000)], {}
    for n in range(3, 200):
        words = rng.choices(["lorem", "ipsum", "dolor", "amet"], k=30)
        kind = n % 4
        if kind == 0:
            planted[n] = made_up(n)
            words[10] = rng.choice(['token = "{}"', "secret_token: {}", "PASSWORD={}"]).format(planted[n])
        elif kind == 1:
            words[10] = rng.choice(["commit {}", "checksum: {}", "http://a.example/x/{}"]).format(made_up(n))
        elif kind == 2:
            words[10] = "card 4929108448945250"
        rows.append((n, " ".join(words)))
    return rows, planted


def test_finds_secrets_and_leaves_identifiers(spark, tmp_path):
    rows, planted = made_up_documents()
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, finding string").write.parquet(str(tmp_path / "documents.parquet"))
    found = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    listed = {r.doc_id: [s.sha256 for s in r.secrets] for r in found if r.n_secrets}
    expected = {n: [hashlib.sha256(value.encode()).hexdigest()] for n, value in planted.items()}
    assert sum(listed.get(n) == expected.get(n) for n, _ in rows) >= 0.98 * len(rows)


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, f'token = "{made_up(1)}" x {made_up(1)}', 5), (None, f"api_key: {made_up(2)}", 6), (1, None, 7), (1, None, 7), (4, "plain", 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    out = secrets.redacted(table)
    assert out.columns == table.columns
    assert sorted((r.secrets, r.text) for r in out.collect() if r.text) == [(5, 'token = "[SECRET]" x [SECRET]'), (6, "api_key: [SECRET]"), (8, "plain")]
    assert out.count() == 5 and secrets.redacted(table.limit(0)).count() == 0


def test_every_occurrence_is_judged(spark):
    """Made-up keys that first stand in a harmless place, or that only the words after them give away."""
    keys = [made_up(n) for n in range(900, 904)]
    rows = [(1, f"see https://a.example/x/ {keys[0]} of the page, " + "lorem ipsum " * 20 + f'token = "{keys[0]}"'), (2, f"commit {keys[1]} and later password={keys[1]}"),
            (3, f"we took {keys[2]} as the password"), (4, f"we took {keys[3]} of the list")]
    out = dict(secrets.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [keys[n - 1] in out[n] for n in range(1, 5)] == [False, False, False, True]


def test_short_and_plain_values_are_found(spark):
    """Made-up passwords that are short, have no digit, or hold unusual characters; prose around secret words stays."""
    rows = [(1, "password=Summer2024 and Summer2024."), (2, 'api_key = "QwertzUiopAsdfghJklYxc"'), (3, "DB_PASSWORD='p@ss w\\E0rd!'"),
            (4, "password=letmein but letmein stays"), (5, "the secret: he never came, and he said so")]
    rows += [(n, f"token = \"{made_up(n)}\" commit {made_up(-n)} password=Winter{n}") for n in range(10, 60)]
    out = dict(secrets.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [out[n] for n in range(1, 6)] == ["password=[SECRET] and [SECRET].", 'api_key = "[SECRET]"', "DB_PASSWORD='[SECRET]'",
                                             "password=[SECRET] but letmein stays", rows[4][1]]


def test_kinds_that_were_not_trained_on(spark):
    """Made-up credentials of providers, URLs and long names, and harmless values beside secret words."""
    key = made_up(1) + made_up(2)
    secret = ["AKIA" + key[:16].upper(), "ghp_" + key[:36], "xoxb-" + key[:11] + "-" + key[20:44], "glpat-" + key[:20], "AIza" + key[:35], "hunter2", "pa55w.rd!", key[:30], "Sommer-24"]
    texts = ["aws key {}", "my login is {}", "posted {} in the chat", "clone with {} now", "maps {} loads", "postgres://user:{}@db.example/x", "see amqp://admin:{}@host",
             "password_for_the_primary_production_database_server={}", "the_api_key_of_our_very_old_and_nearly_forgotten_mail_server: {}"]
    harmless = ["auth = None", "secret=true", "token: null", "use_auth=False", "password = ${DB_PASSWORD}", "commit " + made_up(3), "https://a.example:8080/x@y", "tokens: many",
                "uuid = " + made_up(4), "checksum: " + made_up(5)]
    rows = [text.format(value) for text, value in zip(texts, secret, strict=True)] + harmless + [f"token = \"{made_up(n)}\" commit {made_up(-n)}" for n in range(10, 90)]
    out = dict(secrets.redacted(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect())
    assert [out[n] for n in range(len(texts))] == [text.format("[SECRET]") for text in texts]
    assert [out[n] for n in range(len(texts), len(texts) + len(harmless))] == harmless


def test_long_runs_of_secret_words_take_linear_time(spark):
    text = "token" * 200_000 + " " + "a" * 1_000_000 + "://" * 100_000
    assert secrets.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 2
