"""Secrets, personal data, quotes, grades and mixes, on small made-up rows. All credentials and personal data are invented."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from wrenchworks.llm.credentials import find_credentials
from wrenchworks.llm.mixing import mix_domains
from wrenchworks.llm.number_examples import make_examples
from wrenchworks.llm.personal_data import find_personal_data
from wrenchworks.llm.quality import grade_documents
from wrenchworks.llm.quotations import hash_runs, link_quotations, parse_quotes
from wrenchworks.llm.terms import telling_features

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")


def luhn(digits):
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(p - 9 * (p > 9) for p in pairs) % 10 == 0


def secrets_in(text):
    yield "assign", [m.span() for m in re.finditer(ASSIGN, text) if len(m[1]) >= 8]
    yield "access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    yield "hex", [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def private_in(text):
    n = lambda m: len(re.sub("[^0-9]", "", m[0]))
    yield "email", [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    yield "ip", [m.span() for m in ips if max(map(int, m[0].split("."))) <= 255]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    yield "card", [m.span() for m in cards if 12 <= n(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
    yield "phone", [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= n(m) <= 15]


def digest(kinds):
    spans = sorted((start, i, kind, end) for i, (kind, found) in enumerate(kinds) for start, end in found)
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in spans).encode()).hexdigest()


def scrambled(pieces, n=400, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(n)] + [None, "", "1" * 30_000, "a1" * 30_000]


@pytest.mark.parametrize(
    "find, expected, pieces",
    [
        (
            find_credentials,
            secrets_in,
            ["password", "Token", "api_key", "=", ": ", '"', " ", "é🎉", "abc", "0f" * 17, "AKIA", "QWERTY12345678", "secret=ab", "user=bob", "https://h.example/x"],
        ),
        (
            find_personal_data,
            private_in,
            ["4539578763621486", " ", "-", ".", "é🎉", "12", "+1 (212) 555-0100", "a.b@c.example", "_", "@", "10.0.0.1", "300.1.2.3", "+", "(", "0"],
        ),
    ],
)
def test_clear_findings_match_the_formats(spark, find, expected, pieces):
    texts = scrambled(pieces)
    rows = {r.doc_id: r for r in find(documents(spark, texts), "doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        kinds = list(expected(text or ""))
        assert rows[i].base_sha256 == digest(kinds), text
        assert [rows[i][f"n_{k}"] for k, _ in kinds] == [len(found) for _, found in kinds]
        assert {f"{k}:{s}:{e}" for k, found in kinds for s, e in found} <= set(rows[i].spans.split(","))


def test_weak_secrets_need_company(spark):
    far = " word" * 100
    texts = ["password=abc12", "user=bob password=abc12", f"user=bob {far} password=abc12", "see https://db.example.com only"]
    rows = find_credentials(documents(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "account:0:8,short:9:23", "", ""]


def test_numbers_that_run_together_are_told_apart(spark):
    alone = [f"pay {n} now" for n in ("4539578763621486", "4539578763621487", "4111111111111111", "4111111111111112")] * 20
    rows = find_personal_data(documents(spark, [*alone, "x 4539578763621486 4111111111111111 y"]), "doc_id", "text")
    assert rows.where(f"doc_id = {len(alone)}").first().spans == "card:2:18,card:19:35"


@pytest.mark.parametrize("company", [[], ["+1 (212) 555-0100"] * 5 + ["4539578763621487", "12-212-555-0100-7"] * 30])
def test_national_numbers_are_found_in_any_company(spark, company):
    """Many invented phone numbers without a plus sign, alone and among other numbers."""
    texts = ["call (212) 555-0100 now", "call 212-555-0100."] * 30 + ["x 212-555-0100 212-555-0101 y"]
    rows = find_personal_data(documents(spark, texts + [f"see {c} there" for c in company]), "doc_id", "text").collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert [spans[i] for i in range(61)] == ["phone:5:19", "phone:5:17"] * 30 + ["phone:2:14,phone:15:27"]
    assert all(spans[i] in ("", "phone:4:21") for i in range(61, len(texts + company)))


# Invented sentences with the personal data that is in them.
NUMBERS = {
    "x 4539578763621486 4111111111111111 y": "card:2:18,card:19:35",
    "the lots were 100 200 3000 units": "",
    "table: 112 310 2024": "",
    "sums 410 320 5000 and 610 220 7000": "",
    "phone 212 555 0100 now": "phone:6:18",
    "order 212-555-0100": "",
    "call (212) 555-0100 now": "phone:5:19",
}


def test_a_text_has_the_same_findings_in_any_company(spark):
    company = ["see 4539578763621487 there", "order 212-555-0199", "4111111111111111"] * 40
    for texts in (list(NUMBERS), [*NUMBERS, *company]):
        found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts), "doc_id", "text").collect()}
        assert {t: found[i] for i, t in enumerate(NUMBERS)} == NUMBERS


def test_generated_numbers_are_mostly_told_apart(spark):
    """Examples of another seed than the one the trees learn from."""
    made = make_examples(1500, seed=1)
    spans = {r.doc_id: r.spans for r in find_personal_data(documents(spark, [t for t, *_ in made]), "doc_id", "text").collect()}
    found = [f":{start}:{end}" in spans[i] for i, (_, start, end, _) in enumerate(made)]
    truth = [right for *_, right in made]
    caught = np.mean([f for f, t in zip(found, truth) if t])
    precise = np.mean([t for f, t in zip(found, truth) if f])
    assert caught > 0.9 and precise > 0.85  # random codes with a right check digit count as cards by format alone


def test_quotes_lead_to_their_messages(spark):
    assert parse_quotes("> > old\n> new\nmine\n\n> more") == ("mine", [(2, "old"), (1, "new"), (0, "mine"), (1, "more")])
    said = [
        (1, "a", "user", "Hello there\nsecond line"),
        (2, "a", "assistant", "> Hello  THERE\nHi"),
        (3, "a", "user", "> > Hello there\n> Hi\nThanks"),
        (4, "a", "user", "Something else"),
        (5, "b", None, "> Hi\nnot in this list"),
        (None, "a", "user", None),
    ]
    messages = spark.createDataFrame(said, "id long, list string, role string, text string")
    rows = {r.id: r for r in link_quotations(messages, "id", "list", "role", "text").collect()}
    assert {i: (r.conversation, r.position, r.reply_to) for i, r in rows.items() if i} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None)
    }
    assert len(rows) == 6 and rows[2].text == "Hi" and rows[3].turn == "<|user|>\nThanks\n"


def answered(spark, said):
    """What each message answers; the messages are made up, with ids from 1."""
    messages = spark.createDataFrame([(i, "a", "user", t) for i, t in enumerate(said, 1)], "id long, list string, role string, text string")
    return [r.reply_to for r in link_quotations(messages.repartition(3), "id", "list", "role", "text").orderBy("id").collect()]


def test_recurring_lines_lead_to_the_right_message(spark):
    assert answered(spark, ["ok", "x", "ok", "> ok"]) == [None, None, None, 3]
    deeper = ["meet?", "> meet?\nok", "eat?", "> eat?\nok", "> > meet?\n> ok\nfine"]
    assert answered(spark, deeper) == [None, 1, None, 3, 2]
    shortened = ["hi\nthe plan\nbye", "hi\nother", "> hi\n> the plan\nyes", "> hi\n> ok\n> ok", "hi"]
    assert answered(spark, shortened) == [None, None, 1, 2, None]


def test_runs_of_very_long_messages_are_hashed_in_linear_steps():
    lines = [f"line {i}" for i in range(100_000)]
    start = time.process_time()
    whole = set(hash_runs(lines))
    assert time.process_time() - start < 20
    assert len(whole) == sum(len(lines) - (1 << i) + 1 for i in range(17))
    part = lines[777:1900]
    assert set(hash_runs(part)) <= whole
    backwards = hash_runs(part[::-1])
    assert set(backwards) & whole == set(backwards[: len(part)])  # single lines only


def test_every_recurring_message_can_be_answered(spark):
    said = [t for i in range(300) for t in ("ok", f"> ok\nanswer {i}")]
    assert answered(spark, said) == [None if i % 2 == 0 else i for i in range(600)]


def made_up_corpus(n):
    """Texts of three invented languages, some of them with words that mark them as bad."""
    rng = random.Random(8)
    tongues = {t: [f"{t}{i}" for i in range(40)] for t in ("an", "be", "ce")}
    rows = []
    for i in range(n):
        tongue, bad = rng.choices(list(tongues), [6, 3, 1])[0], rng.random() < 0.2
        words = rng.choices(tongues[tongue], k=rng.randint(20, 60)) + ["spam!!"] * (3 * bad)
        rows.append((i, " ".join(words), tongue, 0 if bad else 2))
    return rows


def test_grades_of_unseen_texts(spark):
    rows = made_up_corpus(1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tongue string, grade int")
    graded = grade_documents(docs.drop("grade"), docs.where("doc_id < 700").select("doc_id", "grade"), "doc_id", "text", "grade")
    unseen = [r for r in graded.collect() if r.doc_id >= 700]
    right = np.mean([(r.tail_probability >= 0.5) == (rows[r.doc_id][3] == 2) for r in unseen])
    assert right > 0.97
    assert all(0 <= r.expected_grade <= 2 for r in unseen)


@pytest.mark.parametrize("targets", [{"an": 0.5, "be": 0.3, "ce": 0.2}, {"an": 0.3, "be": 0.3, "ce": 0.4}])
def test_mix_meets_its_targets(spark, targets):
    """The second mix needs the rarest language about eight times."""
    rows = made_up_corpus(1500)
    docs = spark.createDataFrame([*rows, (9999, None, None, None)], "doc_id long, text string, tongue string, grade int")
    mixed = mix_domains(docs, docs.where("doc_id < 700"), "doc_id", "text", "tongue", targets, least_rate=1.0).collect()
    assert len(mixed) == len(rows) + 1
    total = {t: sum(r.tokens * r.copies for r in mixed if r.tongue == t) for t in targets}
    assert all(abs(total[t] / sum(total.values()) - share) < 0.03 for t, share in targets.items())
    assert min(r.copies for r in mixed) >= 1


def test_a_common_language_is_thinned(spark):
    """Nine tenths of the text are in one language that is to have a tenth of the mix."""
    rows = [(i, " ".join([f"{'an' if i % 10 else 'be'}{j}" for j in range(i % 7, i % 7 + 30)]), "an" if i % 10 else "be", "mine") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tongue string, tokens string")
    targets = {"an": 0.1, "be": 0.9}
    mixed = mix_domains(docs, docs.where("doc_id < 700"), "doc_id", "text", "tongue", targets).collect()
    assert 0.9 < sum(r.copies for r in mixed) / len(rows) < 1.1
    total = {t: sum(r.tokens * r.copies for r in mixed if r.tongue == t) for t in targets}
    for t, share in targets.items():
        assert abs(total[t] / sum(total.values()) - share) < 0.03 and abs(mixed[0].reached[t] - share) < 0.02
    assert {r.tokens for r in mixed} == {30}  # a column of that name is replaced


def test_clean_texts_stay_beside_an_unwanted_domain(spark):
    """A tenth of the clean texts is labelled unwanted by mistake, so all of them look a little unwanted."""
    rows = made_up_corpus(1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tongue string, grade int")
    labelled = docs.where("doc_id < 700").selectExpr("doc_id", "if(grade = 0 or doc_id % 10 = 0, 'bad', tongue) as tongue")
    targets = {"an": 0.5, "be": 0.3, "ce": 0.2, "bad": 0.0}
    mixed = mix_domains(docs, labelled, "doc_id", "text", "tongue", targets, least_rate=1.0).collect()
    clean = [r for r in mixed if r.domains["bad"] <= 0.5]
    assert np.mean([r.domains["bad"] for r in clean]) > 0.02
    assert min(r.copies for r in clean) >= 1
    assert max(r.copies for r in mixed if r.domains["bad"] > 0.5) == 0
    assert np.mean([(r.copies == 0) == (r.grade == 0) for r in mixed]) > 0.95


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["a b", None])
    none = docs.where("false").selectExpr("doc_id", "1 as grade", "'an' as domain")
    assert grade_documents(docs, none, "doc_id", "text", "grade").count() == 2
    assert mix_domains(docs, none, "doc_id", "text", "domain", {"an": 1.0}).count() == 2
    some = docs.selectExpr("doc_id", "1 as grade", "'an' as domain")
    assert grade_documents(docs.where("false"), some, "doc_id", "text", "grade").count() == 0
    assert mix_domains(docs.where("false"), some, "doc_id", "text", "domain", {"an": 1.0}).count() == 0
    assert find_credentials(docs.where("false"), "doc_id", "text").count() == 0
    assert find_personal_data(docs.where("false"), "doc_id", "text").count() == 0


def test_only_features_that_tell_labels_apart_are_learned(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 3, 400)
    texts = [sorted({int(x) for x in rng.integers(0, 40, 6)} | ({100 + int(k)} if rng.random() < 0.7 else set())) for k in labels]
    want = set()
    for feature in range(110):
        has = np.array([feature in t for t in texts])
        for k in range(3):
            share, overall = (labels == k).mean(), has.sum()
            if overall >= 5 and abs((has & (labels == k)).sum() - overall * share) > 5 * (overall * share * (1 - share)) ** 0.5:
                want.add(feature)
    sample = spark.createDataFrame([(int(k), t) for k, t in zip(labels, texts)], "label int, found array<int>")
    assert want == {100, 101, 102} == set(np.flatnonzero(telling_features(sample)).tolist())
