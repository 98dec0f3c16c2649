"""Test PII detection against reference regexes, and bootstrapping from context. All personal data is synthetic."""

import hashlib
import random
import re

from keyward.llm import jobs, personal_data
from keyward.llm.bootstrapping import BootstrapConfig
from keyward.llm.tables import read_corpus_table
from tests.helpers import LARGE_SCALE_CONFIG, get_executed_plan, session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, read_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def rule_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def get_discovered_spans(rows):
    return {
        (s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.spans
        if s not in row.rule_spans
    }


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(14)
    parts = [
        *"a_@.-+ ()🙂é\n0129",
        "b.c",
        "255",
        "256",
        "1.2.",
        "0000000000001",
        "4111 1111-1111 1111",
        "+49 30 1234",
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+378282246310005",
        "1.2.3.4@x.y",
        "99999999999.1.1.1",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + edge_cases
        + ["".join(rng.choices(parts, k=25)) for _ in range(1_500)]
    )
    rows = collect_sorted(personal_data.find_personal_data(documents(spark, texts)))
    assert [list(map(tuple, row.rule_spans)) for row in rows] == list(
        map(rule_spans, texts)
    )
    assert all(set(row.rule_spans) <= set(row.spans) for row in rows)
    assert {span.kind for row in rows for span in row.rule_spans} == RULES.keys()


def test_handles_long_inputs_and_many_matches_without_truncation(spark):
    long_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "1.1." + "1" * 100_000,
        "a@" * 100_000,
        "+1" + "(" * 100_000,
    ]
    docs = documents(spark, [*long_texts, "é a@b.cd," * 30_000, "x@y" + ".z" * 100_000])
    redacted = collect_sorted(personal_data.redact_personal_data(docs))
    assert [row.text for row in redacted] == [
        *long_texts,
        "é [EMAIL]," * 30_000,
        "[EMAIL]",
    ]


def test_bootstrapping_discovers_patterns_and_instances_iteratively(spark):
    local_numbers = [f"555-01{n}-9999" for n in range(10, 20)]
    second_hop_number = "(020) 7946 0000"
    texts = [
        *(f"Please ring +1 202 555 01{n:02d}" for n in range(60)),
        *(f"Please ring {number}" for number in local_numbers),
        *(f"fax: {number}" for number in (*local_numbers, second_hop_number)),
        *(f"order {n}0000000" for n in range(1, 30)),
        *["order +1 202 555 0100"] * 50,
        f"nothing but {local_numbers[0]} here",
    ]
    docs = documents(spark, texts)
    one_round = personal_data.find_personal_data(
        docs, settings=BootstrapConfig(max_rounds=1)
    ).collect()
    assert get_discovered_spans(one_round) == {
        ("phone", number) for number in local_numbers
    }
    all_rounds = collect_sorted(personal_data.find_personal_data(docs))
    assert get_discovered_spans(all_rounds) == {
        ("phone", number) for number in (*local_numbers, second_hop_number)
    }
    assert all_rounds[-1].spans == [("phone", 12, 12 + len(local_numbers[0]))]


def test_redacts_identifiers_many_hops_from_seed(spark):
    # Synthetic badge IDs. Each context contains all badges from the previous context, plus 30 new ones.
    contexts = ["alpha", "bravo", "carol", "delta", "echo", "golf"]
    badges = [
        [f"QX{hop}-77ZK{n:02d}" for n in range(30)] for hop in range(len(contexts) + 1)
    ]
    texts = [
        f"{word} {badge}"
        for hop, word in enumerate(contexts)
        for group in badges[: hop + 2]
        for badge in group
    ]
    seeds = spark.createDataFrame(
        [(badge, "badge") for badge in badges[0]], "value STRING, kind STRING"
    )
    redacted = personal_data.redact_personal_data(
        documents(spark, [*texts, "release V12-FINAL3"]), seeds
    )
    assert {row.text for row in redacted.collect()} == {
        f"{word} [BADGE]" for word in contexts
    } | {"release V12-FINAL3"}


def test_custom_seeds_bootstrap_kind_without_rule(spark):
    badges = [f"QX{n}-77ZK{n}" for n in range(9)]
    docs = documents(
        spark, [f"staff badge = {badge}" for badge in badges] + ["release V12-FINAL3"]
    )
    seeds = spark.createDataFrame(
        [(badge, "badge") for badge in badges[:7]], "value STRING, kind STRING"
    )
    redacted = collect_sorted(personal_data.redact_personal_data(docs, seeds))
    assert [row.text for row in redacted] == ["staff badge = [BADGE]"] * 9 + [
        "release V12-FINAL3"
    ]


def test_known_credential_formats_bootstrap_other_secrets(spark):
    # The keys and passwords are synthetic.
    keys = [f"AKIA{number}EXAMPLEEXAMPLE0" for number in range(7)]
    texts = [f"sign with {key}" for key in (*keys, "0ther-f0rmat")] + [
        'Token = "abc123xyz"',
        "abc123xyz!",
        "abc123xy",
    ]
    redacted = collect_sorted(
        personal_data.redact_personal_data(documents(spark, texts))
    )
    assert [row.text for row in redacted] == ["sign with [SECRET]"] * 8 + [
        'Token = "[SECRET]"',
        "[SECRET]!",
        texts[-1],
    ]


def test_adjacent_identifiers_are_fully_redacted(spark):
    phone = "+1 (202) 555-0100"
    card = "4111111111111111"
    spaced_card = "4111 1111 1111 1111"
    expected = {
        f"{phone} {card}": "[PHONE] [CARD]",
        f"{phone}. 192.0.2.100": "[PHONE]. [IP]",
        f"{card} 192.0.2.1": "[CARD] [IP]",
        f"{card} {card} {card}": "[CARD] [CARD] [CARD]",
        f"{spaced_card} {spaced_card}": "[CARD] [CARD]",
        f"+1 202 555 0100 {spaced_card}": "[PHONE] [CARD]",
        f"paid {spaced_card} 12/29": "paid [CARD] 12/29",
        f"since 2024 {card}": "since 2024 [CARD]",
        f'token = "ab{card}cd"': 'token = "[SECRET]"',
    }
    non_pii_texts = ["1000 2000 3000 4001 5000", "4111111111111112 4111111111111113"]
    redacted = collect_sorted(
        personal_data.redact_personal_data(
            documents(spark, [*expected, *non_pii_texts])
        )
    )
    assert [row.text for row in redacted] == [*expected.values(), *non_pii_texts]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    padding = "🙂é" * 700
    expected = {
        f"{padding} +378282246310005, 10.0.0.1{padding}a@b.cd": f"{padding} [PHONE], [IP]{padding}[EMAIL]",
        "x10.0.0.1y10.0.0.2@b.cd!": "[EMAIL]!",
    }
    docs = documents(spark, [*expected, *EDGE_CASE_TEXTS])
    redacted = personal_data.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in collect_sorted(redacted)] == [
        *expected.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_job_reports_rule_span_counts_and_digest(spark, sample_dir):
    rows_by_doc = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        spans = rule_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        row = rows_by_doc[doc["doc_id"]]
        assert row[1:-1] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())
        standalone_matches = re.finditer(
            r"\b[0-9]{16}\b|\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", doc["text"]
        )
        spans += [
            (kind, *match.span())
            for match in standalone_matches
            for kind, _, _ in rule_spans(match[0])
        ]
        expected = [
            ":".join(map(str, span))
            for span in sorted(set(spans), key=lambda span: span[1:])
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == expected
        for token in re.finditer(r'token = "(\w{40})"', doc["text"]):
            assert f"secret:{token.start(1)}:{token.end(1)}" in row.spans


def test_text_column_is_not_shuffled_when_broadcast_is_disabled(spark, capsys):
    # The password and email address are synthetic.
    docs = documents(spark, ["password=abc123xyz a@b.cd", None])
    with session_settings(
        spark, LARGE_SCALE_CONFIG | {"spark.keyward.broadcastBytes": "0"}
    ):
        spans_df = personal_data.find_personal_data(docs).select("doc_id", "spans")
        spans_df.explain("formatted")
        assert [row.spans for row in collect_sorted(spans_df)] == [
            [("secret", 9, 18), ("email", 19, 25)],
            [],
        ]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_redaction_uses_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        personal_data.redact_personal_data(
            read_corpus_table(spark, sample_dir, "documents")
        )
    )
    assert not re.search("Python|Pandas|Arrow", plan)
