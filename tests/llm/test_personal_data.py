"""Test PII detection against reference regexes, and term redaction against hand-computed cases.

All addresses and numbers in this file are fictitious.
"""

import random
import re
from hashlib import sha256

from tests.llm.support import create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs
from wagemill.llm.personal_data import sanitise_documents


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    weighted = (digit << i % 2 for i, digit in enumerate(reversed(digits(value))))
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}

FRAGMENTS = [
    *(
        "a.b@c.example",
        "x@y",
        "@",
        "_",
        ".",
        "+",
        "-",
        " ",
        " ",
        "\n",
        "é",
        "\N{GRINNING FACE}",
    ),
    *(
        "10.0.0.1",
        "1.2.3.256",
        "0001.2.3.4",
        "7",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
    ),
    *("+1 (555) 010-9999", "+49 30", "+100000000008", "word"),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{pii_type}:{match.start()}:{match.end()}")
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_TYPES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_pii_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        None,
        "",
        texts[0],
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "1.1.1.1, " * 3000,
    ]
    texts.append(f"{random_text(rng, 60_000)} a@b.example")
    create_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans_df = jobs.personal_data_spans(spark, str(tmp_path))
    actual = collect_sorted_tuples(spans_df)

    assert len(actual) == len(texts)
    for (_, *counts, digest, spans, _), text in zip(actual, texts):
        expected = reference_spans(text or "")
        assert [
            span for span in spans.split(",") if span and "term" not in span
        ] == expected
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_PII_TYPES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()


def test_generalises_or_redacts_identifying_terms_and_keeps_common_terms(spark):
    filler = "write to " * 10
    background_rows = [(10 + i, "Write to the quarry or call") for i in range(40)]
    redactions = {
        # Other words share the prefix "qua", but none share "zyl". "Qu" is too short to generalise.
        (1, f"Write to Quabek Zylo qz@m.example {filler}ZYLO"): (
            f"Write to Qua* [REDACTED] [EMAIL] {filler}[REDACTED]"
        ),
        (2, "Qu +100000000008"): "[REDACTED] [PHONE]",
        (None, f"call 10.0.0.1 {filler}distant"): f"call [IP] {filler}distant",
    }
    unchanged_rows = [
        (3, None),
        (4, ""),
        (5, "Unique words without any identifier"),
        *background_rows,
    ]
    duplicate_row = list(redactions)[1]
    docs = with_conflicting_columns(
        create_df(spark, [*redactions, duplicate_row, *unchanged_rows])
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    sanitised_df = sanitise_documents(docs)
    assert sanitised_df.dtypes == docs.dtypes
    expected = [
        *((row[0], redactions[row]) for row in [*redactions, duplicate_row]),
        *unchanged_rows,
    ]
    assert sorted(
        collect_sorted_tuples(sanitised_df, "doc_id", "text", "n_chars", "spans"),
        key=repr,
    ) == sorted(
        (
            (i, text, None if text is None else len(text), "spans")
            for i, text in expected
        ),
        key=repr,
    )


def test_counts_term_entity_cooccurrence_regardless_of_distance(spark):
    filler = "write to " * 10
    # "Quabek" is never near its email address, and "Quazim" only once. "Quantum" is common elsewhere.
    texts = [f"Quabek Quantum {filler * n}qb@m.example" for n in (1, 2)]
    texts += [f"Quazim {filler * n}qz@m.example" for n in (0, 1, 2, 2)]
    expected = [f"Qua* Quantum {filler * n}[EMAIL]" for n in (1, 2)]
    expected += [f"Qua* {filler * n}[EMAIL]" for n in (0, 1, 2, 2)]
    background_texts = ["write to the quantum quarry"] * 40
    sanitised_df = sanitise_documents(
        create_df(spark, enumerate(texts + background_texts))
    )
    actual = [text for _, text in collect_sorted_tuples(sanitised_df, "doc_id", "text")]
    assert sum("Quabek" in text or "Quazim" in text for text in actual) == 0
    assert actual == expected + background_texts


def test_masks_distant_name_in_two_versions_of_long_contact_list(spark):
    filler, num_contacts = "call " * 10, 2000
    contact_list = " ".join(f"zy{n} p{n}@m.example" for n in range(num_contacts))
    texts = [f"Quabek {filler * n}{contact_list}" for n in (1, 2)] + [
        "call the quarry"
    ] * 40
    actual = dict(
        collect_sorted_tuples(
            sanitise_documents(create_df(spark, enumerate(texts))), "doc_id", "text"
        )
    )
    masked_tokens = ["[REDACTED]", "[EMAIL]"] * num_contacts
    for n in (1, 2):
        assert actual[n - 1].split() == ["Qua*", *(filler * n).split(), *masked_tokens]


def test_masks_all_names_and_shared_term_in_long_contact_list(spark):
    num_contacts = 5000
    contact_list = " ".join(
        f"call Quabek zy{n} p{n}@m.example" for n in range(num_contacts)
    )
    background_rows = [(doc_id, "call the quarry") for doc_id in range(1, 41)]
    sanitised_df = sanitise_documents(
        create_df(spark, [(0, contact_list), *background_rows])
    )
    actual = dict(collect_sorted_tuples(sanitised_df, "doc_id", "text"))
    assert actual == {
        0: " ".join(["call Qua* [REDACTED] [EMAIL]"] * num_contacts),
        **dict(background_rows),
    }


def test_empty_input_returns_no_rows(spark):
    assert sanitise_documents(create_df(spark, [])).isEmpty()
