"""End-to-end pipeline tests on a corpus with injected bad records. The email address is fictitious."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    edited,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs, mixing
from wagemill.sources.scratch import materialize


def test_each_stage_removes_only_its_injected_bad_records(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 25)
    create_df(spark, [(1, benchmark_item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    langs = list(SYLLABLES) * 10
    clean_rows = [
        (i, random_text(rng, 100, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(langs)
    ]
    clean_rows += [
        (40, random_text(rng, 50_000), None, None),
        (None, random_text(rng, 30)),
    ]
    pii_row = (50, f"{random_text(rng, 80)} someone@mail.example", "en", "s0")
    bad_rows_by_stage = {
        "language_id": [(51, None, "en"), (52, ""), (53, "12 34 !?", "fr")],
        "near_duplicates": [
            clean_rows[0],
            (54, clean_rows[1][1]),
            (55, edited(rng, clean_rows[2][1], 1)),
        ],
        "decontamination": [
            (56, f"{random_text(rng, 60)} {edited(rng, benchmark_item, 2)}")
        ],
    }
    rows = [
        *clean_rows,
        pii_row,
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = Counter(row[0] for row in rows)
    for name, stage in cleaning_stages:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        expected_ids -= Counter(row[0] for row in bad_rows_by_stage.get(name, ()))
        assert docs.dtypes == input_df.dtypes
        assert (
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id"))
            == expected_ids
        )

    texts = dict(collect_sorted_tuples(docs, "doc_id", "text"))
    assert texts.pop(50).endswith("[EMAIL]") and texts == {
        row[0]: row[1] for row in clean_rows
    }
    total_words = sum(len(text.split()) for text in texts.values()) + 81
    mix_rows = collect_sorted_tuples(
        mix_stage(spark, docs, str(tmp_path)), "doc_id", "text"
    )
    assert set(mix_rows) == set(collect_sorted_tuples(docs, "doc_id", "text"))
    inventory = mixing.build_inventory(docs)
    samples = mixing.sample_mix(inventory, jobs.compute_default_targets(inventory))
    excess_words = samples.selectExpr("sum(size - taken)").first()[0]
    assert (
        abs(
            sum(len(text.split()) for _, text in mix_rows)
            - excess_words
            - 1.5 * total_words
        )
        <= 2
    )
    assert max(Counter(doc_id for doc_id, _ in mix_rows).values()) <= 2


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
