"""The corpus pipeline and the rules of its stages on odd rows."""

import os

import pytest

from peerwatch.llm import decontaminate, ngram_join, quality, source_mix

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_sample_stays_full_at_any_size():
    for texts in (1e6, 1e10, 1e15):
        assert sample_share(texts) == pytest.approx(quality.MOST_TRAINING_TEXTS / texts, rel=1e-6)
    assert quality.sample_bound(5) == quality.sample_bound(0) == 2**63 - 1


def sample_share(texts: float) -> float:
    return quality.sample_bound(texts) / 2**63


def test_short_items_are_found_word_for_word(spark):
    texts = [(1, "So Blue  cats sleep here and there"), (2, "blue cats sleeping here"), (3, "one"), (4, None), (5, "blue cats sleep here blue cats sleep here")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue cats sleep here"), (2, "One"), (3, ""), (4, None)], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_benchmark_items(documents, items).collect())
    assert found == [(1, 1, 1, 1.0), (3, 2, 0, 1.0), (5, 1, 0, 1.0)]


def test_stages_keep_rows_without_ids_and_own_columns(spark):
    text = "The committee met on Tuesday, and after a long debate it chose a plan that most members had wanted since the spring. "
    rows = [(None, text, "a", 0.5), (1, text * 2 + "One ended early.", "a", 0.25), (1, "Another text, with nothing in common with the first one but its number.", "a", 0.75)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, quality_score double")
    kept = quality.without_junk(documents, 0.0)
    assert sorted(kept.collect(), key=str) == sorted(documents.collect(), key=str)
    assert ngram_join.first_of_groups(documents).count() == 3
    mixed = source_mix.mixed_documents(documents, source_mix.mix_sources(documents))
    assert mixed.where("doc_id is null").count() == 1


def test_pipeline_runs_over_odd_tables(spark, data_root):
    """Every stage gets what the one before kept, and the last returns a place in the token files for each document."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    placed = corpus_pipeline.run(spark, f"{data_root}/odd").collect()
    placed.sort(key=lambda r: r.start)
    assert placed and placed[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(placed, placed[1:]))
