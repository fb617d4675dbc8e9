import numpy as np
import pyarrow as pa
import pytest

from planara.llm.near_duplicates import _suspects, drop_near_duplicates, near_duplicates
from planara.llm.sketches import SimilarityConfig, find_cluster_representatives
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_df,
    edge_case_documents,
    random_text,
)


def test_components_match_all_pairs_reference(spark):
    tokens = [f"w{n}" for n in range(300)]
    chain = [" ".join(tokens[start : start + 104]) for start in range(0, 100, 14)]
    at_threshold = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (104, 79, 104, 78))
    ]
    short = [
        "Two words",
        "two\tWORDS ",
        "words two",
        "a b c d",
        "a b c d e",
        "Éa b",
        "éa b",
        "x x x x x x",
        "x " * 50,
    ]
    copies = [apply_random_edits(random_text(n % 4, 150), n, n % 7) for n in range(60)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *chain, *at_threshold, *short, *copies]
    assert sorted(
        near_duplicates(make_documents(spark, texts)).collect()
    ) == plain.near_duplicate_components(dict(enumerate(texts)))


def test_tiling_large_candidate_groups_preserves_all_edges(spark, as_if_huge):
    base = random_text(1, 120)
    passage = random_text(2, 120)
    copies = [apply_random_edits(base, n, n % 6) for n in range(60)]
    # Near-duplicate pairs in which every shingle also occurs in many other texts.
    suffixes = [random_text(10 + n, 14) for n in range(8)]
    mixed = [
        f"{passage} {suffixes[n % 8]} {suffixes[n // 8]} {suffixes[(n * 3 + n // 8) % 8]}"
        for n in range(48)
    ]
    texts = (
        copies
        + mixed
        + [f"{passage} {random_text(100 + n // 2, 60)} {n}" for n in range(30)]
    )
    result_df = near_duplicates(make_documents(spark, texts), block_nodes=5)
    assert sorted(result_df.collect()) == plain.near_duplicate_components(
        dict(enumerate(texts))
    )


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []

    def spy_suspects(tiles, config):
        tile_row_counts.append(tiles.count())
        return _suspects(tiles, config)

    monkeypatch.setattr("planara.llm.near_duplicates._suspects", spy_suspects)
    # The pages with the least unique text match on the shared template alone, some exactly at the threshold.
    pages = [
        " ".join([random_text(1, 124), *(f"own{n}w{k}" for k in range(18 + n % 60))])
        for n in range(300)
    ]
    texts = pages + [
        apply_random_edits(page, n, 1) for n, page in enumerate(pages[::7])
    ]
    result_df = near_duplicates(make_documents(spark, texts), block_nodes=10)
    assert sorted(result_df.collect()) == plain.near_duplicate_components(
        dict(enumerate(texts))
    )
    first_pass, *later_passes = tile_row_counts
    assert sum(later_passes) < first_pass < 5 * len(texts)


def test_edge_case_rows_are_compared_by_text(spark):
    rows = near_duplicates(edge_case_documents(spark)).collect()
    assert len(rows) == edge_case_documents(spark).count()
    assert all(row.kept and row.component_id == row.doc_id for row in rows)
    assert [row.n_shingles for row in rows if row.doc_id == 100] == [
        plain.near_duplicate_components({0: random_text(2, 60_000)})[0][1]
    ]


def test_keeps_one_row_per_component(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    rows = [
        (None, text_a),
        (7, text_a),
        (5, text_a + " x"),
        (5, text_a + " x"),
        (5, text_a + " y"),
        (None, text_b),
        (8, ""),
        (9, ""),
    ]
    deduped_rows = drop_near_duplicates(
        make_df(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(str(row.doc_id) for row in deduped_rows) == ["5", "8", "9", "None"]


def test_sketch_filter_has_full_recall_and_few_false_positives():
    config = SimilarityConfig()
    base = random_text(1, 600)
    texts = pa.array([base, *(apply_random_edits(base, n, n // 4) for n in range(600))])
    docs = pa.RecordBatch.from_struct_array(config.sketch(texts)).append_column(
        "text", texts
    )
    other_indices = np.arange(1, len(texts))
    candidates = config.by_sketches(docs, config.fewest_shared)(0, other_indices)
    assert 50 < len(true_matches := config.by_texts(docs)(0, other_indices)) and set(
        true_matches
    ) <= set(candidates)
    assert len(candidates) < 350


def test_clustering_near_duplicates_takes_one_comparison_per_document():
    comparison_counts = []
    representatives = find_cluster_representatives(
        lambda _, others: comparison_counts.append(len(others)) or others,
        np.zeros(500, int),
    )
    assert not representatives.any() and sum(comparison_counts) == 499


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=10)
