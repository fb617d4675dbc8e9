import random

import pytest

from planara.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    apply_random_edits,
    make_df,
    random_text,
)

COMMON_PREFIX = "which of the following statements is true of"
BENCHMARK_ITEMS = [
    random_text(n, size) for n, size in enumerate([5, 14, 30, 45, 60, 300])
]
BENCHMARK_ITEMS += [f"{COMMON_PREFIX} {random_text(n, 6)}" for n in (10, 11, 12)] + [
    None,
    "",
    "too few words",
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, list(enumerate(items)), "item_id bigint, text string")


def embed_passage(passage: str, seed: int) -> str:
    return f"{random_text(1000 + seed, seed * 37 % 700)} {passage} {random_text(2000 + seed, seed % 3 * 20)}"


@pytest.mark.parametrize(
    "leak", [ContaminationConfig(), ContaminationConfig(broadcast_bytes=0)]
)
def test_contamination_matches_sliding_window_reference(spark, leak):
    passages = [
        *BENCHMARK_ITEMS[:9],
        *(item.upper().replace(" ", ",\n") for item in BENCHMARK_ITEMS[:6]),
        f"{BENCHMARK_ITEMS[1]} and {BENCHMARK_ITEMS[2]}",
    ]
    passages += [
        apply_random_edits(BENCHMARK_ITEMS[3 + n % 3], n, 1 + n // 3) for n in range(15)
    ] + [COMMON_PREFIX, BENCHMARK_ITEMS[4][:150], BENCHMARK_ITEMS[4][:-30]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(embed_passage(passage, n) for n, passage in enumerate(passages)),
    ]
    rows = find_contamination(
        make_documents(spark, texts), make_benchmark(spark), leak
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.leaks
    }
    assert actual == pytest.approx(
        plain.leaks(dict(enumerate(texts)), dict(enumerate(BENCHMARK_ITEMS)))
    )
    assert len(rows) == len(texts) and min(actual.values()) < 0.85
    assert [
        match.word
        for row in rows
        for match in row.leaks
        if row.doc_id == len(EDGE_CASE_TEXTS) + 2
    ] == [74]


@pytest.mark.parametrize("radius", [0, 3, 17])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for fp in fingerprints
        for n in range(radius + 3)
    ]
    pairs = join_within_hamming_radius(
        make_df(
            spark,
            [(n, 1, fp - 2**63) for n, fp in enumerate(probes)],
            "probe int, size int, fingerprint bigint",
        ),
        make_df(
            spark,
            [(n, 1, fp - 2**63) for n, fp in enumerate(fingerprints)],
            "item int, size int, item_print bigint",
        ),
        radius,
        1 << 20,
    )
    expected = [
        (n, m)
        for n, probe in enumerate(probes)
        for m, fp in enumerate(fingerprints)
        if (probe ^ fp).bit_count() <= radius
    ]
    assert sorted(pairs.select("probe", "item").collect()) == expected


def test_drops_rows_by_text_despite_null_or_duplicate_ids(spark):
    contaminated = embed_passage(BENCHMARK_ITEMS[2], 1)
    clean = random_text(99, 50)
    rows = [
        (None, contaminated),
        (1, contaminated),
        (1, contaminated),
        (1, clean),
        (None, clean),
    ]
    docs = make_df(spark, rows, "doc_id int, text string")
    duplicated_benchmark = (
        make_benchmark(spark)
        .union(make_benchmark(spark))
        .union(make_df(spark, [(None, BENCHMARK_ITEMS[2])], "a bigint, b string"))
    )
    assert [
        row.text for row in drop_contaminated(docs, duplicated_benchmark).collect()
    ] == [clean, clean]


def test_empty_benchmark_yields_no_matches(spark):
    assert column(
        find_contamination(
            make_documents(spark, BENCHMARK_ITEMS[:2]), make_benchmark(spark, [])
        ),
        "leaks",
    ) == [[], []]
